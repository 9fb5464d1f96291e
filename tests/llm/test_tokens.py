"""Token counts, token files and packing against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carrel.llm import jobs, packing, token_counts, token_files, vocabularies
from carrel.session import work_path

TEXTS = [
    None, "", " ", "a\x1cb\x85c\x0bd", "é é İSTANBUL ΑΣ ß", "<|endoftext|>x<|endoftext|>", "don't 'S x'll 12345 ...!?",
    "aaaa" * 3000, "日本語 한국어 😀", "Plain words, and more words. " * 900, "tail",
]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string").repartition(3)


def test_counts_and_cuts_are_exact(docs):
    encode = library("word_bpe_49k.json").encode
    for row in token_counts.count_tokens(docs, jobs.tokenizer("word_bpe_49k.json"), 5).collect():
        text = TEXTS[row.doc_id] or ""
        count = lambda part: len(encode(part, add_special_tokens=False).ids)
        assert row.n_tokens == count(text)
        assert count(text[:row.fitting_chars]) <= 5
        assert row.fitting_chars == len(text) or count(text[:row.fitting_chars + 1]) > 5


def test_words_of_all_scripts_have_the_ids_of_the_library():
    content = library("word_bpe_49k.json").to_str()
    encoder, encode = vocabularies.WordEncoder(content), library("word_bpe_49k.json").encode
    rng = random.Random(7)
    letters = [chr(code) for code in range(1, 0x30000) if not 0xD800 <= code < 0xE000]
    some = list("aeIJ.,;!?' \n-0") + ["\u0301", "\u030c", "\u09bc", "\u0130", "<|endoftext|>", "'RE"]
    texts = ["হয়, ज़, hello, World."]
    texts += ["".join(rng.choice(letters if i % 2 else some + [rng.choice(letters)]) for _ in range(rng.randrange(14))) for i in range(20_000)]
    ids, offsets = encoder.encode(pa.array(texts))
    for number, text in enumerate(texts):
        assert ids[offsets[number]:offsets[number + 1]].tolist() == encode(text, add_special_tokens=False).ids


def test_a_million_blanks_in_a_row_are_encoded():
    content = library("byte_bpe_50k.json").to_str()
    text = "a" + " " * 1_100_000 + "b"
    assert vocabularies.byte_level_ids(content, text).tolist() == library("byte_bpe_50k.json").encode(text, add_special_tokens=False).ids


def test_long_words_are_cut_without_counting_every_prefix():
    counter = token_counts.PrefixCounter(library("word_bpe_49k.json").to_str())
    encode = library("word_bpe_49k.json").encode
    for unit in ("日本語のテキスト、", "aGk1Zz09/+", "ภาษาไทยดี", "a.b('s')&&x='re';", "--<|endoftext|>it's", "e\u0301te\u0301-"):
        word = unit * 400
        for budget in (0, 7, 100, 333):
            cut = counter.fitting_letters(word, budget)
            counts = [len(encode(word[:n], add_special_tokens=False).ids) for n in range(cut, cut + 40)]
            assert counts[0] <= budget < min(counts[1:])
        assert len(counter.totals) < 10


def test_signs_of_letters_that_fall_apart_stay_with_the_marks():
    counter = token_counts.PrefixCounter(library("word_bpe_49k.json").to_str())
    for word in ("হয়,", "ज़,", "É!", "İ.", "hello,"):
        assert counter.total(word) == len(library("word_bpe_49k.json").encode(word, add_special_tokens=False).ids)


def test_files_give_the_ids_back_in_order(spark, docs):
    folder = work_path(spark, "test-token-files")
    token_files.write_token_files(docs, jobs.tokenizer("word_bpe_49k.json"), folder, end_id=1)
    found = sorted(token_files.read_token_digests(spark, folder).collect(), key=lambda r: r.key)
    start, encode = 0, library("word_bpe_49k.json").encode
    for row, text in zip(found, TEXTS, strict=True):
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_pieces_fill_sequences_without_gaps(docs):
    rows = packing.pack_documents(docs, jobs.tokenizer("byte_bpe_50k.json"), 512, end_id=0, with_ids=True).collect()
    encode = library("byte_bpe_50k.json").encode
    for doc_id, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert b"".join(bytes(r.ids) for r in pieces) == ids.tobytes()
        assert all(r.length == 512 for r in pieces[1:])
    sequences = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 512
    assert len(sequences) <= -(-sum(sequences.values()) // 512) + 1


def test_local_search_empties_a_sequence():
    lengths = np.array([6, 3, 4, 4, 3])  # two sequences of 10 suffice: 6 + 4 and 3 + 4 + 3
    found = packing.local_search([[0, 1], [2, 3], [4]], lengths, 10)
    assert len(found) == 2 and sorted(sum(found, [])) == [0, 1, 2, 3, 4]


def test_no_rows(docs):
    assert token_counts.count_tokens(docs.limit(0), jobs.tokenizer("word_bpe_49k.json"), 5).count() == 0
    assert packing.pack_documents(docs.limit(0), jobs.tokenizer("byte_bpe_50k.json"), 512, 0).count() == 0
