"""Tokenizer files as tasks use them: read once by the driver, sent to every
executor, and kept ready by each Python worker.

The two encoders here give exactly the ids of the `tokenizers` library without
added special tokens; strings of special tokens inside a text count as such.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = 100_000

# Words that a worker remembers: about 150 bytes each.
REMEMBERED_WORDS = 800_000
# Words that are encoded as one text, and how the last token of a word is written.
JOINED_WORDS = 256
WORD_END = "</w>"
# A Latin letter and a mark behind it are different words for the tokenizer.  The letters
# left out here are no letters any more, or have an accent apart, in lower case.
MARK_AFTER_LETTER = "([A-Za-zÀ-ÖØ-öø-įı-ſ])([.,;:!?])"


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file (a few megabytes) for all tasks."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=2)
def byte_encoder(content: str) -> tiktoken.Encoding:
    """Encoder of a byte-level vocabulary from the JSON file of its tokenizer.

    Its merges come in the order of their ids, so an id is also a merge's rank.
    """
    tokenizer = Tokenizer.from_str(content)
    special = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
    to_byte = {letter: byte for byte, letter in byte_letters().items()}
    ranks = {bytes(to_byte[letter] for letter in token): number
             for token, number in tokenizer.get_vocab(with_added_tokens=False).items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def byte_level_ids(content: str, text: str) -> np.ndarray:
    """The ids of a text in a byte-level vocabulary.  Its pattern steps back over white space,
    which the fast encoder gives up on if there is too much of it in a row."""
    if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
        return np.array(tokenizer_of(content).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
    return byte_encoder(content).encode_to_numpy(text, allowed_special="all")


tokenizer_of = lru_cache(maxsize=2)(Tokenizer.from_str)


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    itself, or for the others one letter after another from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class WordEncoder:
    """Encodes texts word by word, for tokenizers that never join across blanks and mark
    the last token of every word.

    A word's ids don't depend on its neighbours, so each distinct word is encoded
    once and the texts' ids are gathered from the words'.
    """

    def __init__(self, content: str) -> None:
        self.tokenizer = Tokenizer.from_str(content)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and len + 1 offsets into them."""
        apart = pc.replace_substring_regex(texts.fill_null(""), MARK_AFTER_LETTER, r"\1 \2")
        words = pc.ascii_split_whitespace(apart)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        place = np.array(self._places(distinct), dtype=np.int64)
        ends = np.frombuffer(self.ends, dtype=np.int64)
        # An Arrow array of strings holds under 2^31 bytes, so 32 bits count its tokens too.
        first, length = ends[place].astype(np.int32), (ends[place + 1] - ends[place]).astype(np.int32)
        word = coded.indices.to_numpy()
        length = length[word]
        after = np.zeros(len(word) + 1, dtype=np.int32)
        np.cumsum(length, out=after[1:])
        source = np.repeat(first[word] - after[:-1], length)
        source += np.arange(len(source), dtype=np.int32)
        ids = np.frombuffer(self.ids, dtype=np.uint32)[source] if len(source) else np.zeros(0, dtype=np.uint32)
        offsets = words.offsets.to_numpy()
        return ids, after[offsets - offsets[0]].astype(np.int64)

    def _places(self, words: list[str]) -> list[int]:
        if len(self.places) + len(words) > REMEMBERED_WORDS:
            self._forget()
        new = [word for word in words if word not in self.places]
        plain = [word for word in new if word.isalpha()]
        for start in range(0, len(plain), JOINED_WORDS):
            self._remember_joined(plain[start:start + JOINED_WORDS])
        self._remember([word for word in new if word not in self.places])
        return [self.places[word] for word in words]

    def _remember_joined(self, words: list[str]) -> None:
        """Encode words as one text.  Some letters fall apart into several words; then the
        words can't be told apart by their ends, and are left to be encoded singly."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, dtype=np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(words):
            self._add(words, ids, ends)

    def _remember(self, words: list[str]) -> None:
        found = [coded.ids for coded in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), dtype=np.uint32)
        self._add(words, ids, np.cumsum([len(some) for some in found], dtype=np.int64))

    def _add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.places.update(zip(words, range(len(self.ends) - 1, len(self.ends) - 1 + len(words))))
        self.ends.frombytes((ends + len(self.ids)).astype(np.int64).tobytes())
        self.ids.frombytes(ids.tobytes())


@lru_cache(maxsize=2)
def word_encoder(content: str) -> WordEncoder:
    return WordEncoder(content)
