"""Near copies, repeated passages, benchmark leaks and the pipeline, against
brute-force versions on small made-up corpora."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np

import corpus_pipeline
from carrel.llm import contamination, near_copies, repeats

SCHEMA = "doc_id long, text string"


def near_groups(docs):
    sets = {}
    for i, text in docs.items():
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in docs}
    for a, b in combinations(docs, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[a]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in docs}


def test_near_copies_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "FREQUENT", 4)
    rng, docs = random.Random(3), {0: None, 1: " ", 2: "one", 3: "One"}
    for size in (4, 5, 6, 9, 14, 30, 60, 150):
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        for _ in range(rng.choice([3, 25])):
            words = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(3000)}"
            docs[len(docs)] = " ".join(words)
    found = near_copies.near_copy_groups(spark.createDataFrame(list(docs.items()), SCHEMA).repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_groups(docs)


def test_many_variants_of_one_text_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "FREQUENT", 4)
    rng, base = random.Random(8), [f"w{i}" for i in range(70)]
    docs = {}
    for i in range(150):
        words = list(base)
        for _ in range(rng.randrange(1, 6)):
            place = rng.randrange(0, len(words), 6)
            words[place:place + rng.choice([0, 1, 1, 3])] = rng.choice([[], [], ["x"], [f"v{rng.randrange(3000)}"]])
        docs[i] = " ".join(words)
    found = near_copies.near_copy_groups(spark.createDataFrame(list(docs.items()), SCHEMA).repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_groups(docs)


def test_rows_that_share_an_id_or_have_none_keep_their_links(spark):
    words = [f"w{i}" for i in range(60)]
    other = [f"v{i}" for i in range(60)]
    rows = [(7, " ".join(words)), (7, " ".join(other)), (3, " ".join(other[:-1])), (None, " ".join(words[1:])), (None, "alone")]
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.n_shingles, r.doc_id, r.component_id) for r in found if r.doc_id) == [(55, 3, 3), (56, 7, 3), (56, 7, 7)]
    assert sorted(((r.n_shingles, r.component_id) for r in found if r.doc_id is None), key=str) == [(1, None), (55, 7)]


def test_sketches_rule_out_sets_that_only_share_a_passage(spark, monkeypatch):
    fetched = []
    sets_of = near_copies._sets_of
    monkeypatch.setattr(near_copies, "_sets_of", lambda docs, documents, nodes: fetched.append(nodes.count()) or sets_of(docs, documents, nodes))
    passage = " ".join(f"p{i}" for i in range(150))
    docs = {i: f"{passage} " + " ".join(f"w{i}x{j}" for j in range(150)) for i in range(10)}
    # Near copies with 255 and 257 shingles have sketches of different lengths.
    words = [f"v{i}" for i in range(261)]
    docs |= {20: " ".join(words), 21: " ".join(words[:-2])}
    found = near_copies.near_copy_groups(spark.createDataFrame(list(docs.items()), SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_groups(docs)
    assert sum(fetched) == 2


def without_repeats(docs):
    first, kept = {}, {}
    for i in sorted(docs):
        data = (docs[i] or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k:k + 50], i)
        gone = {j for k in range(len(data) - 49) if first[data[k:k + 50]] < i for j in range(k, k + 50)}
        kept[i] = (len(data), len(gone), bytes(b for j, b in enumerate(data) if j not in gone))
    return kept


def test_repeats_match_a_search_for_every_string(spark):
    rng = random.Random(5)
    passages = ["".join(rng.choice("abé ") for _ in range(n)) for n in (49, 50, 51, 120, 400)] + ["x" * 700, "ab" * 200]
    docs = {3 * i: "".join(rng.choice([rng.choice(passages), hashlib.sha256(str(i).encode()).hexdigest()])
                           for _ in range(rng.choice([0, 1, 2, 5]))) for i in range(80)}
    docs |= {1: None, 2: "", 4: docs[3], 500: "x" * 2000}
    found = repeats.remove_repeats(spark.createDataFrame(list(docs.items()), SCHEMA).repartition(3)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == without_repeats(docs)


def test_repeats_among_copies_in_few_blocks(spark):
    docs = {i: f"passage number one goes on for more than fifty bytes and ends with {i % 7}" for i in range(50)}
    found = repeats.remove_repeats(spark.createDataFrame(list(docs.items()), SCHEMA).repartition(3)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == without_repeats(docs)


def test_windows_have_the_smallest_owner_of_their_equals():
    rng = np.random.default_rng(2)
    data = rng.choice(np.frombuffer(b"ab", dtype=np.uint8), 3000)
    data[500:900] = data[1500:1900] = data[2500:2900] = data[:400]
    starts, owners = np.arange(2951), rng.integers(0, 9, 2951)
    least = {}
    for start, owner in zip(starts, owners):
        window = data[start:start + 50].tobytes()
        least[window] = min(owner, least.get(window, owner))
    found = repeats.smallest_owners(data, starts, owners)
    assert found.tolist() == [least[data[start:start + 50].tobytes()] for start in starts]
    assert len(repeats.smallest_owners(data[:0], starts[:0], owners[:0])) == 0


def test_columns_named_like_inner_ones_pass_through(spark):
    passage = "a passage of more than fifty bytes that two documents have in common"
    rows = [(1, passage, "a", "b", "c", "d"), (2, passage + "!", None, "f", "g", "h")]
    docs = spark.createDataFrame(rows, SCHEMA + ", spans string, doc string, text_key string, kept string")
    found = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    assert [(r.spans, r.doc, r.text_key, bytes(r.kept)) for r in found] == [
        ("a", "b", "c", passage.encode()), (None, "f", "g", b"!")]


def test_a_copy_elsewhere_keeps_the_passage_of_near_copies(spark):
    rng = random.Random(6)
    passage, *ends = ["".join(rng.choice("abcdefgh ") for _ in range(n)) for n in (120, 60, 60)]
    first, other = passage + ends[0], passage + ends[1]
    for same_block in ([(90, first), (50, other)], [(50, first), (50, other)]):
        rows = spark.sparkContext.parallelize([same_block, [(10, first)]], 2).flatMap(lambda block: block)
        found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
        kept = {(r.doc_id, r.text): bytes(r.kept).decode() for r in found}
        assert kept == {(10, first): first, (same_block[0][0], first): "", (50, other): ends[1]}


def test_changed_numbers_and_names_are_still_a_leak(spark):
    # A made-up benchmark question, its variants and an unrelated text.
    question = "Alice has 3 apples and buys 5 more apples for 20 dollars. How many apples does Alice have in the end?"
    texts = [question, question.replace("Alice", "Bob").replace("3", "7"), question.replace("Alice has", "Bob has"),
             "Some apples are red and some are green, and nobody counts them.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    items = spark.createDataFrame([(9, question), (8, "too short"), (7, None)], "item_id long, text string")
    found = {r.doc_id: r.n_changed for r in contamination.find_leaks(docs, items).collect()}
    assert found.keys() == {0, 1, 2} and found[0] == 0 and found[1] == 3


def test_added_words_and_longer_names_are_still_a_leak(spark):
    # A made-up benchmark question with words added, and with a name of two words.
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(45)]
    story = "Then Alice walks to the old market, where Alice sells 3 eggs, and so Alice goes home with Alice's brother"
    texts = [" ".join([*words[:15], "extra", *words[15:30], "extra", *words[30:]]), story.replace("Alice", "Mary Ann"),
             " ".join(words[:15] + ["other"] * 30)]
    items = spark.createDataFrame([(0, " ".join(words)), (1, story)], "item_id long, text string")
    found = contamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), SCHEMA), items).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.share) for r in found} == {(0, 0, 0, 1.0), (1, 1, 0, 1.0)}


def test_short_items_and_scripts_without_blanks_are_found(spark):
    # Made-up benchmark items, each inside a text of its own.
    items = ["What is the capital of France?", "12 + 30 = 42", "Alice Bob Carol Dave Erin Frank Grace Heidi Ivan",
             "小明有三个苹果，又买了五个，一共有几个？", "東京はどこ？", "Yes", None]
    texts = [f"Then we asked: {item} Nobody knew." for item in items[:3]]
    texts += [f"问题：{item}答案在后面。" for item in items[3:5]] + ["yes!", "Yes, we know the capital of Spain."]
    found = contamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), SCHEMA),
                                     spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(6)]


def test_leaking_rows_without_an_id_go_alone(spark, small_dir):
    item = corpus_pipeline.jobs.read_texts(spark, small_dir, "benchmark").first().text
    rows = [(None, item), (None, "A text of its own."), (None, None), (1, item), (2, "Another text.")]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, SCHEMA), small_dir).collect()
    assert {(r.doc_id, r.text) for r in kept} == {rows[1], rows[2], rows[4]}


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_copies.near_copy_groups(none).count() == repeats.remove_repeats(none).count() == 0
    assert contamination.find_leaks(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, small_dir):
    docs = corpus_pipeline.jobs.read_texts(spark, small_dir)
    kept = corpus_pipeline.drop_poor_documents(spark, docs, small_dir)
    assert kept.schema == docs.schema and 0 < kept.count() < docs.count()
    packed = corpus_pipeline.run(spark, small_dir)
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed.columns) and packed.count() > 0
