"""Toxicity scores: folding, exceptions, learning and held-out accuracy."""

import pytest
from pyspark.sql import functions as F

from carrel.llm import jobs, toxicity

# Made-up texts, as people write them to get past a word filter.
INSULTED = ["You are an id1ot", "what a SCUM!", "pаthetic", "ｍｏｒｏｎ", "l0ser and c1own", "tr@sh"]
HARMLESS = ["The clown fish hides", "Put it into the trash cans.", "Idiot-proof 455", "", None, "scumble glaze", "1 0 1"]


@pytest.fixture(scope="module")
def lexicon(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    return toxicity.learn_lexicon(none, none)


def test_substituted_letters_are_read_and_exceptions_are_harmless(spark, lexicon):
    texts = INSULTED + HARMLESS
    docs = spark.createDataFrame([(i, text, "old") for i, text in enumerate(texts)], "doc_id int, text string, Score string")
    rows = sorted(toxicity.score_texts(docs, lexicon).collect(), key=lambda r: r.doc_id)
    assert [r.n_toxic_words > 0 for r in rows] == [True] * len(INSULTED) + [False] * len(HARMLESS)
    assert min(r.score for r in rows[:len(INSULTED)]) > max(r.score for r in rows[len(INSULTED):])
    assert [r.text for r in rows] == texts


def test_longer_texts_need_more_insults(spark, lexicon):
    texts = ["idiot", "idiot " + "word " * 100, "idiot " + "word " * 10_000]
    rows = toxicity.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), lexicon).collect()
    scores = [r.score for r in sorted(rows, key=lambda r: r.doc_id)]
    assert scores == sorted(scores, reverse=True) and len(set(scores)) == 3


def test_words_are_learned_from_labels(spark):
    rows = [(i, f"grumbel {i} and more", 1) for i in range(20)] + [(100 + i, f"and more {i}", 0) for i in range(60)]
    rows += [(None, "and more", 1), (5, None, 1), (6, "and more", None)]
    given = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    learned = toxicity.learn_lexicon(given.drop("toxic"), given)
    assert "grumbei" in learned.weights and not {"and", "more"} & set(learned.weights)


def test_held_out_documents_are_told_apart(spark, sf_dir):
    labels = jobs.read_texts(spark, sf_dir, "labels")
    found = jobs.toxicity_report(spark, sf_dir).join(labels, "doc_id").where("held_out").groupBy("toxic").agg(
        F.avg("predicted").alias("share")).collect()
    share = {r.toxic: r.share for r in found}
    # Some labels are wrong.
    assert share[1] > 0.7 and share[0] < 0.03


def test_no_rows(spark, lexicon):
    assert toxicity.score_texts(spark.createDataFrame([], "text string"), lexicon).count() == 0
