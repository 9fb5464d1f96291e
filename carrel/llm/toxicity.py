"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters of other scripts and digits that stand for a Latin
letter read as that letter.  One Aho-Corasick automaton then finds all words of the
lexicon and all exception phrases, in which such words are harmless.  The weights of
the words found are summed, divided by a measure of the text's length, and turned into
a score between 0 and 1.

The lexicon starts with the insults below; labelled texts set their weights, add other
words that mark toxic texts, and fix how a weighted sum turns into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from carrel.session import work_path

# Insults in English, German, French and Spanish.
INSULTS = """
arsehole asshole bastard bitch clown creep cretin disgusting dumbass fuck fucking idiot idiots imbecile jerk loser losers
moron morons motherfucker pathetic pig prick scum scumbag shit slut stupid trash twat vermin whore worthless
abschaum arschloch dreckskerl dummkopf fotze hurensohn missgeburt penner schlampe schwachkopf schwein trottel vollidiot wichser
abruti batard connard connasse cretin encule imbecile merde ordure pute salaud salope
cabron gilipollas hijoputa idiota imbecil maldito mierda pendejo puta zorra
""".split()

# Phrases in which a word of the lexicon is harmless.
EXCEPTIONS = ["clown fish", "class clown", "clown school", "trash can", "trash cans", "trash bag", "trash bags", "trash bin",
              "idiot proof", "guinea pig", "guinea pigs", "pig iron", "sore loser", "winner and loser", "no stupid questions"]

# Cyrillic and Greek letters, and the Latin letters they look like.
LOOKALIKES = str.maketrans("аеорсухіјѕһԁкмтвαειοκνρτυχ", "aeopcyxijshdkmtbaeiokvptux")
OTHER_SCRIPTS = re.compile("[Ͱ-ϿЀ-ԯＡ-ｚ]")
FULL_WIDTH = {0xFF21 + i: 0x61 + i for i in range(26)} | {0xFF41 + i: 0x61 + i for i in range(26)}
# Digits next to a letter, and signs between letters, that stand for a letter.
SUBSTITUTES = str.maketrans("013457@$!", "oieastasi")
INSIDE_WORDS = re.compile(r"[013457]+(?=[^\W\d_])|(?<=[^\W\d_])[013457]+|(?<=[^\W\d_])[@$!](?=[^\W\d_])")
LETTERS = re.compile(r"[^\W\d_]+")

# Learning takes this many labelled texts at most, chosen by a hash of their ids.
MAX_LABELLED = 50_000
# A learned word occurs in at least so many toxic texts, this many times as often (as a
# logarithm) as in others, and the lexicon holds the strongest MAX_WORDS of them.
MIN_TOXIC_TEXTS = 3
MIN_WEIGHT = 2.5
MAX_WORDS = 20_000
# An insult counts as if it had been seen in so many toxic texts more, and has this weight
# if no labelled text holds it.
PRIOR_TEXTS = 4
UNSEEN_WEIGHT = 4.0
# Keeps the fitted line from growing without end where the labels are easily told apart.
RIDGE = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded words, and the line that turns a weighted sum into log-odds."""

    weights: dict[str, float]
    slope: float
    offset: float


def fold(text: str) -> str:
    """The words of a text in lower case between single blanks, with substituted letters
    read as what they stand for.  As 1 may be an i or an l, both read as i."""
    text = text.lower()
    if OTHER_SCRIPTS.search(text):
        text = text.translate(LOOKALIKES).translate(FULL_WIDTH)
    text = INSIDE_WORDS.sub(lambda found: found[0].translate(SUBSTITUTES), text)
    return f" {' '.join(LETTERS.findall(text))} ".replace("l", "i")


def automaton(weights: dict[str, float]) -> ahocorasick.Automaton:
    """Finds lexicon words and exception phrases, each between blanks."""
    found = ahocorasick.Automaton()
    for word, weight in weights.items():
        found.add_word(f" {word} ", (len(word), weight))
    for phrase in EXCEPTIONS:
        found.add_word(fold(phrase), (len(phrase), None))
    found.make_automaton()
    return found


def weigh(matcher: ahocorasick.Automaton, text: str) -> tuple[float, int]:
    """The summed weight of a text's lexicon words outside exception phrases, divided by
    the logarithm of its number of words, and how many such words it has."""
    folded = fold(text)
    places = [(end - length, end, weight) for end, (length, weight) in matcher.iter(folded)]
    harmless = [(start, end) for start, end, weight in places if weight is None]
    hits = [weight for start, end, weight in places
            if weight is not None and not any(a <= start and end <= b for a, b in harmless)]
    return sum(hits) / math.log(folded.count(" ") + 10), len(hits)


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn from documents (doc_id, text) and their labels (doc_id, toxic 0 or 1).

    Rows without an id, text or label are left out.  Without any labelled text the
    insults alone decide.
    """
    spark = docs.sparkSession
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    n_known = known.count()
    if n_known > MAX_LABELLED:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(MAX_LABELLED / n_known * (1 << 30)))
    path = work_path(spark, "labelled-texts")
    # Both broadcasts hold about MAX_LABELLED small rows at most.
    docs.select("doc_id", "text").dropna().join(F.broadcast(known), "doc_id").select(
        "doc_id", "text", "toxic", F.xxhash64("text").alias("text_key")).write.parquet(path)
    known = spark.read.parquet(path)
    # A text that many rows repeat is one piece of evidence.
    once = known.groupBy("text_key", "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    texts = known.join(F.broadcast(once), "doc_id", "left_semi")
    n_toxic, n_clean = texts.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    insults = sorted({_folded_word(word) for word in INSULTS})
    counts = texts.select("text", "toxic").mapInArrow(_distinct_words, "word string, toxic int").groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("in_toxic"), F.count_if(F.col("toxic") == 0).alias("in_clean"))
    insult = F.col("word").isin(insults)
    in_toxic = F.col("in_toxic") + F.when(insult, PRIOR_TEXTS).otherwise(0)
    weight = F.log((in_toxic + 0.5) / (n_toxic + 1.0)) - F.log((F.col("in_clean") + 0.5) / (n_clean + 1.0))
    learned = counts.withColumn("weight", weight).where(
        insult | ((F.col("in_toxic") >= MIN_TOXIC_TEXTS) & (F.col("weight") >= MIN_WEIGHT)))
    strongest = learned.orderBy(~insult, F.desc(F.col("weight") * F.col("in_toxic")), "word").limit(MAX_WORDS)
    weights = dict.fromkeys(insults, UNSEEN_WEIGHT) | {r.word: max(r.weight, 0.0) for r in strongest.collect()}
    sums = known.select("text", "toxic").mapInArrow(_weigher(weights), "amount double, toxic int").toArrow()
    return Lexicon(weights, *_fit_line(sums["amount"].to_numpy(), sums["toxic"].to_numpy()))


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `score` (0 to 1, higher: more likely toxic) and `n_toxic_words` to rows with a
    column `text`; columns of these names are replaced.  A null text counts as empty, and
    an empty text scores like one without any word of the lexicon."""
    given = docs.drop("score", "n_toxic_words")
    schema = StructType([*given.schema.fields, StructField("score", DoubleType()), StructField("n_toxic_words", LongType())])
    place = [name.lower() for name in given.columns].index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = automaton(lexicon.weights)
        for batch in batches:
            found = [weigh(matcher, text.as_py() or "") for text in batch.column(place)]
            odds = lexicon.slope * np.array([amount for amount, _ in found]) + lexicon.offset
            added = [pa.array(1 / (1 + np.exp(-odds)), pa.float64()), pa.array([n for _, n in found], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=schema.names)

    return given.mapInArrow(score, schema)


def _folded_word(word: str) -> str:
    return fold(word).strip()


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = sorted(set(fold(text).split()))
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "toxic": pa.array([toxic] * len(words), pa.int32())})


def _weigher(weights: dict[str, float]):
    def weigh_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = automaton(weights)
        for batch in batches:
            amounts = [weigh(matcher, text)[0] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"amount": pa.array(amounts, pa.float64()), "toxic": batch["toxic"]})

    return weigh_texts


def _fit_line(amounts: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one value, by Newton's method.

    Made-up texts, a toxic one with an insult and a clean one without, join the labelled
    ones, so that the line rises and stays finite whatever the labels are.
    """
    x = np.concatenate([amounts, [0.0, 1.0]])
    y = np.concatenate([toxic, [0.0, 1.0]])
    rows, line = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-rows @ line))
        bend = rows.T @ (rows * (chance * (1 - chance))[:, None]) + RIDGE * np.eye(2)
        step = np.linalg.solve(bend, rows.T @ (y - chance) - RIDGE * line)
        line += step
        if np.abs(step).max() < 1e-9:
            break
    return max(float(line[0]), 0.0), float(line[1])
