"""Spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced character turns one into the
other.  That character lies in one half of the word, so the other half stands unchanged
at its end of the near word.  Words that share such a half meet in one block.  Each block
holds an FM-index of its words, separated by delimiters: a half is matched exactly, then
the search goes on across the other half and allows one error.  All searches of a block
run together, as arrays of suffix-rank intervals.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.session import work_path

WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS, MIN_COUNT = 5, 3
# A word is a variant of a near word that is this many times as frequent.
FORM_RATIO = 2
# Rows of a block, on average: an index of so many words takes some 100 MB.
BLOCK_ROWS = 100_000

_FOUND = "word string, n_near long, form_n long, form string"


def count_words(docs: DataFrame) -> DataFrame:
    """The words (runs of letters, A-Z in lower case) of the column `text` with at least 5
    characters and 3 occurrences, and their occurrences `n`.  A null text has no words."""
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0))
    long_words = F.filter(words, lambda word: F.length(word) >= MIN_LETTERS)
    return docs.select(F.explode(long_words).alias("word")).groupBy("word").agg(
        F.count("word").alias("n")).where(F.col("n") >= MIN_COUNT)


def group_variants(vocabulary: DataFrame) -> DataFrame:
    """For each word of a vocabulary (`word`, distinct and of 2 letters at least, and `n`):
    `n_near`, its near words; `form`, the most frequent near word (of equal ones the first
    in code-point order) if it is at least twice as frequent, with its count `form_n`; and
    `root`, the word at the end of the chain of forms, or the word itself."""
    spark = vocabulary.sparkSession
    folder = work_path(spark, "spelling")
    vocabulary.select("word", "n").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    n_words, largest = words.agg(F.count("word"), F.max("n")).first()

    blocks = max(1, math.ceil(4 * n_words / BLOCK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = _meeting("start", words).unionByName(_meeting("end", words)).withColumn("block", F.pmod(F.xxhash64("side", "half"), F.lit(blocks)))
    found = rows.groupBy("side", "block").applyInArrow(_search_block, _FOUND)
    # One row for each side of a word at most.
    near = found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    joined = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    frequent = F.col("form_n") >= FORM_RATIO * F.col("n")
    joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")

    # Each form is twice as frequent as its variant, which bounds the length of a chain;
    # every round doubles the part of the chain that a link spans.
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    longest = math.log(max(largest or 1, MIN_COUNT), FORM_RATIO)
    for number in range(math.ceil(math.log2(longest + 1))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(
            f"{folder}/links-{number}")
        links = spark.read.parquet(f"{folder}/links-{number}")
    return forms.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of the column `text` grouped by `group_variants`."""
    return group_variants(count_words(docs))


def _half_size(side: str, length: Column) -> Column:
    """Letters of the half at that side; the middle letter belongs to the end."""
    return F.floor(length / 2) if side == "start" else F.ceil(length / 2)


def _meeting(side: str, words: DataFrame) -> DataFrame:
    """Each word under the half that it searches with (`asks`), and under the halves that
    near words, which may be a letter shorter or longer, search with."""
    length = F.length("word")
    sizes = F.array_distinct(F.transform(
        F.array(length, length - 1, length + 1), lambda near: _half_size(side, near).cast("int")))
    size = F.col("size")
    return words.select("word", "n", F.explode(sizes).alias("size")).select(
        F.lit(side).alias("side"),
        F.substring("word", F.lit(1) if side == "start" else length - size + 1, size).alias("half"),
        "word", "n", (size == _half_size(side, length)).alias("asks"))


class WordIndex:
    """An FM-index of words that each end in a delimiter (letter 0).

    Rows are the suffixes of all words in order; the rows that start with some string are
    an interval [low, high).  All methods take and return arrays, for many searches at once.
    """

    def __init__(self, letters: np.ndarray, starts: np.ndarray):
        """`letters` of all words, each with its delimiter; words begin at `starts`."""
        size = len(letters)
        self.size, self.n_words, self.n_letters = size, len(starts), int(letters.max(initial=0))
        order = _suffix_order(letters)
        before = letters[order - 1]
        first = np.zeros(size, dtype=bool)
        first[starts] = True
        before[first[order]] = 0
        self.before = before
        self.whole_words = np.searchsorted(starts, order[first[order]])
        keys = before * size + np.arange(size)
        by_letter = np.argsort(keys, kind="stable")
        self.keys = keys[by_letter]
        self.rank = np.empty(size, dtype=np.int64)
        self.rank[by_letter] = np.arange(size)
        same = before[by_letter[1:]] == before[by_letter[:-1]]
        self.last_seen = np.full(size, -1)
        self.last_seen[by_letter[1:][same]] = by_letter[:-1][same]

    def extend(self, letter: np.ndarray | int, bound: np.ndarray) -> np.ndarray:
        """Bounds of the rows that start with the letter and then what the given rows start with."""
        return np.searchsorted(self.keys, letter * self.size + bound)

    def all_extensions(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every letter that stands before the rows of an interval: the number of the interval,
        the letter and the bounds extended by it.  Small intervals are read row by row, in
        large ones every letter is tried."""
        small = high - low <= self.n_letters
        number = np.repeat(np.flatnonzero(small), (high - low)[small])
        row = low[number] + _places(high[small] - low[small])
        new = (self.last_seen[row] < low[number]) & (self.before[row] != 0)
        number, row = number[new], row[new]
        large = np.flatnonzero(~small)
        tried = np.repeat(large, self.n_letters)
        letter = np.tile(np.arange(1, self.n_letters + 1), len(large))
        number, letter = np.append(number, tried), np.append(self.before[row], letter)
        low = np.append(self.rank[row], self.extend(letter[len(row):], low[tried]))
        high = self.extend(letter, high[number])
        found = low < high
        return number[found], letter[found], low[found], high[found]


def _places(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... size - 1 for each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _suffix_order(letters: np.ndarray) -> np.ndarray:
    """Suffixes in order up to their delimiter, those equal up to it by their place; compared
    by their first letter, then by twice as many letters in each round."""
    size, ends = len(letters), np.flatnonzero(letters == 0)
    rank = letters + len(ends)
    rank[ends] = np.arange(len(ends))
    width = 1
    while True:
        later = np.minimum(np.arange(size) + width, size - 1)
        keys = rank * (size + rank.max() + 1) + rank[later]
        # A delimiter is unique, so what stands behind it doesn't count.
        order = np.argsort(keys, kind="stable")
        rank = np.empty(size, dtype=np.int64)
        rank[order] = np.cumsum(np.append(0, np.diff(keys[order]) != 0))
        if rank[order[-1]] == size - 1:
            return order
        width *= 2


def near_pairs(index: WordIndex, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
               halves: np.ndarray, half_is_start: bool) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the searched words and of their near words in the index.

    A search reads a word from its last letter to its first: `halves` letters exactly, then
    the others with one error.  With `half_is_start` the words are written backwards.  A
    letter next to an equal one can be added or left out at several places that give the
    same word; only the place nearest to the end of the word counts, so no pair is found
    by both halves or twice.
    """
    letter_at = lambda number, place: letters[starts[number] + place]
    number = np.arange(len(starts))
    low, high = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), index.n_words)
    for done in range(int(halves.max(initial=0))):
        left = np.flatnonzero(halves > done)
        letter = letter_at(left, lengths[left] - 1 - done)
        low[left], high[left] = index.extend(letter, low[left]), index.extend(letter, high[left])
    rest = lengths - halves  # letters that are still to be read
    free = rest.copy()
    wrong = [np.zeros(0, dtype=np.int64)] * 4  # searches after their error: number, low, high, rest
    pairs = []
    while len(number) or len(wrong[0]):
        # Go on with the searches that had their error; those at the start of the word end here.
        n, lo, hi, left = wrong
        letter = np.where(left > 0, letter_at(n, np.maximum(left - 1, 0)), 0)
        lo, hi = index.extend(letter, lo), index.extend(letter, hi)
        ended = (left == 0) & (lo < hi)
        pairs.append((n[ended], index.whole_words[lo[ended]]))
        going = (left > 0) & (lo < hi)
        wrong = [[n[going], lo[going], hi[going], left[going] - 1]]

        # Let every other search have its error here.
        some = rest > 0
        next_letter = np.where(some, letter_at(number, np.maximum(rest - 1, 0)), 0)
        which, letter, lo, hi = index.all_extensions(low, high)
        other = some[which] & (letter != next_letter[which])
        wrong.append([number[which[other]], lo[other], hi[other], rest[which[other]] - 1])
        if half_is_start:
            added = letter != next_letter[which]
            unique = (rest < 2) | (letter_at(number, np.maximum(rest - 2, 0)) != next_letter)
        else:
            read = rest < lengths[number]
            last_letter = np.where(read, letter_at(number, np.minimum(rest, lengths[number] - 1)), 0)
            added = (rest < free)[which] & (letter != last_letter[which])
            unique = last_letter != next_letter
        wrong.append([number[which[added]], lo[added], hi[added], rest[which[added]]])
        left_out = some & unique
        wrong.append([number[left_out], low[left_out], high[left_out], rest[left_out] - 1])
        wrong = [np.concatenate(parts) for parts in zip(*wrong)]

        # Then read on without an error.
        number, letter, rest, free = number[some], next_letter[some], rest[some] - 1, free[some]
        low, high = index.extend(letter, low[some]), index.extend(letter, high[some])
    return tuple(np.concatenate(parts) for parts in zip(*pairs)) if pairs else (number, number)


def _search_block(key: tuple, rows: pa.Table) -> pa.Table:
    """The near words, among those of the block, of the words that search in it."""
    half_is_start = key[0].as_py() == "start"
    words = rows.group_by("word").aggregate([("n", "max"), ("asks", "any")]).sort_by("word")
    texts, counts = words["word"].to_pylist(), words["n_max"].to_numpy()
    read = [text[::-1] for text in texts] if half_is_start else texts
    codes = np.frombuffer("\0".join([*read, ""]).encode("utf-32-le"), "<u4")
    letters = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    starts = np.append(0, np.flatnonzero(codes == 0)[:-1] + 1)
    lengths = np.diff(starts, append=len(codes)) - 1
    asking = np.flatnonzero(words["asks_any"].to_numpy())
    halves = lengths[asking] // 2 if half_is_start else -(-lengths[asking] // 2)
    number, near = near_pairs(WordIndex(letters, starts), letters, starts[asking], lengths[asking], halves, half_is_start)
    # The words are sorted, so a stable order by falling count puts the best form first.
    order = np.argsort(-counts, kind="stable")
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    best = np.full(len(asking), len(order))
    np.minimum.at(best, number, place[near])
    found = np.flatnonzero(best < len(order))
    forms = order[best[found]]
    return pa.table({
        "word": words["word"].take(asking[found]), "n_near": np.bincount(number, minlength=len(asking))[found],
        "form_n": counts[forms], "form": words["word"].take(forms)})
