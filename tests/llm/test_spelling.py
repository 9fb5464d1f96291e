"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from carrel.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def grouped(counts):
    found = {}
    for word, n in counts.items():
        others = sorted((-counts[other], other) for other in counts if near(word, other))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        found[word] = [form, word, n, len(others), counts[form] if form else None]
    for row in found.values():
        while found[row[1]][0]:
            row[1] = found[row[1]][0]
    return {word: tuple(row) for word, row in found.items()}


def test_variants_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    for letters, size, most in (("ab", 300, 9), ("abcdéß", 800, 7), ("xyz漢😀", 300, 30)):
        words = {"".join(rng.choice(letters) for _ in range(rng.randrange(2, most))) for _ in range(size)}
        for word in list(words)[:40]:
            place = rng.randrange(len(word))
            words |= {word[:place] + word[place + 1:] or "a", word[:place] + letters[0] + word[place:]}
        counts = {word: rng.choice([1, 2, 3, 4, 8, 20, 50]) for word in words}
        found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
        assert {r.word: tuple(r)[1:] for r in found} == grouped(counts) and len(found) == len(counts)


def test_words_of_texts_are_counted(spark):
    texts = ["Kitten kitten, KITTEN! kiten_kiten;kiten ÉCLAIR", None, "", "éclair ÉCLAIR ÉCLAIR cat cat cat", "a" * 5000 + " sitten" * 9]
    counts = Counter(re.findall("[A-Za-zÀ-ÿ]+", " ".join(re.sub("[A-Z]", lambda c: c[0].lower(), t or "") for t in texts)))
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, n int")
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert found == grouped({word: n for word, n in counts.items() if n >= 3 and len(word) >= 5})
    assert found["kiten"][:2] == (None, "kiten") and found["kitten"][:2] == ("sitten", "sitten")


def test_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
