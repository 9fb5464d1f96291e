"""Quality rules kept as a ledger of failure bits.

Each rule is evaluated once per document.  The ledger stores the measurements
the rules looked at and one bit per failed rule, so a policy (a versioned set of
rules) is a bit mask: applying another version, or asking what a rule costs,
reads the ledger and never the texts again.

A null text counts as an empty one.  Empty and very short texts fail
`few_words`.  Columns of the input whose names the ledger uses are replaced;
all others pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.columns import bind

SPACE_RUN = "[ \\t-\\r]+"
WINDOW = 8  # words; a power of two

# Rule names by bit, lowest first, with the condition under which a document
# fails.  New rules go to the end: stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "20 * n_symbols > word_chars",
    "capitals": "2 * n_capitals > word_chars",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 40 * n_words",
}

# Policies by version: the rules that reject a document.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("few_words", "repeated_passages"),
    2: ("few_words", "repeated_passages", "symbols", "capitals", "repeated_lines", "long_words"),
}
BASE_POLICY, CURRENT_POLICY = 1, 2


def policy_mask(version: int) -> int:
    """The bits of the rules in a policy."""
    names = list(RULES)
    return sum(1 << names.index(name) for name in POLICIES[version])


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents with their measurements and `failed_rules`, a bit per rule.

    Measurements: n_words; word_chars (code points in words); n_symbols;
    n_capitals; n_lines (lines with a word) and n_dup_lines (those equal to an
    earlier one); n_repeat_words (words inside 8-word windows that the text holds
    twice or more).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    measured = (
        docs.withColumn("_words", F.array_remove(F.split(body, SPACE_RUN), ""))
        .withColumn("_lines", F.filter(F.split(body, "\n"), lambda line: line.rlike("[^ \\t-\\r]")))
        .withColumn("_windows", _window_hashes(F.col("_words")))
        .withColumn("_repeats", _repeated_starts(F.col("_windows")))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": _count(body, "[#*$%&|<>]+"),
            "n_capitals": _count(body, "\\p{Lu}+"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": _covered_words(F.col("_repeats")),
        })
        .drop("_words", "_lines", "_windows", "_repeats")
    )
    bits = [F.when(F.expr(failed), F.lit(1 << bit).cast("long")).otherwise(F.lit(0).cast("long"))
            for bit, failed in enumerate(RULES.values())]
    ledger = bits[0]
    for bit in bits[1:]:
        ledger = ledger.bitwiseOR(bit)
    return measured.withColumn("failed_rules", ledger)


def passes(version: int = CURRENT_POLICY) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version))) == 0


def rule_ablation(ledger: DataFrame) -> DataFrame:
    """What each rule does in each policy: (policy, rule, failed, failed_alone).

    `failed_alone` counts the documents that only this rule rejects: those the
    policy would keep without it.  Documents are first counted per bit pattern,
    so only the patterns are shuffled.
    """
    patterns = ledger.groupBy("failed_rules").agg(F.count("*").alias("n_docs"))
    names = list(RULES)
    entries = F.array(*[
        F.struct(F.lit(version).alias("policy"), F.lit(name).alias("rule"),
                 F.lit(1 << names.index(name)).cast("long").alias("bit"),
                 F.lit(policy_mask(version)).cast("long").alias("mask"))
        for version, members in POLICIES.items() for name in members
    ])
    return (
        patterns.select("failed_rules", "n_docs", F.explode(entries).alias("e"))
        .groupBy("e.policy", "e.rule")
        .agg(
            F.sum(F.expr("if(failed_rules & e.bit != 0, n_docs, 0)")).alias("failed"),
            F.sum(F.expr("if(failed_rules & e.mask = e.bit, n_docs, 0)")).alias("failed_alone"),
        )
    )


def _count(text: Column, runs: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, runs, ""))).cast("long")


def _window_hashes(words: Column) -> Column:
    """A hash of the words of each window, by its first word.

    Hashes of 2, 4 and 8 words are each made of two hashes of half as many.
    """
    hashes, width = F.transform(words, lambda word: F.xxhash64(word)), 1
    while width < WINDOW:
        hashes = _joined(hashes, width)
        width *= 2
    return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def _joined(hashes: Column, width: int) -> Column:
    return bind(hashes, lambda all_: F.transform(all_, lambda h, at: F.xxhash64(h, F.get(all_, at + width))))


def _repeated_starts(windows: Column) -> Column:
    """Sorted first words of the windows that occur twice or more.  Texts without
    any, which are most, are recognised before anything is sorted."""
    def repeated(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        found = bind(ranked, lambda r: F.filter(
            r, lambda x, at: F.coalesce(F.get(r, at - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(r, at + 1)["h"] == x["h"], F.lit(False))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(found["i"])).otherwise(
            F.array().cast("array<int>"))

    return bind(windows, repeated)


def _covered_words(starts: Column) -> Column:
    """Words inside the windows that begin at the given sorted words."""
    return F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("words")),
        lambda at, first: F.struct(
            first.alias("last"), (at["words"] + F.least(F.lit(WINDOW), first - at["last"])).alias("words")),
        lambda at: at["words"],
    )
