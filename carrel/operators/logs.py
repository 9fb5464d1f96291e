"""Setup-run log operators: keyword search and labelling of service log lines,
per-group heads and tails, last-write-wins step outcomes, run verdicts and
container readiness.

Keyword rules match anywhere in a line and ignore ASCII case.  Per-group
"first n" and "last n" are row_number windows with a small n, which Spark
limits on every partition before the shuffle, so a service that writes a large
share of all lines sends at most n rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.functions.sweeps import chunked_running_sum
from carrel.functions.text import strip_ws
from carrel.operators.relational import top_n_per_group

# Trailing white space of a log line, carriage returns included.
TRAILING_WS = r"[ \t\r\n\f\u000B]+$"

# Keyword presets (unanchored alternatives, ASCII case ignored).
SEEDING_ERRORS = ["error", "failed", "exception"]
START_UP_ERRORS = ["error", "failed", "cannot", "unable"]

# Line labels in rule order; the first rule that matches wins.
LINE_RULES = [
    ("cache_fault", "parent snapshot.*does not exist"),
    ("error", "error|failed|cannot|unable|exception"),
    ("cache_hit", "cached|using cache"),
]
OTHER_LABEL = "other"

# Labels of image build logs: a lost parent layer is a fault of the build cache.
CACHE_FAULT = r"parent snapshot[\s\S]*does not exist"
BUILD_ERRORS = ["error", "failed", CACHE_FAULT]
BUILD_RULES = [("cache_fault", CACHE_FAULT), ("error", "error|failed"), ("cache_hit", "cached|using cache")]


def any_word(words: list[str]) -> str:
    return "|".join(words)


def matches(c: Column, pattern: str) -> Column:
    """Case-insensitive (ASCII) unanchored regular-expression match."""
    return c.rlike("(?i)(" + pattern + ")")


def grep_lines(logs: DataFrame, pattern: str, column: str = "line") -> DataFrame:
    return logs.filter(matches(F.col(column), pattern))


def label_column(c: Column, rules: list[tuple[str, str]] = LINE_RULES, other: str = OTHER_LABEL) -> Column:
    expr = None
    for label, pattern in rules:
        expr = (F.when if expr is None else expr.when)(matches(c, pattern), F.lit(label))
    return expr.otherwise(F.lit(other))


def classify_lines(logs: DataFrame, rules: list[tuple[str, str]] = LINE_RULES) -> DataFrame:
    return logs.withColumn("label", label_column(F.col("line"), rules))


def rstrip_line(c: Column) -> Column:
    return F.regexp_replace(c, TRAILING_WS, "")


def ordered_join(pairs: Column, sep: str) -> Column:
    """Join the text field of (order, text) structs in order."""
    return F.array_join(F.transform(F.array_sort(pairs), lambda x: x["t"]), sep)


def error_digest(
    logs: DataFrame, keys: list[str], pattern: str, n: int | None = 4, sep: str = "; "
) -> DataFrame:
    """Per group with a match: number of matching lines and the first ``n``
    (by line_no) with trailing white space removed, joined by ``sep``."""
    hits = grep_lines(logs, pattern).select(*keys, "line_no", "line")
    counts = hits.groupBy(*keys).agg(F.count(F.lit(1)).alias("matches"))
    head = hits if n is None else top_n_per_group(hits, keys, [F.col("line_no").asc()], n).drop("rank")
    digests = head.groupBy(*keys).agg(
        ordered_join(F.collect_list(F.struct(F.col("line_no").alias("o"), rstrip_line(F.col("line")).alias("t"))), sep)
        .alias("digest")
    )
    return counts.join(digests, keys)


def tail_per_key(logs: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The last ``n`` lines (by line_no) of each group; from_end 1 is the last."""
    ranked = top_n_per_group(logs, keys, [F.col("line_no").desc()], n, rank_col="from_end")
    return ranked.withColumn("from_end", F.col("from_end").cast("int"))


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Per key the row with the largest ``order_col``: an aggregate of the
    maximum struct, combined on each partition before the shuffle."""
    rest = [c for c in df.columns if c not in keys and c != order_col]
    latest = df.groupBy(*keys).agg(F.max(F.struct(order_col, *rest)).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in [order_col, *rest]])


def number_rows(df: DataFrame, key: str, order_col: str, name: str, chunk: int = 4096) -> DataFrame:
    """Number rows from 1 per key in ``order_col`` order.

    The numbers are a running count, computed per chunk of ``chunk``
    consecutive ``order_col`` values and offset by the earlier chunks' counts,
    so a key that holds most of the rows is still numbered by many tasks.
    Rows with equal ``order_col`` get consecutive numbers in any order.
    """
    ones = df.withColumn("_one", F.lit(1))
    numbered = chunked_running_sum(ones, [key], order_col, [], "_one", name, chunk)
    return numbered.drop("_one").withColumn(name, F.col(name).cast("int"))


def run_summary(steps: DataFrame) -> DataFrame:
    """Per run: 'step: status' of each final step in name order, and passed
    unless some final status is FAILED."""
    final = latest_per_key(steps.select("run_id", "step", "seq", "status"), ["run_id", "step"], "seq")
    return final.groupBy("run_id").agg(
        ordered_join(
            F.collect_list(F.struct(F.col("step").alias("o"), F.concat_ws(": ", "step", "status").alias("t"))), ", "
        ).alias("statuses"),
        (~F.bool_or(F.col("status") == "FAILED")).alias("passed"),
    )


def step_counts(steps: DataFrame) -> DataFrame:
    final = latest_per_key(steps.select("run_id", "step", "seq", "status"), ["run_id", "step"], "seq")
    return final.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(F.col("status") == "FAILED").alias("failed_steps"),
        F.count_if(F.col("status") == "WARNING").alias("warning_steps"),
        F.count_if(F.col("status") == "SKIPPED").alias("skipped_steps"),
    ).withColumn("passed", F.col("failed_steps") == 0)


def build_retry_plan(steps: DataFrame, logs: DataFrame, step: str = "Build images") -> DataFrame:
    """Per run with an image build: its last status, error lines, cache faults and cache hits
    of the run's logs, whether to build again without the cache (after a failed build or a
    cache fault), and the first four error lines of a failed build."""
    final = latest_per_key(steps.where(F.col("step") == step).select("run_id", "seq", "status"), ["run_id"], "seq")
    counts = classify_lines(logs.select("run_id", "line"), BUILD_RULES).groupBy("run_id").agg(
        F.count_if(F.col("label").isin("cache_fault", "error")).alias("error_lines"),
        F.count_if(F.col("label") == "cache_fault").alias("cache_faults"),
        F.count_if(F.col("label") == "cache_hit").alias("cache_hits"))
    digests = error_digest(logs, ["run_id"], any_word(BUILD_ERRORS)).select("run_id", "digest")
    joined = final.join(counts, "run_id", "left").join(digests, "run_id", "left")
    n = {name: F.coalesce(name, F.lit(0)).cast("long") for name in ("error_lines", "cache_faults", "cache_hits")}
    failed = F.coalesce(F.col("status") == "FAILED", F.lit(False))
    return joined.select(
        "run_id", F.col("status").alias("build_status"), *[column.alias(name) for name, column in n.items()],
        (failed | (n["cache_faults"] > 0)).alias("rebuild"), F.when(failed, F.coalesce("digest", F.lit(""))).alias("errors"))


def is_running(state: Column) -> Column:
    return F.lower(strip_ws(state)) == "running"


def readiness(elements: DataFrame, keys: list[str]) -> DataFrame:
    """Per snapshot: running and total valid elements, and 'name: state' of
    the others ordered by name then state (a missing value shows as empty)."""
    valid = F.col("valid") & F.col("element").isNotNull()
    name, state = F.coalesce(F.col("name"), F.lit("")), F.coalesce(F.col("state"), F.lit(""))
    other = F.when(valid & ~F.coalesce(is_running(F.col("state")), F.lit(False)), F.struct(
        name.alias("n"), state.alias("s"), F.concat(name, F.lit(": "), state).alias("t")
    ))
    return elements.groupBy(*keys).agg(
        F.count_if(valid & F.coalesce(is_running(F.col("state")), F.lit(False))).alias("running"),
        F.count_if(valid).alias("total"),
        F.array_join(F.transform(F.array_sort(F.collect_list(other)), lambda x: x["t"]), ", ").alias("others"),
        F.bool_and(F.col("valid")).alias("valid"),
    )
