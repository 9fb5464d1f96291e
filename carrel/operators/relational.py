"""Generic table operators: projections, filters, top-n, counts, unions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrel.functions.arrays import array_pick, sorted_ids_or_null


def project(df: DataFrame, columns: list[Column | str]) -> DataFrame:
    """Column list with renames and constants."""
    return df.select(*columns)


def filter_in(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose column equals one of ``values`` (null never matches).
    The IN-list is pushed to the Parquet scan."""
    return df.filter(F.col(column).isin(list(values)))


def top_n(df: DataFrame, order_by: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered 1..n.

    ``row_number() <= n`` over a global order is planned as a per-partition
    group limit before the single-partition exchange, so each task forwards at
    most ``n`` rows.  ``order_by`` should break every tie.
    """
    ranked = df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    return ranked.filter(F.col(rank_col) <= n)


def top_n_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Per group, the first ``n`` rows; also limited per partition before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def preview(df: DataFrame, columns: list[str], n: int, order_by: list[Column]) -> DataFrame:
    ranked = top_n(df.select(*columns), order_by, n)
    return ranked.select("rank", *columns)


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """COUNT(*) as one row; an empty input gives 0 (global aggregate)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def collect_ids(df: DataFrame, predicate: Column, by: list[str], id_col: str = "id", out: str = "ids") -> DataFrame:
    """Per group, the ascending ids of matching rows; null when none match.

    ``collect_list`` is aggregated partially on each partition first.
    """
    return df.groupBy(*by).agg(
        sorted_ids_or_null(F.collect_list(F.when(predicate, F.col(id_col)))).alias(out)
    )


def pick_each(df: DataFrame, array_col: str, positions: list[int], out: str = "picked") -> DataFrame:
    """One row per input row and position with the guarded n-th element."""
    n = F.explode(F.array(*[F.lit(int(p)) for p in positions])).alias("n")
    expanded = df.select("*", n)
    return expanded.withColumn(out, array_pick(F.col(array_col), F.col("n")))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union aligned by position."""
    result = dfs[0]
    for other in dfs[1:]:
        result = result.union(other)
    return result


def table_census(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table, all counted in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return union_all(*parts)


def stamp_rows(df: DataFrame, columns: list[str], now: datetime | None = None) -> DataFrame:
    """Set ``columns`` to one instant for every row of the write.

    Without ``now`` the query's current timestamp is used, which Spark fixes
    once per query, so all rows agree.
    """
    instant = F.lit(now) if now is not None else F.current_timestamp()
    return df.withColumns({c: instant for c in columns})
