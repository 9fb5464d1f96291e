"""Resource catalog operators: amenity lists, catalog listing and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.functions.text import strip_ws
from carrel.operators.relational import top_n


def rooms(resources: DataFrame, room_types: list[str]) -> DataFrame:
    return resources.filter(F.col("type").isin(list(room_types)))


def ladder_pairs(ids: DataFrame, ladder: list[str], id_col: str = "resource_id") -> DataFrame:
    """Every id paired with every ladder entry (an inline VALUES list)."""
    values = F.array(*[F.lit(v) for v in ladder])
    return ids.select(F.col(id_col).alias("resource_id"), F.explode(values).alias("amenity"))


def missing_pairs(wanted: DataFrame, existing: DataFrame) -> DataFrame:
    """Wanted (resource_id, amenity) pairs with no equal stored pair; wanted rows
    are not de-duplicated and null amenities never match."""
    return wanted.join(existing.select("resource_id", "amenity"), ["resource_id", "amenity"], "left_anti")


def assign_prefix_lists(
    rooms_df: DataFrame, ladder: list[str], prefix_lengths: list[int], order_by: list[Column] | None = None
) -> DataFrame:
    """The k-th room (by ``order_by``, default ascending id) gets the first
    ``prefix_lengths[k-1]`` ladder entries; rooms beyond the template get none.

    Only as many rooms as the template has lists are ranked (a per-partition
    limited top-n), so the numbering never gathers the whole table.
    """
    order = order_by or [F.col("id").asc()]
    numbered = top_n(rooms_df.select("id"), order, len(prefix_lengths), rank_col="position")
    lengths = F.array(*[F.lit(int(n)) for n in prefix_lengths])
    ladder_arr = F.array(*[F.lit(v) for v in ladder])
    with_list = numbered.withColumn("_len", F.element_at(lengths, F.col("position").cast("int")))
    exploded = with_list.select(
        F.col("position").cast("int").alias("position"),
        F.col("id").alias("resource_id"),
        F.posexplode(F.slice(ladder_arr, 1, F.col("_len"))).alias("_pos", "amenity"),
    )
    return exploded.select("position", "resource_id", "amenity", (F.col("_pos") + 1).cast("int").alias("rank"))


def clean_amenities(amenities: DataFrame) -> DataFrame:
    """Distinct (resource_id, amenity) pairs with amenity text trimmed."""
    return (
        amenities.select("resource_id", strip_ws(F.col("amenity")).alias("amenity"))
        .filter(F.col("amenity").isNotNull())
        .distinct()
    )


def resource_catalog(resources: DataFrame, amenities: DataFrame) -> DataFrame:
    """Every resource with its sorted, distinct amenities ([] when none).

    The set is built per resource with a partial aggregate, so duplicate pairs
    collapse before the shuffle; pairs of unknown resources drop out in the
    left join.
    """
    per_resource = (
        amenities.select("resource_id", strip_ws(F.col("amenity")).alias("amenity"))
        .groupBy("resource_id")
        .agg(F.array_sort(F.collect_set("amenity")).alias("amenities"))
    )
    joined = resources.select("id", "name", "type", "floor", "status").join(
        per_resource, F.col("id") == F.col("resource_id"), "left"
    )
    arr = F.coalesce(F.col("amenities"), F.array().cast("array<string>"))
    return joined.select(
        "id", "name", "type", "floor", "status",
        arr.alias("amenities"), F.size(arr).cast("int").alias("amenity_count"),
    )


def amenity_coverage(rooms_df: DataFrame, amenities: DataFrame) -> DataFrame:
    """Per floor and trimmed amenity: rooms offering it, available ones, and
    their summed capacity (null capacity counts 0)."""
    pairs = clean_amenities(amenities)
    joined = rooms_df.select("id", "floor", "status", "capacity").join(
        pairs, F.col("id") == F.col("resource_id"), "inner"
    )
    return joined.groupBy("floor", "amenity").agg(
        F.count(F.lit(1)).alias("rooms"),
        F.count_if(F.col("status") == "AVAILABLE").alias("available_rooms"),
        F.sum(F.coalesce(F.col("capacity"), F.lit(0))).cast("long").alias("capacity"),
    )
