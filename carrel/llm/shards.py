"""Shards by extendible hashing: a directory over the leading bits of a hash.

The directory starts with one bucket.  Only a bucket above the byte limit splits,
on its next hash bit, so light regions stay in few shards and heavy ones get
many.  Bytes are summed per hash prefix first and the directory is worked out on
these sums.  The prefix has `SPARE_BITS` more bits than equal buckets would need.

The hash covers the key columns and the text, so what still exceeds the limit at the
last bit is a group of copies or holds a very long text.  Such a bucket is cut into
pages by a running sum of its bytes.  So no shard exceeds the limit, except one that
consists of a single text above it: texts are never cut.

A null text has no bytes, and null keys hash like any other value.  Input columns
named like a result are replaced; all others pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrel.session import work_path

SPARE_BITS = 6
BROADCAST_BITS = 18  # a directory of 2 ** 18 rows of five numbers takes about 10 MB
CHUNK_SHARDS = 16  # pages are numbered in chunks of about so many shards

RESULTS = ("n_bytes", "shard", "shard_depth", "shard_bytes")


def assign_shards(docs: DataFrame, limit: int, keys: list[str], text: str = "text") -> DataFrame:
    """Documents with `n_bytes`, `shard` (its hash bits, then chunk and page if it has
    several; "0" is the only shard of a small table), `shard_depth` and
    `shard_bytes` (the bytes of all pages together)."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    depth = (total // limit).bit_length() + SPARE_BITS
    rows = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.shiftrightunsigned(F.xxhash64(*keys, text), 64 - depth).alias("prefix"))
    path = f"{work_path(docs.sparkSession, 'shards')}/directory"
    shard_directory(rows.select("prefix", "n_bytes"), limit, depth).write.parquet(path)
    directory = docs.sparkSession.read.parquet(path)
    placed = rows.join(F.broadcast(directory) if depth <= BROADCAST_BITS else directory, "prefix")
    bits = F.lpad(F.conv(_leading_bits(depth).cast("string"), 10, 2), F.col("shard_depth"), "0")
    placed = placed.withColumn("shard", F.when(F.col("shard_depth") == 0, F.lit("0")).otherwise(bits))
    if not directory.where(F.col("shard_bytes") > limit).isEmpty():
        fits = F.col("shard_bytes") <= limit
        placed = placed.where(fits).unionByName(_cut_into_pages(placed.where(~fits), limit))
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name.lower() not in RESULTS]
    return placed.select(*kept, *RESULTS)


def shard_directory(rows: DataFrame, limit: int, depth: int) -> DataFrame:
    """The directory of rows (prefix, n_bytes): for each prefix in use, the depth and
    bytes of its bucket, and the largest text of the prefix that can share a page.

    A bucket's depth is the smallest at which it fits the limit, because every
    bucket above it had to split.
    """
    sums = rows.groupBy("prefix").agg(
        F.sum("n_bytes").alias("prefix_bytes"),
        F.coalesce(F.max(F.when(~_fills_a_page(limit), F.col("n_bytes"))), F.lit(0)).alias("largest"))
    buckets = sums.select(
        "prefix", "prefix_bytes", "largest", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("shard_depth"),
    ).withColumn("bucket", _leading_bits(depth))
    sizes = buckets.groupBy("shard_depth", "bucket").agg(F.sum("prefix_bytes").alias("shard_bytes"))
    final = sizes.where((F.col("shard_bytes") <= limit) | (F.col("shard_depth") == depth))
    return (
        buckets.join(final, ["shard_depth", "bucket"])
        .groupBy("prefix", "largest").agg(F.min(F.struct("shard_depth", "shard_bytes")).alias("leaf"))
        .select("prefix", "largest", "leaf.*")
    )


def _cut_into_pages(rows: DataFrame, limit: int) -> DataFrame:
    """Rows of buckets above the limit, with chunk and page added to their shard.

    A page begins every `limit - largest + 1` bytes, so the text that reaches over its
    end still fits.  Texts above half the limit have a page each.  Copies have nothing
    to tell them apart, so a random number deals them to chunks and orders them there.
    """
    chunk = F.floor(F.col("at") * F.ceil(F.col("shard_bytes") / (CHUNK_SHARDS * limit)))
    dealt = rows.withColumn("at", F.rand(0)).withColumn("chunk", chunk).withColumn("alone", _fills_a_page(limit))
    chunks = Window.partitionBy("prefix", "chunk", "alone").orderBy("at")
    before = F.sum("n_bytes").over(chunks.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n_bytes")
    page = F.when(F.col("alone"), F.concat(F.lit("text-"), F.row_number().over(chunks).cast("string"))).otherwise(
        F.floor(before / (F.lit(limit + 1) - F.col("largest"))).cast("string"))
    return dealt.withColumn("shard", F.concat_ws(".", "shard", F.col("chunk").cast("string"), page)).drop("at", "chunk", "alone")


def _fills_a_page(limit: int) -> Column:
    return 2 * F.col("n_bytes") > limit


def _leading_bits(depth: int) -> Column:
    """The first `shard_depth` bits of a prefix."""
    return F.expr(f"shiftright(prefix, {depth} - shard_depth)")
