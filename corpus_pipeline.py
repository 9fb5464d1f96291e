"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir) with the documents its predecessor kept and
returns those it keeps, with the same columns; the last returns packed pieces.  `run`
writes every stage's result to the shared work area, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm import contamination, jobs, near_copies, packing, quality, repeats
from carrel.session import work_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that fail no rule of the current quality policy."""
    return quality.quality_ledger(docs).where(quality.passes()).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id.  Rows that share
    an id are one document; rows without an id are kept."""
    groups = near_copies.near_copy_groups(docs)
    later = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing left go."""
    left = repeats.remove_repeats(docs, whole_characters=True).where("text != ''")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.  Rows without an id are told apart by their text."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.lit("no id"), "text"))
    leaks = contamination.find_leaks(
        docs.select(key.alias("doc_id"), "text"), jobs.read_texts(spark, base_dir, "benchmark"))
    leaking = leaks.select(F.col("doc_id").alias("_key")).distinct()
    return docs.withColumn("_key", key).join(leaking, "_key", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its sequence and place there."""
    return packing.pack_documents(
        docs, jobs.tokenizer("byte_bpe_50k.json"), jobs.SEQUENCE_TOKENS, end_id=0, with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.read_texts(spark, base_dir)
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
