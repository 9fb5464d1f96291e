"""Jobs over the text tables of a folder: `job(spark, base_dir)` reads
`<base_dir>/<table>.parquet`, applies one operator with production parameters to
the whole table and returns a row per document (or per piece of one)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm import (
    chat,
    contamination,
    licenses,
    near_copies,
    packing,
    quality,
    repeats,
    shards,
    token_counts,
    token_files,
    toxicity,
)
from carrel.session import work_path
from carrel.sources.tables import table_path

SHARD_BYTES = 64 << 20
SEQUENCE_TOKENS = 2048
TOXIC_SCORE = 0.7


def read_texts(spark: SparkSession, base_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(base_dir, table))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    docs = read_texts(spark, base_dir).select("doc_id", "text")
    return quality.quality_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.BASE_POLICY)).alias("base_failed"),
        quality.passes().alias("kept"),
        "n_capitals", "n_lines", "failed_rules",
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document; shards hold 64 MB of text at most."""
    docs = read_texts(spark, base_dir).select("doc_id", "text")
    return shards.assign_shards(docs, SHARD_BYTES, keys=["doc_id"]).drop("text")


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and labels of every document; the score is the strength of
    its strongest detection."""
    docs = read_texts(spark, base_dir).select("doc_id", "text")
    labels = F.array_sort(F.array_distinct(F.concat("phrases.label", "licenses.label")))
    return licenses.scan_licenses(docs).select(
        "doc_id", "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").cast("long").alias("first_word"),
        F.array_max("phrases.first").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.strength", "licenses.strength")), F.lit(0.0)).alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain text turns and describe them from what was
    written: their turns, and the text that the model is trained on."""
    turns = conversations.select("conv_id", "turn", "role", F.array(chat.content_part("text", text=F.col("text")))
                                 .alias("content"))
    written = chat.format_conversations(turns).select(
        "conv_id", chat.formatted(F.col("segments")).alias("conversation"), "segments")
    read = written.select("conv_id", "conversation", chat.read_turns(F.col("conversation")).alias("turns"),
                          chat.trained_text(F.col("segments")).alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("conversation").cast("long").alias("formatted_chars"),
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_texts(spark, base_dir), tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0)


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, and how much of it fits a sequence."""
    docs = read_texts(spark, base_dir).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0))
                                              .cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def token_file_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to token files and describe them from what is read back."""
    folder = work_path(spark, "token-files")
    token_files.write_token_files(read_texts(spark, base_dir), tokenizer("word_bpe_49k.json"), folder, end_id=1)
    return token_files.read_token_digests(spark, folder).withColumnRenamed("key", "doc_id")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contamination.find_leaks(read_texts(spark, base_dir), read_texts(spark, base_dir, "benchmark"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_copies.near_copy_groups(read_texts(spark, base_dir))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return repeats.remove_repeats(read_texts(spark, base_dir).select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score of every document.

    The lexicon learns from the labels of two thirds of the documents, by a hash of their
    ids; the others are held out, so that its scores can be judged on them.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_texts(spark, base_dir).select("doc_id", "text")
    labels = read_texts(spark, base_dir, "labels").where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    lexicon = toxicity.learn_lexicon(docs, labels)
    return toxicity.score_texts(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "n_toxic_words")
