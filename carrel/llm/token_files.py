"""Token ids in Arrow files of equal-length sequences.

A data set is a folder of Arrow IPC files and an index.  Each file holds record
batches of two columns, `ids` and `mask`, both fixed-size lists of `SEQUENCE`
values, so any sequence is read in place by its number, with no offsets to follow
and nothing to decode.  The documents' ids follow each other without gaps; only a
file's last sequence is padded, and the mask is false there.  The index (Parquet)
has the place of each document.

Files are written in ascending order of the key, nulls first.  A null text is a
document of the end id alone.  Every attempt of a task writes a file of its own
name and the index lists those of the attempts that succeeded, so lost executors
and repeated tasks leave the data set right.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrel.llm.textblocks import text_blocks
from carrel.llm.vocabularies import broadcast_file, word_encoder

SEQUENCE = 2048
BATCH_SEQUENCES = 128
BATCH_IDS = SEQUENCE * BATCH_SEQUENCES

# Text encoded at once: the more, the more often a word stands in it again.
ENCODED_BYTES = 4 << 20

INDEX = "key long, file string, part int, first long, n_tokens long"


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of all texts, each followed by `end_id`; returns the index."""
    content = broadcast_file(docs.sparkSession, tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(content.value)
        part, output = TaskContext.get().partitionId(), None
        for batch in batches:
            for block in text_blocks(batch, "text", ENCODED_BYTES):
                output = output or TokenWriter(f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.arrow",
                                               encoder.tokenizer.get_vocab_size())
                ids, offsets = encoder.encode(block.column("text"))
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                first = output.written + offsets[:-1]
                output.write(ids)
                count = block.num_rows
                yield pa.RecordBatch.from_arrays(
                    [block.column("key"), pa.array([output.name] * count), pa.array([part] * count, pa.int32()),
                     pa.array(first), pa.array(np.diff(offsets))],
                    names=["key", "file", "part", "first", "n_tokens"])
        if output:
            output.close()

    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document back: (key, start, n_tokens, ids_crc32), where `start`
    counts the ids of all documents before it and the checksum covers its ids as
    little-endian 32-bit numbers."""
    def read(rows: pa.Table) -> pa.Table:
        source = TokenFile(rows.column("file")[0].as_py())
        sums = [zlib.crc32(source.ids(first, count).astype("<u4").tobytes())
                for first, count in zip(rows.column("first").to_pylist(), rows.column("n_tokens").to_pylist())]
        return rows.select(["key", "part", "first", "n_tokens"]).append_column("ids_crc32", pa.array(sums, pa.int64()))

    index = spark.read.parquet(f"{folder}/index")
    # One row per file: the files before it tell where it starts.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("file_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start"))
    found = index.groupBy("file").applyInArrow(read, "key long, part int, first long, n_tokens long, ids_crc32 long")
    return found.join(starts, "part").select(
        "key", (F.col("file_start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


class TokenWriter:
    """Appends ids to one file, a full batch of sequences at a time."""

    def __init__(self, name: str, vocabulary: int) -> None:
        self.name, self.written, self.waiting = name, 0, np.zeros(0, dtype=_id_type(vocabulary))
        kind = pa.from_numpy_dtype(self.waiting.dtype)
        self.schema = pa.schema({"ids": pa.list_(kind, SEQUENCE), "mask": pa.list_(pa.bool_(), SEQUENCE)})
        filesystem, path = fs.FileSystem.from_uri(name)
        self.stream = filesystem.open_output_stream(path)
        self.output = ipc.new_file(self.stream, self.schema)

    def write(self, ids: np.ndarray) -> None:
        self.written += len(ids)
        self.waiting = np.concatenate([self.waiting, ids.astype(self.waiting.dtype)])
        while len(self.waiting) >= BATCH_IDS:
            self._put(self.waiting[:BATCH_IDS], BATCH_IDS)
            self.waiting = self.waiting[BATCH_IDS:]

    def close(self) -> None:
        if len(self.waiting):
            self._put(np.pad(self.waiting, (0, -len(self.waiting) % SEQUENCE)), len(self.waiting))
        self.output.close()
        self.stream.close()

    def _put(self, ids: np.ndarray, used: int) -> None:
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), SEQUENCE)
                   for values in (ids, np.arange(len(ids)) < used)]
        self.output.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, name: str) -> None:
        filesystem, path = fs.FileSystem.from_uri(name)
        self.reader = ipc.open_file(filesystem.open_input_file(path))
        self.number, self.batch = -1, np.zeros(0)

    def ids(self, first: int, count: int) -> np.ndarray:
        """`count` ids from place `first` on; only the batches they lie in are read."""
        parts = []
        for number in range(first // BATCH_IDS, -(-(first + count) // BATCH_IDS)):
            begin = number * BATCH_IDS
            parts.append(self._values(number)[max(first - begin, 0):first + count - begin])
        return np.concatenate(parts)

    def _values(self, number: int) -> np.ndarray:
        if number != self.number:
            self.number, self.batch = number, self.reader.get_batch(number).column("ids").values.to_numpy()
        return self.batch


def _id_type(vocabulary: int) -> type:
    return np.uint16 if vocabulary <= 1 << 16 else np.uint32
