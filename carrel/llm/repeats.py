"""Removal of long byte strings that an earlier document already has.

Every byte covered by a string of `LENGTH` bytes that also starts in a document with
a smaller id is removed; overlaps count, and all texts are judged as they came.

1. Each window of `LENGTH` bytes is assigned to its anchor, the smallest hash among
   its short substrings, so equal windows have equal anchors and neighbours mostly
   share one.  Anchors found in one text only are dropped.
2. The strings around the other anchors are gathered by anchor.  In each bucket their
   intervals are expanded breadth-first: those of places with a longer common prefix
   follow from the shorter ones by a Burrows-Wheeler step backward, until the prefix has
   `LENGTH` bytes.  An interval then holds all places of one window, and the smallest
   document among them keeps it.
3. The removed spans meet their documents again.

Equal texts count as one until the end.  Whatever a task sees twice in one block of
text is settled there, so a passage that a third of all documents have reaches a
bucket once per block, not once per document.

Null texts are empty; null ids come after all others.  Rows with the same id are the
same document and remove nothing from each other.  Input columns named like a result
are replaced; all others pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm.textblocks import text_blocks, text_bytes, window_hashes, word_hashes
from carrel.session import work_path

LENGTH = 50
ANCHOR = 16  # bytes hashed for an anchor
LAST = 2**63 - 1

# Bytes by which windows are first ordered, bytes added by each extension, and the
# lengths at which intervals of one owner are dropped.
SEED, STEP = 8, 2
CHECKED = (8, 12, 16, 24, 32, 40, LENGTH)

# What an entry of an anchor is for: found elsewhere too, it is reported (OPEN); it is
# known to be shared and is passed on (KNOWN); it only tells that a text has it (WITNESS).
OPEN, KNOWN, WITNESS = 0, 1, 2

ENTRY = np.dtype([("anchor", "<u4"), ("first", "<i4"), ("count", "u1"), ("kind", "u1")])
# Bytes that one task sorts at once, on average.  The number of buckets follows from it.
BUCKET_BYTES = 16 << 20

OWNER = np.dtype([("doc", "<i8"), ("text_key", "<i8")])

SPAN = "doc long, text_key long, first int, end int"


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (doc, text_key, first, end) of bytes to remove; they may overlap.
    `docs` has doc, text_key (a hash of the text) and text."""
    spark = docs.sparkSession
    folder = work_path(spark, "repeats")
    # Anchors take about as many bytes as the text they come from.
    buckets = _buckets(spark, docs.agg(F.sum(F.octet_length("text"))), 1)

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                yield from _anchor_rows(block, buckets)

    def cut_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                yield from _string_rows(block, string_buckets)

    anchors = docs.mapInArrow(find_anchors, "bucket int, entries binary, owners binary")
    shared = anchors.groupBy("bucket").applyInArrow(
        _shared_anchors, "doc long, text_key long, anchor long, first int, count int")
    places = shared.groupBy("doc", "text_key").agg(F.collect_list(F.struct("anchor", "first", "count")).alias("places"))
    places.write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    length = F.aggregate("places", F.lit(0).cast("long"), lambda total, place: total + place["count"] + (LENGTH - 1))
    string_buckets = _buckets(spark, places.agg(F.sum(length)), 4)
    texts = docs.join(places, ["doc", "text_key"])
    strings = texts.mapInArrow(
        cut_strings, "bucket int, data binary, lengths binary, firsts binary, owners binary, known boolean")
    return strings.groupBy("bucket").applyInArrow(_settle_strings, SPAN)


def _buckets(spark: SparkSession, total: DataFrame, per_partition: int) -> int:
    """Enough buckets for the bytes in `total`, and some for every shuffle partition."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(per_partition * partitions, (total.first()[0] or 0) // BUCKET_BYTES + 1)


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Documents with n_bytes, n_removed, n_spans and `kept`, the remaining bytes.

    With `whole_characters` only characters that are covered entirely go, and `text`
    is replaced by what remains.  Other columns pass through.
    """
    spark = docs.sparkSession
    results = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"}
    others = [name for name in docs.columns if name.lower() not in {*results, "text"}]
    keyed = docs.select(
        F.struct(*others).alias("others"), "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), F.xxhash64("text").alias("text_key"))
    folder = work_path(spark, "repeated-spans")
    repeated_spans(keyed.select("doc", "text_key", "text")).write.parquet(f"{folder}/spans")
    copies = _later_copies(keyed.select("doc", "text_key", F.octet_length("text").alias("end")))
    spans = spark.read.parquet(f"{folder}/spans").unionByName(copies)
    spans = spans.groupBy("doc", "text_key").agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    marked = keyed.join(spans, ["doc", "text_key"], "left").select("others", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                yield _kept_text(block, whole_characters)

    schema = marked.drop("spans").schema
    for name, kind in results.items():
        schema = schema.add(name, kind)
    text = F.col("kept").cast("string") if whole_characters else F.col("text")
    columns = [text.alias("text") if name.lower() == "text" else F.col("others")[name].alias(name)
               for name in docs.columns if name.lower() not in results]
    return marked.mapInArrow(cut, schema).select(*columns, *results)


def _later_copies(texts: DataFrame) -> DataFrame:
    """A span over the whole text of every document whose text came before."""
    first = texts.groupBy("text_key").agg(F.min("doc").alias("original"))
    return (texts.where(F.col("end") >= LENGTH).join(first, "text_key").where("doc > original")
            .select("doc", "text_key", F.lit(0).alias("first"), F.col("end").cast("int").alias("end")))


def _owners(block: pa.RecordBatch) -> np.ndarray:
    owners = np.zeros(block.num_rows, dtype=OWNER)
    for name in OWNER.names:
        owners[name] = block.column(name).to_numpy()
    return owners


def _anchor_rows(block: pa.RecordBatch, buckets: int) -> Iterator[pa.RecordBatch]:
    """The anchors of all texts: one row for each bucket."""
    owners = _owners(block)
    by_text = np.lexsort((owners["doc"], owners["text_key"]))
    _, once = np.unique(owners["text_key"][by_text], return_index=True)
    if len(once) < len(owners):  # the smallest document stands for all with its text
        once = np.sort(by_text[once])
        block, owners = block.take(pa.array(once)), owners[once]
    data, offsets = text_bytes(block.column("text"))
    if len(data) < LENGTH:
        return
    smallest = _sliding_minimum(window_hashes(data, ANCHOR), LENGTH - ANCHOR + 1)
    usable = np.ones(len(data) + 1, dtype=bool)
    for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        usable[max(low, high - LENGTH + 1):high] = False
    usable = usable[:len(smallest)]
    changes = usable.copy()
    changes[1:] &= (smallest[1:] != smallest[:-1]) | ~usable[:-1]
    first = np.flatnonzero(changes)
    ends = np.flatnonzero(usable & ~np.append(usable[1:] & ~changes[1:], False)) + 1
    # A run of one repeated byte has one anchor for long: its count must fit a byte.
    parts = -(-(ends - first) // 255)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    anchor = np.repeat(smallest[first], parts)
    first, ends = np.repeat(first, parts) + 255 * nth, np.repeat(ends, parts)
    text = np.searchsorted(offsets, first, side="right") - 1
    entries = np.zeros(len(first), dtype=ENTRY)
    entries["anchor"] = anchor >> np.uint64(32)
    entries["first"] = first - offsets[text]
    entries["count"] = np.minimum(ends - first, 255)

    bucket = (anchor % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((text, anchor))
    same = anchor[order][1:] == anchor[order][:-1]
    other_text = text[order][1:] != text[order][:-1]
    group = np.cumsum(np.concatenate([[True], ~same])) - 1
    several = np.zeros(group[-1] + 1 if len(group) else 0, dtype=bool)
    several[group[1:][same & other_text]] = True
    known = np.zeros(len(entries), dtype=bool)
    known[order] = several[group]
    witness = order[np.flatnonzero(np.concatenate([[True], ~same])[:len(order)] & several[group])]
    entries["kind"][known] = KNOWN
    extra = entries[witness]
    extra["kind"] = WITNESS
    bucket = np.concatenate([np.where(known, text % buckets, bucket), bucket[witness]])
    entries, text = np.concatenate([entries, extra]), np.concatenate([text, text[witness]])
    yield from _by_bucket(bucket, buckets, {"entries": entries, "owners": owners[text]})


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbours, by the first of them."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def _by_bucket(bucket: np.ndarray, buckets: int, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(bounds))
    arrays = [pa.array(used.astype(np.int32))]
    for values in columns.values():
        ordered = values[order]
        arrays.append(pa.array([ordered[bounds[b]:bounds[b + 1]].tobytes() for b in used], pa.binary()))
    yield pa.RecordBatch.from_arrays(arrays, names=["bucket", *columns])


def _joined(column: pa.ChunkedArray, kind: np.dtype | str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _shared_anchors(rows: pa.Table) -> pa.Table:
    """The anchors of a bucket that several texts have, with their places."""
    entries, owners = _joined(rows.column("entries"), ENTRY), _joined(rows.column("owners"), OWNER)
    order = np.lexsort((owners["text_key"], entries["anchor"]))
    order = order[entries["kind"][order] != KNOWN]
    anchor, text = entries["anchor"][order], owners["text_key"][order]
    begins = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(order)])
    ends = np.append(begins, len(order))[1:]
    # A witness speaks for several texts, so even copies of its own text meet the others there.
    several = text[begins] != text[ends - 1]
    several[np.searchsorted(begins, np.flatnonzero(entries["kind"][order] == WITNESS), side="right") - 1] = True
    shared = np.repeat(several, ends - begins)
    found = np.concatenate([np.flatnonzero(entries["kind"] == KNOWN), order[shared & (entries["kind"][order] == OPEN)]])
    entries, owners = entries[found], owners[found]
    return pa.table({
        "doc": owners["doc"], "text_key": owners["text_key"], "anchor": entries["anchor"].astype(np.int64),
        "first": entries["first"], "count": entries["count"].astype(np.int32)})


def _string_rows(block: pa.RecordBatch, buckets: int) -> Iterator[pa.RecordBatch]:
    """The strings around the anchors of all texts, by anchor; a string that a smaller
    document of the block has as well is known to be removed."""
    data, offsets = text_bytes(block.column("text"))
    places = block.column("places")
    counts = np.diff(places.offsets.to_numpy())
    anchor, first, count = (values.to_numpy() for values in places.flatten().flatten())
    text = np.repeat(np.arange(block.num_rows), counts)
    owners, lengths, start = _owners(block)[text], count + LENGTH - 1, offsets[text] + first
    known = _has_smaller_owner(_string_hashes(_cut(data, start, lengths), lengths), owners["doc"])[0]
    bucket = np.where(known, text, anchor) % buckets
    for settled in (False, True):
        order = np.flatnonzero(known == settled)
        order = order[np.argsort(bucket[order], kind="stable")]
        strings = data[:0] if settled else _cut(data, start[order], lengths[order])
        after = np.concatenate([[0], np.cumsum(lengths[order])])
        used, bounds = np.unique(bucket[order], return_index=True)
        spans = list(zip(bounds.tolist(), [*bounds[1:].tolist(), len(order)]))
        columns = [pa.array([strings[after[low]:after[high]].tobytes() for low, high in spans], pa.binary())]
        for values in (lengths.astype("<i4"), first.astype("<i4"), owners):
            columns.append(pa.array([values[order[low:high]].tobytes() for low, high in spans], pa.binary()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), *columns, pa.array([settled] * len(used), pa.bool_())],
            names=["bucket", "data", "lengths", "firsts", "owners", "known"])


def _cut(data: np.ndarray, start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pieces of the data, one after another."""
    before = np.cumsum(lengths) - lengths
    return data[np.arange(lengths.sum()) + np.repeat(start - before, lengths)]


def _string_hashes(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return word_hashes(strings, np.zeros(len(strings), dtype=bool), np.cumsum(lengths) - lengths)


def _has_smaller_owner(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string whether a smaller document has an equal one, and the number of
    the first of its equals by document."""
    order = np.lexsort((docs, hashes))
    begins = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])[:len(order)]
    original = np.zeros(len(order), dtype=np.int64)
    original[order] = order[np.flatnonzero(begins)[np.cumsum(begins) - 1]]
    return docs > docs[original], original


def _settle_strings(rows: pa.Table) -> pa.Table:
    """The spans to remove of all strings in a bucket."""
    lengths, firsts = _joined(rows.column("lengths"), "<i4"), _joined(rows.column("firsts"), "<i4")
    owners = _joined(rows.column("owners"), OWNER)
    sizes = [len(value) // 4 for value in rows.column("lengths").to_pylist()]
    known = np.repeat(np.array(rows.column("known").to_pylist(), dtype=bool), sizes)
    done = np.flatnonzero(known)
    spans = [(done, firsts[done], firsts[done] + lengths[done])]
    at = np.flatnonzero(~known)
    if len(at):
        data = _joined(rows.column("data"), np.uint8)
        later, original = _has_smaller_owner(_string_hashes(data, lengths[at]), owners["doc"][at])
        spans.append((at[later], firsts[at[later]], firsts[at[later]] + lengths[at[later]]))
        start = np.cumsum(lengths[at]) - lengths[at]
        distinct = np.unique(original)
        number, low, high = _removed_runs(
            _cut(data, start[distinct], lengths[at[distinct]]), lengths[at[distinct]], owners["doc"][at[distinct]])
        # Equal strings inside one document lose the same bytes.
        same = np.flatnonzero(~later)
        begin = np.searchsorted(number, np.searchsorted(distinct, original[same]), side="left")
        runs = np.searchsorted(number, np.searchsorted(distinct, original[same]), side="right") - begin
        run = np.arange(runs.sum()) + np.repeat(begin - np.cumsum(runs) + runs, runs)
        string = np.repeat(at[same], runs)
        spans.append((string, firsts[string] + low[run], firsts[string] + high[run]))
    string, first, end = (np.concatenate(part) for part in zip(*spans))
    return pa.table({"doc": owners["doc"][string], "text_key": owners["text_key"][string],
                     "first": first.astype(np.int32), "end": end.astype(np.int32)})


def _removed_runs(data: np.ndarray, lengths: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (string, first, end) of bytes whose windows a smaller document has."""
    counts = lengths - (LENGTH - 1)
    string = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(string)) - np.repeat(np.cumsum(counts) - counts, counts)
    owner = docs[string]
    removed = smallest_owners(data, (np.cumsum(lengths) - lengths)[string] + nth, owner) < owner
    begins, ends = removed.copy(), removed.copy()
    begins[1:] &= ~removed[:-1] | (nth[1:] == 0)
    ends[:-1] &= ~removed[1:] | (nth[1:] == 0)
    first = np.flatnonzero(begins)
    return string[first], nth[first], nth[np.flatnonzero(ends)] + LENGTH


def smallest_owners(data: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For the window of `LENGTH` bytes at each start, the smallest owner of an equal one.

    The windows are first put in the order of their last `SEED` bytes.  A backward
    extension then reads the `STEP` bytes before each and orders by them alone: the sort
    is stable, so this is the order of the longer strings, and an interval of equal
    strings splits where these bytes differ.  All intervals grow together, by increasing
    length up to `LENGTH`.  One that a single owner is left in has no window to remove
    and is never looked at again.
    """
    window, smallest = np.arange(len(starts)), owners[:0]
    strings = _numbers_at(data, starts + (LENGTH - SEED), ">u8")
    interval = np.zeros(len(starts), dtype=np.int32)
    for length in range(SEED, LENGTH + 1, STEP):
        if length > SEED:
            strings = _numbers_at(data, starts[window] + (LENGTH - length), ">u2")
        order = np.argsort(strings, kind="stable")
        window, interval, strings = window[order], interval[order], strings[order]
        begins = np.ones(len(window), dtype=bool)
        begins[1:] = (strings[1:] != strings[:-1]) | (interval[1:] != interval[:-1])
        interval = np.cumsum(begins, dtype=np.int32)
        if length in CHECKED:
            owner, first = owners[window], np.flatnonzero(begins)
            if not len(first):
                break
            smallest = np.minimum.reduceat(owner, first)[interval - 1]
            several = np.logical_or.reduceat(owner != smallest, first)[interval - 1]
            window, interval, smallest = window[several], interval[several], smallest[several]
    least = owners.copy()
    least[window] = smallest
    return least


def _numbers_at(data: np.ndarray, places: np.ndarray, kind: str) -> np.ndarray:
    """The bytes at each place as one number, in the order of byte strings."""
    kind = np.dtype(kind)
    return np.ndarray(max(len(data) - kind.itemsize + 1, 0), kind, data, strides=(1,))[places].astype(kind.newbyteorder("="))


def _kept_text(block: pa.RecordBatch, whole_characters: bool) -> pa.RecordBatch:
    data, offsets = text_bytes(block.column("text"))
    spans = block.column("spans")
    bounds = spans.offsets.to_numpy()
    first, end = (values.to_numpy() for values in spans.flatten().flatten())
    text = np.repeat(np.arange(block.num_rows), np.diff(bounds))
    depth = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(depth, offsets[text] + first, 1)
    np.add.at(depth, offsets[text] + end, -1)
    removed = np.cumsum(depth[:-1]) > 0
    if whole_characters and len(data):
        letters = np.flatnonzero((data & 0xC0) != 0x80)
        removed = np.repeat(np.logical_and.reduceat(removed, letters), np.diff(letters, append=len(data)))
    before = np.concatenate([[0], np.cumsum(removed)])
    starts = removed.copy()
    starts[1:] &= ~removed[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    starts[inner] = removed[inner]
    runs = np.concatenate([[0], np.cumsum(starts)])
    kept = [data[low:high][~removed[low:high]].tobytes() for low, high in zip(offsets[:-1], offsets[1:])]
    found = [pa.array(np.diff(offsets)), pa.array(np.diff(before[offsets])), pa.array(np.diff(runs[offsets])),
             pa.array(kept, pa.binary())]
    return pa.RecordBatch.from_arrays(
        [block.column("others"), block.column("text"), *found],
        names=["others", "text", "n_bytes", "n_removed", "n_spans", "kept"])
