"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link when their sets of 5-word shingles overlap by 80 % or more of
their union; groups are the connected components of the links.

The join is exact.  Shingles fall into two classes, frequent and rare, ordered rare
first.  Sets that link differ in few shingles, so

- if one of them has enough rare shingles, both have `EVIDENCE` in common among the
  first fifth (and a little more) of their rare shingles, indexed one by one;
- otherwise almost all of both is frequent, and some pair of neighbours in the order
  of their frequent shingles is the same.  These documents index such two-shingle
  combinations over a longer prefix.  Passages that many documents share thus bring
  together only documents that consist of them.

Every set has a sketch of about a bit per shingle, which rules out most candidates that
don't link, and none that do (see `_sketch`).  Only for the others whole sets are fetched
and compared.  To link a large group without comparing
all its pairs, every document is first compared with the plainest one it shares a key
with (that with the fewest rare shingles, then the longest).  Pairs still in different groups then meet
by their rare shingles, or, where these are few, by what they change: if documents do
not both link to a plainer one, they can only link to each other if they share some
of their changes against it (see `_changed_alike`).  Equal sets are one node throughout.

A text with one to four words has them all as its only shingle; a null text or one
without words has none and links with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.textblocks import IS_SPACE, mix, text_blocks, text_bytes, window_hashes, word_hashes, word_spans
from carrel.operators.components import connected_components
from carrel.session import work_path

SHINGLE = 5
EVIDENCE = 4  # rare shingles that a candidate pair of larger sets must share
SMALL_SET = 50  # shingles; below this, one is enough

# A shingle is frequent if more documents than this have it.  The table of frequent
# ones is sent to all tasks and holds 8 bytes each, for so many at most.
FREQUENT = 20
MAX_FREQUENT = 1 << 18

KEYS = "doc_id long, n_shingles long, set_key long, n_rare long, rare array<long>, frequent array<long>, sketch array<long>"


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of docs (doc_id, text);
    `component_id` is the smallest doc_id of the document's group."""
    spark = docs.sparkSession
    folder = work_path(spark, "near-copies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    documents = stored(index_keys(docs, frequent_shingles(docs)), "documents")
    keys = stored(_shared_keys(documents), "keys")
    nodes = keys.select(F.col("set_key").alias("node")).distinct()

    pairs = stored(_possible(_plainest_partners(keys), documents), "pairs")
    links = stored(_verified(pairs, stored(_sets_of(docs, documents, _ends(pairs)), "sets")), "links")
    groups = stored(connected_components(nodes, links), "groups")
    still_open = stored(_open_keys(keys.join(groups, F.col("set_key") == F.col("node"))), "open-keys")
    references = stored(_references(still_open.where("combined")), "references")
    pairs = stored(_possible(_open_pairs(still_open.where("not combined")), documents), "open-pairs")
    compared = _ends(pairs).unionByName(_ends(references.select(F.col("set_key").alias("src"), F.col("reference").alias("dst"))))
    sets = stored(_sets_of(docs, documents, compared.distinct()), "open-sets")
    changes = stored(_changes(references, sets), "changes")
    pairs = pairs.unionByName(_changed_alike(changes)).distinct()
    near = changes.where("not far").select(F.col("set_key").alias("src"), F.col("reference").alias("dst"))
    more = stored(_verified(pairs, sets).unionByName(near), "more-links")
    groups = connected_components(nodes, links.unionByName(more))

    grouped = documents.select("doc_id", "n_shingles", "set_key").join(
        groups, F.col("set_key") == F.col("node"), "left").withColumn(
        "group", F.coalesce("component", "set_key"))
    smallest = grouped.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    linked = grouped.where("n_shingles > 0").join(smallest, "group")
    alone = grouped.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return linked.select(columns).unionByName(alone.select(columns))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after another, and
    len + 1 offsets into them."""
    data, offsets = text_bytes(pc.ascii_lower(texts.fill_null("")))
    outside = IS_SPACE[data]
    starts, bounds = word_spans(outside, offsets)
    words = word_hashes(data, outside, starts)
    windows = window_hashes(words, SHINGLE)
    sets = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= SHINGLE:
            sets.append(np.unique(windows[low:high - SHINGLE + 1]))
        else:
            sets.append(window_hashes(words[low:high], high - low) if high > low else words[:0])
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that more than `FREQUENT` documents have, sorted.

    Every task keeps the most frequent ones it has seen, so a shingle may be missed;
    that costs candidates, never links.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, times = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                new, more = np.unique(shingle_sets(block.column("text"))[0], return_counts=True)
                seen, place = np.unique(np.concatenate([seen, new]), return_inverse=True)
                times = np.bincount(place, np.concatenate([times, more]), len(seen)).astype(np.int64)
                if len(seen) > 4 * MAX_FREQUENT:
                    top = np.sort(np.argpartition(-times, MAX_FREQUENT)[:MAX_FREQUENT])
                    seen, times = seen[top], times[top]
        often = times > 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen[often].view(np.int64)), pa.array(times[often])], names=["shingle", "times"])

    counted = docs.select("text").mapInArrow(count, "shingle long, times long")
    found = (counted.groupBy("shingle").agg(F.sum("times").alias("times")).where(F.col("times") > FREQUENT)
             .orderBy(F.desc("times"), "shingle").limit(MAX_FREQUENT).select("shingle").toArrow())
    return np.sort(found.column("shingle").to_numpy().view(np.uint64))


def index_keys(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Each document's set size, set key (equal sets have the same) and index keys."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                shingles, offsets = shingle_sets(block.column("text"))
                often = np.isin(shingles, sent.value)
                rows = [_keys_of(shingles[low:high], often[low:high])
                        for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                set_key, n_rare, rare, pairs, sketch = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(np.diff(offsets)), pa.array(set_key, pa.int64()),
                     pa.array(n_rare, pa.int64()), _lists(rare), _lists(pairs), _lists(sketch)],
                    names=["doc_id", "n_shingles", "set_key", "n_rare", "rare", "frequent", "sketch"])

    return docs.mapInArrow(build, KEYS)


def _keys_of(shingles: np.ndarray, often: np.ndarray) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    size = len(shingles)
    rare, frequent = shingles[~often], shingles[often]
    # Linked sets lack at most a fifth of this set, and differ in a quarter in all.
    own, both = size // 5, size // 4
    if len(rare) >= own + EVIDENCE:
        pairs = shingles[:0]
    else:
        # A shingle that only this set has breaks two pairs of neighbours, one that
        # only the other has breaks one; one pair more must remain.
        length = 2 + own + both - 2 * len(rare) + 2 * min(EVIDENCE - 1, len(rare))
        pairs = window_hashes(frequent[:max(length, 2)], 2)
    return _set_key(shingles), len(rare), rare[:own + EVIDENCE], pairs, _sketch(shingles)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of shingles falls in each of as many places: a
    power of two, 64 at least and no fewer than the shingles.

    A shingle that only one of two sets has changes one bit, so their sketches differ in no
    more bits than the sets differ in shingles.
    """
    places = max(64, 1 << max(len(shingles) - 1, 0).bit_length())
    counts = np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.uint64)


def _set_key(shingles: np.ndarray) -> int:
    """The same number for equal sets."""
    if not len(shingles):
        return 0
    return int(np.bitwise_xor.reduce(mix(shingles + np.uint64(len(shingles)))).view(np.int64))


def _lists(arrays: tuple[np.ndarray, ...]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays).view(np.int64)))


def _shared_keys(documents: DataFrame) -> DataFrame:
    """Index keys of more than one set: (key, combined, set_key, n_shingles, n_rare, edits).

    `edits` are shingles that a partner found by a combined key surely lacks.  Most keys
    belong to one set alone, so keys are moved once, with nothing but their set, and the
    sets' sizes are added to those that are left.
    """
    # The last bit tells combined keys from single ones.
    single = documents.select(F.explode("rare").alias("key"), "set_key").withColumn("key", F.col("key").bitwiseAND(F.lit(-2)))
    combined = documents.select(F.explode("frequent").alias("key"), "set_key").withColumn("key", F.col("key").bitwiseOR(F.lit(1)))
    keys = single.unionByName(combined).repartition("key")
    shared = keys.groupBy("key").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"))
    # Grouping, join and distinct all work on the partitions by key that exist already.
    left = keys.join(shared.where("low < high").select("key"), "key").distinct()
    sizes = documents.select("set_key", "n_shingles", "n_rare").distinct()
    edits = F.greatest(F.col("n_rare") - (EVIDENCE - 1), F.lit(0))
    is_combined = F.col("key").bitwiseAND(F.lit(1)) == 1
    return left.join(sizes, "set_key").select(
        "key", is_combined.alias("combined"), "set_key", "n_shingles", "n_rare",
        F.when(is_combined, edits).otherwise(0).cast("long").alias("edits"))


def _ends(pairs: DataFrame) -> DataFrame:
    """The nodes of the pairs (src, dst), each once."""
    return pairs.select(F.explode(F.array("src", "dst")).alias("set_key")).distinct()


def _possible(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (src, dst) whose sketches leave a similarity of 80 % possible: linked sets
    differ in a ninth of their added sizes at most."""
    sketches = documents.select("set_key", "n_shingles", "sketch").join(_ends(pairs), "set_key", "left_semi").dropDuplicates(["set_key"])
    first, second = (sketches.select(F.col("set_key").alias(node), F.col("n_shingles").alias(f"{node}_size"), F.col("sketch").alias(f"{node}_sketch"))
                     for node in ("src", "dst"))
    # Folding a sketch gives that with half as many places; sizes differ by a quarter at most.
    short = "least(size(src_sketch), size(dst_sketch))"
    src, dst = (f"if(size({one}) = {short}, {one}, zip_with(slice({one}, 1, {short}), slice({one}, {short} + 1, {short}), (a, b) -> a ^ b))"
                for one in ("src_sketch", "dst_sketch"))
    differ = F.expr(f"aggregate(zip_with({src}, {dst}, (a, b) -> bit_count(a ^ b)), 0, (n, bits) -> n + bits)")
    return pairs.join(first, "src").join(second, "dst").where(9 * differ <= F.col("src_size") + F.col("dst_size")).select("src", "dst")


def _sets_of(docs: DataFrame, documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """The whole sets of the nodes (set_key), each once.

    A set's text is found by the id of one of its documents.  Where that id is null or
    several rows have it, the texts found are told apart by their own set keys.
    """
    rows = documents.groupBy("doc_id").agg(F.count("*").alias("n_rows")).withColumnRenamed("doc_id", "id")
    chosen = documents.join(nodes, "set_key").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")).join(
        rows, F.col("doc_id").eqNullSafe(F.col("id"))).select(
        "set_key", "id", (F.col("id").isNotNull() & (F.col("n_rows") == 1)).alias("alone"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                shingles, offsets = shingle_sets(block.column("text"))
                sets = [shingles[low:high] for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                set_keys = pa.array([_set_key(one) for one in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([set_keys, _lists(sets)], names=["set_key", "shingles"])

    schema = "set_key long, shingles array<long>"
    found = docs.join(chosen.where("alone"), F.col("doc_id") == F.col("id"), "left_semi").select("text").mapInArrow(build, schema)
    others = chosen.where("not alone")
    if others.isEmpty():
        return found
    texts = docs.join(others.select("id").distinct(), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text")
    more = texts.mapInArrow(build, schema).join(others.select("set_key"), "set_key", "left_semi").dropDuplicates(["set_key"])
    return found.unionByName(more)


def _may_link(a: str, b: str) -> Column:
    """Whether set sizes and edits leave a similarity of 80 % possible."""
    return F.expr(
        f"5 * least({a}.n_shingles, {b}.n_shingles) >= 4 * greatest({a}.n_shingles, {b}.n_shingles) and "
        f"4 * ({a}.edits + {b}.edits) <= least({a}.n_shingles - {a}.edits, {b}.n_shingles - {b}.edits)")


def _enough_evidence(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (src, dst) from rows (a, b, combined, smaller), one per key."""
    return (
        pairs.groupBy(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
        .agg(F.count("*").alias("n_keys"), F.max("combined").alias("combined"), F.min("smaller").alias("smaller"))
        .where((F.col("n_keys") >= EVIDENCE) | F.col("combined") | (F.col("smaller") < SMALL_SET))
        .select("src", "dst")
    )


def _plainest() -> Column:
    """Of some nodes the one with the fewest rare shingles, then the longest: a text that
    was shortened lacks what all others have."""
    return F.min(F.struct("n_rare", (-F.col("n_shingles")).alias("shortness"), "set_key", "n_shingles", "edits"))


def _plainest_partners(keys: DataFrame) -> DataFrame:
    """Every node with the plainest node among those that share a key."""
    hubs = keys.groupBy("key").agg(_plainest().alias("hub"))
    pairs = keys.alias("x").join(hubs.select("key", "hub.*").alias("h"), "key").where(
        (F.col("x.set_key") != F.col("h.set_key")) & _may_link("x", "h"))
    return _enough_evidence(pairs.select(F.col("x.set_key").alias("a"), F.col("h.set_key").alias("b"), "combined",
                                         F.least("x.n_shingles", "h.n_shingles").alias("smaller")))


def _open_keys(keys: DataFrame) -> DataFrame:
    """Keys that different groups share, with the nodes that may link by them."""
    fewest = keys.groupBy("key").agg(F.min("edits").alias("fewest"))
    able = keys.join(fewest, "key").where("4 * (edits + fewest) <= n_shingles - edits").drop("fewest")
    mixed = able.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return able.join(mixed.where("low < high").select("key"), "key")


def _open_pairs(keys: DataFrame) -> DataFrame:
    """All pairs in different groups that may link by these keys."""
    pairs = keys.alias("x").join(keys.alias("y"), "key").where(
        (F.col("x.component") < F.col("y.component")) & _may_link("x", "y"))
    return _enough_evidence(pairs.select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b"), "x.combined",
                                         F.least("x.n_shingles", "y.n_shingles").alias("smaller")))


def _references(keys: DataFrame) -> DataFrame:
    """(set_key, component, reference): nodes that share a key have a reference in common.

    It is the plainest node that any of the key's nodes shares a key with, so nearly
    all keys of a large group have the same.
    """
    plainest = keys.groupBy("key").agg(_plainest().alias("plainest"))
    seen = keys.join(plainest, "key").groupBy("set_key").agg(F.min("plainest").alias("plainest"))
    reference = keys.join(seen, "set_key").groupBy("key").agg(F.min("plainest").alias("plainest"))
    return keys.join(reference, "key").select(
        "set_key", "component", F.col("plainest.set_key").alias("reference")).distinct()


def _changes(references: DataFrame, sets: DataFrame) -> DataFrame:
    """What each node adds to its references and removes from them.

    With a added and r removed shingles, a node links to a reference of n shingles if
    4a + 5r <= n; that sum is its `distance`, and nodes beyond n are `far`.
    """
    own = sets.select("set_key", F.col("shingles").alias("own"))
    other = sets.select(F.col("set_key").alias("reference"), F.col("shingles").alias("other"))
    return (
        references.where("set_key != reference").join(own, "set_key").join(other, "reference")
        .select("set_key", "component", "reference", F.size("other").alias("size"),
                F.array_except("own", "other").alias("added"), F.array_except("other", "own").alias("removed"))
        .withColumn("distance", 4 * F.size("added") + 5 * F.size("removed"))
        .withColumn("far", F.col("distance") > F.col("size"))
    )


def _changed_alike(changes: DataFrame) -> DataFrame:
    """Pairs (src, dst) in different groups that may link, at least one of them far.

    Nodes x and y link if 9 times the number of changes they share is at least
    distance(x) + distance(y) - size.  Each node's changes are listed in one order, added
    before removed, and only the first are indexed, one more than may precede the first
    shared one.  A set of n shingles has n / 5 at most that a linked one lacks, and
    differs from it in n / 4 at most; and as x is far, y shares over a ninth of its distance.
    """
    listed = changes.select(
        "reference", "set_key", "component", "size", "distance", "far", F.concat("added", "removed").alias("changes"),
        F.size("added").alias("n_added"), F.size("removed").alias("n_removed"),
    ).withColumn("n", F.expr("size + n_added - n_removed")).withColumn(
        "first", F.expr("int(if(n_added > n div 5, n div 5, n div 4) + 1)"))
    x = listed.where("far").withColumn("change", F.explode(F.expr("slice(changes, 1, first)")))
    y = listed.withColumn("change", F.explode(F.expr(
        "slice(changes, 1, least(first, int(n_added + n_removed - distance div 9)))")))
    possible = F.expr("9 * (least(x.n_added, y.n_added) + least(x.n_removed, y.n_removed))"
                      " >= x.distance + y.distance - x.size")
    pairs = x.drop("changes").alias("x").join(y.drop("changes").alias("y"), ["reference", "change"]).where(
        (F.col("x.component") != F.col("y.component")) & possible)
    return pairs.select(F.least("x.set_key", "y.set_key").alias("src"),
                        F.greatest("x.set_key", "y.set_key").alias("dst")).distinct()


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets overlap by 80 % of their union."""
    first = sets.select(F.col("set_key").alias("src"), F.col("shingles").alias("left"))
    second = sets.select(F.col("set_key").alias("dst"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.join(first, "src").join(second, "dst")
            .select("src", "dst", common.alias("common"), (F.size("left") + F.size("right")).alias("total"))
            .where("100 * common >= 80 * (total - common)").select("src", "dst"))
