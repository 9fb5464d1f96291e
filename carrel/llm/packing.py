"""Packing documents into sequences of a fixed number of tokens.

Only documents longer than a sequence are cut, so that all their pieces but the
first fill one.  The other pieces are dealt at random into groups of some thousand
and each group is packed by itself: a first best-fit pass, then a local search that
moves documents between underfull sequences, or exchanges one for one or two for
one, whenever that makes full sequences fuller (the sum of squared fills grows),
until sequences run empty.  A group leaves about one underfull sequence.

A null text counts as empty: a document of the end id alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.llm.textblocks import text_blocks
from carrel.llm.vocabularies import broadcast_file, byte_level_ids

GROUP_DOCUMENTS = 8192

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents (doc_id, text) with the sequence and place each got.

    Returns doc_id, piece, start (ids of the document before the piece), length,
    ids_crc32, sequence_id and offset, and with `with_ids` the ids themselves.
    """
    # A row count comes from the files' footers; it only sets the number of groups.
    groups = max(1, docs.select("doc_id").count() // GROUP_DOCUMENTS)
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id, with_ids)
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        number, offset = place_pieces(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="group").assign(sequence_id=number + (int(key[0]) << 32), offset=offset)

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInPandas(pack, schema)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """The documents' ids, each document followed by `end_id`, in pieces."""
    content = broadcast_file(docs.sparkSession, tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                rows = []
                for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
                    ids = np.append(byte_level_ids(content.value, text or ""), np.uint32(end_id))
                    ids = ids.astype("<u4")
                    bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                        part = ids[start:end].tobytes()
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(part), part))
                columns = [pa.array(values, kind) for values, kind in zip(
                    zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids]
                yield pa.RecordBatch.from_arrays(columns[:len(names)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE + ", ids binary" * with_ids)


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset in it of every piece."""
    sequences = local_search(best_fit(lengths, capacity), lengths, capacity)
    number, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for i, members in enumerate(sequences):
        number[members] = i
        offset[members] = np.cumsum(lengths[members]) - lengths[members]
    return number, offset


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Longest first, each piece into the fullest sequence that has room for it."""
    sequences: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a sequence has room for exactly r more
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, number = capacity, len(sequences)
            sequences.append([])
        sequences[number].append(piece)
        by_room.setdefault(room - length, []).append(number)
        rooms |= 1 << (room - length)
    return sequences


def local_search(sequences: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty the least filled sequences into the room that others have left."""
    size = lengths.tolist()
    fill = [sum(size[piece] for piece in members) for members in sequences]
    fewest = -(-sum(fill) // capacity)
    improved = True
    while improved and sum(map(bool, fill)) > fewest:
        improved = False
        underfull = sorted((i for i, used in enumerate(fill) if 0 < used < capacity), key=fill.__getitem__)
        for at, giver in enumerate(underfull):
            for taker in underfull[:at:-1]:
                gain, give, take = _best_exchange(sequences[giver], sequences[taker], size, capacity - fill[taker])
                # Squared fills grow exactly if the taker ends above the giver's fill.
                if gain and fill[taker] + gain > fill[giver]:
                    for source, goal, moved in ((giver, taker, give), (taker, giver, take)):
                        for piece in moved:
                            sequences[source].remove(piece)
                            sequences[goal].append(piece)
                    fill[giver] -= gain
                    fill[taker] += gain
                    improved = True
    return [members for members in sequences if members]


def _best_exchange(giver: list[int], taker: list[int], size: list[int], room: int) -> tuple[int, tuple, tuple]:
    """The exchange that fills the taker's room best: (gain, given, taken back).
    One piece moves, or goes for one, or for two smaller ones, or two go for one."""
    if not room:
        return 0, (), ()
    pairs = [(a, b) for i, a in enumerate(giver) for b in giver[i + 1:]]
    back = [()] + [(a,) for a in taker]
    options = [((a,), taken) for a in giver for taken in back]
    options += [((a,), (b, c)) for a in giver for i, b in enumerate(taker) for c in taker[i + 1:]]
    options += [(pair, (b,)) for pair in pairs for b in taker]
    best = (0, (), ())
    for give, take in options:
        gain = sum(size[a] for a in give) - sum(size[b] for b in take)
        if best[0] < gain <= room:
            best = (gain, give, take)
            if gain == room:
                break
    return best
