"""Vectorised helpers for Arrow batches of texts: bounded blocks, hashes of
words and of fixed-width windows.

Every hash is 64 bits wide and depends on the bytes alone, so it is the same in
every task and after every retry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once.  Working arrays take 8 bytes per text byte, a
# few at a time, so a block needs some tens of megabytes whatever a batch holds.
BLOCK_BYTES = 2 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most `limit` bytes of text each.

    A longer text gets a slice of its own: texts are never cut.
    """
    if batch.num_rows == 0:
        return
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), batch.num_rows)
        yield batch.slice(first, end - first)
        first = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and len + 1 offsets into
    them.  A null text has no bytes."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, raw_offsets, raw = texts.buffers()
    offsets = np.zeros(1, dtype=np.int64)
    if len(texts):
        width = np.dtype(kind).itemsize
        offsets = np.frombuffer(raw_offsets, dtype=kind, count=len(texts) + 1, offset=texts.offset * width)
        offsets = offsets.astype(np.int64)
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` neighbouring values, by start position.

    Hashes of 1, 2, 4, ... values are built from each other and joined to the
    wanted width, so the work per value grows with the logarithm of the width.
    """
    if len(values) < width:
        return np.zeros(0, dtype=np.uint64)
    power, size, done, joined = values.astype(np.uint64), 1, 0, None
    count = len(values) - width + 1
    while True:
        if width & size:
            part = power[done:done + count]
            joined = part if joined is None else _join(joined, part)
            done += size
        size *= 2
        if size > width:
            return mix(joined)
        power = _join(power[:-(size // 2)], power[size // 2:])


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    joined = left * np.uint64(0x9E3779B97F4A7C15)
    joined ^= joined >> np.uint64(29)
    joined += right
    return joined


def word_spans(outside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all words (runs of bytes not `outside`), and the number
    of words before each text: a text's words are a slice of the starts."""
    if not len(outside):
        return np.zeros(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
    begins = ~outside
    begins[1:] &= outside[:-1]
    first = offsets[:-1][offsets[:-1] < len(outside)]
    begins[first] = ~outside[first]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, outside: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the word at each start: the sum of hashes of (place, byte)."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data), dtype=np.int64) - np.repeat(starts, lengths)
    parts = mix((place.astype(np.uint64) << np.uint64(8)) + data[starts[0]:] + np.uint64(1 << 60))
    parts[outside[starts[0]:]] = 0
    return mix(np.add.reduceat(parts, starts - starts[0]))
