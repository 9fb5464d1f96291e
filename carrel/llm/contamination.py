"""Benchmark decontamination by templates.

Items and documents are turned into templates: numbers, names and units become
typed placeholders, everything else is a lower-case word.  An item whose template
stands in a document is a leak even if the numbers or names were exchanged, as
long as they were exchanged consistently: one value for each value of the item.

Template windows of both sides are matched by hash.  Each match proposes an
alignment of an item with a document, which is then compared word by word.  Where no
alignment holds enough of an item, words were added or left out: then the stretches
that agree are joined, in order, and judged together.

Items without a usable window (short ones, lists of names, arithmetic) are found where
all their words stand as they are; those of one or two words, which everyday text is
full of, only where they are the whole document.  In scripts without blanks each
character is a word.

Null texts have no words.  Repeated items are reported one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.llm.textblocks import IS_SPACE, mix, text_blocks, text_bytes, window_hashes, word_hashes, word_spans

WINDOW = 8  # words
MIN_WORDS = 3  # words in a window that are no placeholders
MIN_STRETCH = 4  # words in a row that count where words were added or left out
MIN_SHARE = 0.5  # of an item's template that a document must hold
MIN_VERBATIM = 0.8  # of an item's words, where placeholders are inconsistent

# Item texts are sent to the tasks in blocks of this size at most.
ITEM_BYTES = 8 << 20

UNITS = """mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers
kilometre kilometres centimeter centimeters g kg mg gram grams kilogram kilograms pound pounds ounce ounces ton tons
second seconds minute minutes hour hours day days week weeks month months year years liter liters litre litres ml
gallon gallons cup cups dollar dollars euro euros cent cents percent degree degrees mph kmh watt watts volt volts""".split()

# Words that open sentences, and so are capitalised without being names.
OPENERS = """a an the this that these those it its he she they we you i his her their our your my there here if then
when while where what which who whose why how in on at of for from with without by to as is are was were be do does did
has have had can could will would should may might must not no and or but so each every all some many after before
during until since because let find given suppose assume calculate compute determine solve show prove""".split()

DIGIT = np.zeros(256, dtype=bool)
DIGIT[0x30:0x3A] = True
CAPITAL = np.zeros(256, dtype=bool)
CAPITAL[0x41:0x5B] = True
LETTER = CAPITAL.copy()
LETTER[0x61:0x7B] = LETTER[0x80:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

# Code points of scripts without blanks, and of their punctuation.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x9FFF), (0xF900, 0xFAFF), (0xFF10, 0xFF9F),
            (0x20000, 0x3FFFF))
SIGNS = ((0x3000, 0x3004), (0x3008, 0x303F), (0x30FB, 0x30FB), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40),
         (0xFF5B, 0xFF65))

NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)

LEAK = "doc_id long, item_id long, first_word long, share double, n_changed long"


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items (item_id, text) found in documents (doc_id, text).

    Returns one row per alignment: the word of the document at which the item
    starts (negative if its beginning is missing), the share of the item's words
    that are there, and how many placeholders hold another value.
    """
    items = items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = int(size // (ITEM_BYTES // 2)) + 1
    numbered = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = None
    for number in range(blocks):
        part = _leaks_of(docs, numbered.where(F.col("block") == number).select("item_id", "text").toArrow())
        found = part if found is None else found.unionByName(part)
    return found


def _leaks_of(docs: DataFrame, items: pa.Table) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ItemWindows(sent.value)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                rows = known.search(block.column("doc_id").to_pylist(), *text_bytes(block.column("text")))
                columns = zip(*rows) if rows else [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(columns, kinds)],
                    names=["doc_id", "item_id", "first_word", "share", "n_changed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, LEAK)


def templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Template words and plain words of all texts, where each text's begin, their
    numbers before the words of a name were put together, and the plain words then."""
    digit = DIGIT[data]
    between = np.zeros(len(data), dtype=bool)  # a point or comma inside a number
    between[1:-1] = ((data[1:-1] == 0x2E) | (data[1:-1] == 0x2C)) & digit[:-2] & digit[2:]
    outside = ~(digit | LETTER[data] | between)
    extra = _characters(data, outside)
    starts, bounds = word_spans(outside, offsets)
    if len(extra):
        starts = np.union1d(starts, extra)
        bounds = np.searchsorted(starts, offsets)
    plain = word_hashes(LOWER[data], outside, starts)
    words = plain.copy()
    if len(starts):
        others = np.add.reduceat(LETTER[data].view(np.uint8), starts, dtype=np.int64)
        # Words all in capitals are shouted, not names.
        second = data[np.minimum(starts + 1, len(data) - 1)]
        words[CAPITAL[data[starts]] & ~CAPITAL[second] & ~np.isin(plain, _hashes(OPENERS))] = NAME
        words[np.isin(plain, _hashes(UNITS))] = UNIT
        words[digit[starts] & (others == 0)] = NUMBER
    return _whole_names(words, plain, bounds, np.cumsum(outside & ~IS_SPACE[data])[starts])


def _characters(data: np.ndarray, outside: np.ndarray) -> np.ndarray:
    """Where words begin at or after characters of scripts without blanks.  The
    punctuation of these scripts is marked as outside of words."""
    at = np.flatnonzero(data >= 0xE0)
    lead, second, third = (data[at + k].astype(np.int64) for k in range(3))
    code = ((lead & 15) << 12) | ((second & 63) << 6) | (third & 63)
    wide = lead >= 0xF0
    code[wide] = (((lead & 7) << 18) | ((second & 63) << 12) | ((third & 63) << 6))[wide]
    sign, single = (np.logical_or.reduce([(code >= low) & (code <= high) for low, high in ranges])
                    for ranges in (SIGNS, UNSPACED))
    for k in range(3):
        outside[at[sign] + k] = True
    single &= ~sign
    after = at[single] + 3 + wide[single]
    after = after[after < len(data)]
    return np.concatenate([at[single], after[~outside[after]]])


def _whole_names(words: np.ndarray, plain: np.ndarray, bounds: np.ndarray,
                 signs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Make one word of names with only blanks between them; `signs` counts the other
    signs before each word."""
    goes_on = np.zeros(len(words) + 1, dtype=bool)
    goes_on[1:-1] = (words[1:] == NAME) & (words[:-1] == NAME) & (signs[1:] == signs[:-1])
    goes_on[bounds] = False
    number, each = np.flatnonzero(~goes_on[:-1]), plain
    if len(number) < len(words):
        place = np.arange(len(words)) - np.repeat(number, np.diff(number, append=len(words)))
        plain = np.add.reduceat(np.where(place > 0, mix(plain + place.astype(np.uint64)), plain), number)
    return words[number], plain, np.searchsorted(number, bounds), number, each


def _hashes(words: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words))
    outside = np.zeros(len(data), dtype=bool)
    return word_hashes(data, outside, word_spans(outside, offsets)[0])


def _windows(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows that lie in one text and hold enough plain words, and
    their first words."""
    hashes = window_hashes(words, WINDOW)
    if not len(hashes):
        return hashes, np.zeros(0, dtype=np.int64)
    usable = np.ones(len(words) + 1, dtype=bool)
    for back in range(1, WINDOW):
        usable[np.maximum(bounds[1:] - back, 0)] = False
    plain = np.concatenate([[0], np.cumsum(words > UNIT)])
    enough = plain[WINDOW:] - plain[:-WINDOW] >= MIN_WORDS
    first = np.flatnonzero(usable[:len(hashes)] & enough)
    return hashes[first], first


def _equal(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of equal hashes, as places in `hashes` and in the sorted `known`."""
    low = np.searchsorted(known, hashes)
    hit = low < len(known)
    hit[hit] = known[low[hit]] == hashes[hit]
    low = low[hit]
    count = np.searchsorted(known, hashes[hit], side="right") - low
    entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    return np.repeat(np.flatnonzero(hit), count), entry


class ItemWindows:
    """The template windows of a block of items, sorted by hash."""

    def __init__(self, items: pa.Table) -> None:
        items = items.combine_chunks()
        texts = items.column("text").combine_chunks() if items.num_rows else pa.array([], pa.string())
        self.ids = items.column("item_id").to_pylist()
        self.words, self.plain, self.bounds, number, self.each = templates(*text_bytes(texts))
        hashes, first = _windows(self.words, self.bounds)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.first = hashes[order], first[order]
        # Items without a window: by the hash of their first words, for each number of these.
        self.begins = np.append(number, len(self.each))[self.bounds]
        sizes = np.diff(self.begins)
        sizes[np.searchsorted(self.bounds, first, side="right") - 1] = 0
        self.whole = []
        for width in np.unique(np.minimum(sizes[sizes > 0], WINDOW)).tolist():
            item = np.flatnonzero(np.minimum(sizes, WINDOW) == width)
            hashes = window_hashes(self.each, width)[self.begins[item]]
            order = np.argsort(hashes, kind="stable")
            self.whole.append((width, hashes[order], item[order]))

    def search(self, doc_ids: list[int], data: np.ndarray, offsets: np.ndarray) -> list[tuple]:
        words, plain, bounds, number, each = templates(data, offsets)
        hashes, first = _windows(words, bounds)
        hit, entry = _equal(self.hashes, hashes)
        place, first = self.first[entry], first[hit]
        item = np.searchsorted(self.bounds, place, side="right") - 1
        doc = np.searchsorted(bounds, first, side="right") - 1
        # The item's first word would be this word of the block.
        begin = first - (place - self.bounds[item])
        rows = self._whole_items(doc_ids, each, np.append(number, len(each))[bounds])
        found = np.unique(np.stack([item, doc, begin], axis=1), axis=0).tolist()
        for (i, d), places in groupby(found, key=lambda row: (row[0], row[1])):
            places = [at for _, _, at in places]
            low, high = int(bounds[d]), int(bounds[d + 1])
            results = [(at, *self._compare(i, words, plain, *self._side_by_side(i, at, low, high))) for at in places]
            if not any(leaked for *_, leaked in results):
                results = [(at, *self._compare(i, words, plain, mine, theirs))
                           for at, mine, theirs in self._joined(i, words, places, low, high)]
            for at, share, changed, leaked in results:
                if leaked:
                    first = int(number[at] - number[low]) if at >= low else at - low
                    rows.append((doc_ids[d], self.ids[i], first, share, changed))
        return rows

    def _whole_items(self, doc_ids: list[int], each: np.ndarray, bounds: np.ndarray) -> list[tuple]:
        """Items without a window, where all their words stand in a document."""
        rows = []
        for width, hashes, items in self.whole:
            at, entry = _equal(hashes, window_hashes(each, width))
            item = items[entry]
            size, doc = self.begins[item + 1] - self.begins[item], np.searchsorted(bounds, at, side="right") - 1
            inside = (at + size <= bounds[doc + 1]) & ((size >= MIN_WORDS) | (size == bounds[doc + 1] - bounds[doc]))
            for i, d, first, n in zip(*(values[inside].tolist() for values in (item, doc, at, size))):
                begin = self.begins[i]
                if n <= WINDOW or np.array_equal(self.each[begin:begin + n], each[first:first + n]):
                    rows.append((doc_ids[d], self.ids[i], first - int(bounds[d]), 1.0, 0))
        return rows

    def _side_by_side(self, item: int, at: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Words of the item and of the document if the item starts at `at`."""
        begin, end = self.bounds[item], self.bounds[item + 1]
        nth = np.arange(max(0, low - at), min(end - begin, high - at))
        return begin + nth, at + nth

    def _joined(self, item: int, words: np.ndarray, places: list[int], low: int,
                high: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The stretches that agree around neighbouring places, in order: the first
        one's place, and the words of the item and of the document."""
        begin, end = int(self.bounds[item]), int(self.bounds[item + 1])
        size = end - begin
        matcher = SequenceMatcher(None, autojunk=False)
        matcher.set_seq2(self.words[begin:end].tolist())
        breaks = [0, *[k for k in range(1, len(places)) if places[k] - places[k - 1] >= size], len(places)]
        for k, after in zip(breaks, breaks[1:]):
            first = max(low, places[k] - size // 2)
            matcher.set_seq1(words[first:min(high, places[after - 1] + size + size // 2)].tolist())
            blocks = [b for b in matcher.get_matching_blocks() if b.size >= MIN_STRETCH]
            if sum(b.size for b in blocks) >= MIN_SHARE * size:
                yield (first + blocks[0].a - blocks[0].b,
                       np.concatenate([begin + b.b + np.arange(b.size) for b in blocks]),
                       np.concatenate([first + b.a + np.arange(b.size) for b in blocks]))

    def _compare(self, item: int, words: np.ndarray, plain: np.ndarray, mine: np.ndarray,
                 theirs: np.ndarray) -> tuple[float, int, bool]:
        """How words of an item agree with those of a document: the share of its
        template, the number of changed placeholders, and whether it leaked."""
        size = self.bounds[item + 1] - self.bounds[item]
        same = self.words[mine] == words[theirs]
        verbatim = self.plain[mine] == plain[theirs]
        slots = same & (words[theirs] <= UNIT)
        pairs = np.unique(np.stack([self.plain[mine][slots], plain[theirs][slots]], axis=1), axis=0)
        consistent = len(np.unique(pairs[:, 0])) == len(pairs)
        share = float(same.sum() / size)
        leaked = share >= MIN_SHARE if consistent else verbatim.sum() >= MIN_VERBATIM * size
        return share, int((slots & ~verbatim).sum()), bool(leaked)
