"""Exact token counts of every prefix by dynamic programming.

Byte-pair encoding has a property that makes counts additive: tokens that may
stand next to each other in pairs form the encoding of the whole.  So the last
token of a prefix is the longest one that may follow the encoding of what is left
before it, and

    count(prefix) = count(prefix without its last token) + 1

gives the count at every prefix of a word in one pass.  Across words counts add up
to a running sum.  Together they answer how long a text is and where to cut it for
a budget, without encoding anything again.

A null text counts as empty: 0 tokens, and it fits any budget.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from carrel.llm.textblocks import text_blocks
from carrel.llm.vocabularies import REMEMBERED_WORDS, broadcast_file, byte_letters

REMEMBERED_PAIRS = 1 << 18
MARKS = ".,;:!?*$%&#|"
SHORT_FORM = re.compile("'(?:s|t|re|ve|m|ll|d)", re.IGNORECASE | re.ASCII)


def stem_and_marks(word: str) -> tuple[str, str]:
    """A word in two parts that have the same tokens apart as together: letters and the marks
    after them are split from each other and case is ignored anyway.  Some letters fall apart
    into a letter and a sign, which stays with the marks behind it."""
    stem = word.rstrip(MARKS)
    if not stem.isalpha() or not (stem.isascii() or unicodedata.normalize("NFC", stem).lower().isalpha()):
        return word, ""
    return stem.lower() if stem.isascii() else stem, word[len(stem):]


class PrefixCounter:
    """Token counts for a word-level tokenizer whose words end with a suffix."""

    def __init__(self, content: str) -> None:
        self.tokenizer = Tokenizer.from_str(content)
        model = json.loads(content)["model"]
        self.suffix = model["end_of_word_suffix"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.inner = models.BPE(model["vocab"], merges)
        self.final = self.tokenizer.model
        ends = len(self.suffix)
        self.inner_tokens = {t for t in model["vocab"] if not t.endswith(self.suffix)}
        self.final_tokens = {t[:-ends] for t in model["vocab"] if t.endswith(self.suffix)}
        self.longest = max(map(len, self.inner_tokens | self.final_tokens))
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.specials = tuple(special)
        self.special = re.compile("|".join(map(re.escape, special)))
        self.letters = byte_letters()
        self.totals: dict[str, int] = {}
        self.follows = lru_cache(maxsize=REMEMBERED_PAIRS)(self._follows)

    def _follows(self, left: str, right: str, last: bool) -> bool:
        """Whether two tokens stay as they are side by side."""
        tokens = (self.final if last else self.inner).tokenize(left + right)
        return len(tokens) == 2 and len(tokens[0].value) == len(left)

    def prefixes(self, piece: str) -> list[int]:
        """Token counts of the first 0, 1, ... letters of a piece, each taken as a
        whole piece."""
        inside, last = self._inside(piece)
        return [0, *[self._closed(piece, end, inside, last) for end in range(1, len(piece) + 1)]]

    def _inside(self, piece: str) -> tuple[list[int], list[str]]:
        """For the first 0, 1, ... letters of a piece that goes on: the count and
        the last token."""
        counts, last, tokens, follows = [0], [""], self.inner_tokens, self.follows
        for end in range(1, len(piece)):
            for start in range(max(0, end - self.longest), end):
                token = piece[start:end]
                if token in tokens and (not start or follows(last[start], token, False)):
                    break
            counts.append(counts[start] + 1)
            last.append(token)
        return counts, last

    def _closed(self, piece: str, end: int, inside: list[int], last: list[str]) -> int:
        """The count if the piece ends after `end` letters."""
        for start in range(max(0, end - self.longest), end):
            token = piece[start:end]
            if token in self.final_tokens and (not start or self.follows(last[start], token, True)):
                break
        return inside[start] + 1

    def _whole(self, piece: str) -> int:
        return self._closed(piece, len(piece), *self._inside(piece)) if piece else 0

    def total(self, word: str) -> int:
        """Tokens of a text without white space."""
        known = self.totals.get(word)
        if known is None:
            if len(self.totals) >= REMEMBERED_WORDS:
                self.totals.clear()
            stem, marks = stem_and_marks(word)
            if marks or stem != word:
                known = self.total(stem) + (self.total(marks) if marks else 0)
            else:
                known = self._count(word)
            self.totals[word] = known
        return known

    def _count(self, word: str) -> int:
        return len(self.special.findall(word)) + sum(
            self._whole(piece) for part in self.special.split(word) for piece in self._pieces(part))

    def _pieces(self, word: str) -> list[str]:
        if word.isascii() and word.isalpha():
            return [word.lower()]
        normal = self.tokenizer.normalizer.normalize_str(word)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def fitting_letters(self, word: str, budget: int) -> int:
        """Characters of the longest prefix of a word with at most `budget` tokens."""
        start = 0
        for end in self._cuts(word):
            count = self._count(word[start:end])
            if count > budget:
                return start + max(n for n, c in enumerate(self._prefix_counts(word[start:end])) if c <= budget)
            start, budget = end, budget - count
        return len(word)

    def _prefix_counts(self, part: str) -> list[int]:
        """Token counts of the first 0, 1, ... characters of a part between two cuts."""
        pieces = self._pieces(part) or [""]
        size = {c: len(self.tokenizer.normalizer.normalize_str(c).encode()) for c in set(part)}
        ends = np.cumsum([0, *[size[c] for c in part]])
        if ends[-1] != len(pieces[0]) or self.special.search(part) or not unicodedata.is_normalized("NFC", part):
            return [self._count(part[:n]) for n in range(len(part) + 1)]
        counts = self.prefixes(pieces[0])
        return [counts[n] for n in ends]

    def _cuts(self, word: str) -> list[int]:
        """Ends of parts whose counts add up, also if the word stops anywhere later."""
        composed = unicodedata.is_normalized("NFC", word)
        kind = "".join(_kind(c, composed) for c in word)
        cuts = {i for i in range(1, len(word))
                if (kind[i - 1] != kind[i] or kind[i] in "NZ") and "J" not in kind[i - 1:i + 1]}
        for found in SHORT_FORM.finditer(word):
            first, end = found.span()
            if first == 0 or first in cuts or word.endswith(self.specials, 0, first):
                cuts.discard(first + 1)
                if kind[end:end + 1] != "J":
                    cuts.add(end)
            elif kind[first - 1] == "J":
                cuts.discard(first + 1)
        after = 0
        for found in self.special.finditer(word):
            first, end = found.span()
            # Until it is complete, its first signs belong to the signs before it.
            cuts.difference_update(range(first + (first == after or kind[first - 1] != "O"), end))
            if first == after:
                cuts.add(first)
            cuts.add(end)
            after = end
        return sorted(cuts - {0, len(word)}) + [len(word)]


def _kind(letter: str, composed: bool) -> str:
    """Letter, number, blank or other sign; J joins its neighbours, as it may change
    or be changed by them."""
    category = unicodedata.category(letter)
    if letter == "\u0130" or not composed and (category[0] == "M" or "\u1160" <= letter <= "\u11FF"):
        return "J"
    return "Z" if letter == "\x85" else category[0] if category[0] in "LNZ" else "O"


@lru_cache(maxsize=1)
def prefix_counter(content: str) -> PrefixCounter:
    return PrefixCounter(content)


def count_tokens(docs: DataFrame, tokenizer_path: str, budget: int, text: str = "text") -> DataFrame:
    """Documents with `n_tokens` and `fitting_chars`: the characters of the longest
    prefix that has at most `budget` tokens.  The text itself is left out."""
    content = broadcast_file(docs.sparkSession, tokenizer_path)
    kept = [f for f in docs.schema.fields if f.name not in (text, "n_tokens", "fitting_chars")]
    names = [f.name for f in kept]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(content.value)
        for batch in batches:
            for block in text_blocks(batch, text):
                totals, fitting = _count_block(counter, block.column(text).fill_null(""), budget)
                yield pa.RecordBatch.from_arrays(
                    [*[block.column(name) for name in names], pa.array(totals), pa.array(fitting)],
                    names=[*names, "n_tokens", "fitting_chars"])

    schema = docs.select(*names).schema.add("n_tokens", "long").add("fitting_chars", "long")
    return docs.select(*names, text).mapInArrow(count, schema)


def _count_block(counter: PrefixCounter, texts: pa.Array, budget: int) -> tuple[np.ndarray, np.ndarray]:
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    tokens = np.fromiter((counter.total(word) for word in distinct), dtype=np.int64, count=len(distinct))
    running = np.concatenate([[0], np.cumsum(tokens[coded.indices.to_numpy()])])
    bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
    totals = running[bounds[1:]] - running[bounds[:-1]]
    fitting = pc.utf8_length(texts).to_numpy().astype(np.int64)
    for i in np.flatnonzero(totals > budget):
        # The word in which the running count first passes the budget.
        at = int(np.searchsorted(running, running[bounds[i]] + budget, side="right")) - 1
        left = budget - int(running[at] - running[bounds[i]])
        text, before = texts[i].as_py(), at - int(bounds[i])
        start = _word_start(text, before)
        fitting[i] = start + counter.fitting_letters(distinct[coded.indices[at].as_py()], left)
    return totals, fitting


def _word_start(text: str, number: int) -> int:
    for found in re.finditer("[^ \t-\r]+", text):
        if not number:
            return found.start()
        number -= 1
    return len(text)
