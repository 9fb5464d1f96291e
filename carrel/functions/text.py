"""Text normalisation used when matching identities and parsing records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space: blanks, tabs, carriage returns, line and form feeds.
_EDGE_WS = r"^\s+|\s+$"
_TRAILING_WS = r"\s+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space, carriage returns included (``trim``
    only removes blanks)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def rstrip_ws(c: Column) -> Column:
    return F.regexp_replace(c, _TRAILING_WS, "")


def norm_email(c: Column) -> Column:
    """Email as compared for identity: trimmed and lower-cased; null stays null."""
    return F.lower(strip_ws(c))


def empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def contains_any_ci(c: Column, words: list[str]) -> Column:
    """True when the text contains any of ``words``, ignoring ASCII case."""
    pattern = "(?i)(" + "|".join(words) + ")"
    return c.rlike(pattern)


def flag_text(c: Column) -> Column:
    """Boolean rendered the way the account export writes it: t, f or empty."""
    return F.when(c, F.lit("t")).when(~c, F.lit("f")).otherwise(F.lit(""))


def is_one_json_value(text: Column) -> Column:
    """Whether the text is exactly one JSON value.

    The JSON reader ignores what follows the first value.  Inside an array of one object
    such a rest breaks the object, and its field reads as null, unless the rest names
    further fields; as an array by itself the text then has more than one element.
    """
    wrapped = F.concat(F.lit('[{"p": '), text, F.lit("}]"))
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    read = F.get(F.from_json(wrapped, "array<struct<p: string>>"), F.lit(0))["p"]
    return F.coalesce(read.isNotNull() & (F.size(alone) == 1), F.lit(False))
