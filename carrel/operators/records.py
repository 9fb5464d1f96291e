"""Text and JSON record operators: account export and import, container-status
payloads, and count validation.  Malformed input is flagged, never fatal."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel import schemas
from carrel.functions.text import empty_to_null, flag_text, is_one_json_value, strip_ws

DELIMITED_FIELDS = ["username", "email", "role", "pending_approval", "restricted", "rejected"]
_FLAG_FIELDS = {"pending_approval", "restricted", "rejected"}
_DIGITS = re.compile(r"[0-9]+")
_MAX_LONG = 2**63 - 1


def export_delimited(users: DataFrame) -> DataFrame:
    """(id, line): username|email|role|pending|restricted|rejected, booleans as
    t/f and null as the empty string, so every line has six fields."""
    parts = []
    for name in DELIMITED_FIELDS:
        c = F.col(name)
        parts.append(flag_text(c) if name in _FLAG_FIELDS else F.coalesce(c, F.lit("")))
    return users.select("id", F.concat_ws("|", *parts).alias("line"))


def _flag(c):
    return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))


def ingest_delimited(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split pipe-separated account records into typed columns.

    Fields are stripped of surrounding white space (carriage returns too);
    empty text becomes null; flags read t/f, anything else null.  ``valid`` is
    false for a line without exactly six fields or with an empty username.
    """
    fields = F.split(F.col(line_col), r"\|", -1)
    parsed = lines.withColumn("_fields", fields).withColumn("_n", F.size("_fields"))
    out = {}
    for i, name in enumerate(DELIMITED_FIELDS):
        value = strip_ws(F.get(F.col("_fields"), i))
        out[name] = _flag(value) if name in _FLAG_FIELDS else empty_to_null(value)
    parsed = parsed.withColumns(out)
    valid = (F.col("_n") == 6) & F.col("username").isNotNull()
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_fields", "_n", line_col)


def export_json(users: DataFrame) -> DataFrame:
    """(id, json): {"username", "email", "role"} in that order; null keys omitted."""
    return users.select("id", F.to_json(F.struct("username", "email", "role")).alias("json"))


def ingest_status_json(status: DataFrame, payload_col: str = "payload", keep_empty: bool = False) -> DataFrame:
    """One row per element of a container-status payload.

    An array gives its elements in order, a single object one element; both
    shapes parse with the array schema.  An empty array gives no element, but one
    row with a null element and ``valid`` true if `keep_empty` is set.  Payloads
    that are not exactly one JSON value, or empty, give one row with null element,
    name and state and ``valid`` false.
    """
    parsed = status.withColumn(
        "_arr", F.from_json(F.col(payload_col), schemas.STATUS_PAYLOAD, {"mode": "PERMISSIVE"})
    )
    # An element that is not an object parses as null; treat the payload as bad.
    good = is_one_json_value(F.col(payload_col)) & F.col("_arr").isNotNull() & (F.size(F.filter("_arr", lambda e: e.isNull())) == 0)
    parsed = parsed.withColumn("_arr", F.when(good, F.col("_arr")))
    if not keep_empty:
        parsed = parsed.filter(F.col("_arr").isNull() | (F.size("_arr") > 0))
    exploded = parsed.select("*", F.posexplode_outer("_arr").alias("_pos", "_el"))
    return exploded.select(
        *[c for c in status.columns if c != payload_col],
        (F.col("_pos") + 1).cast("int").alias("element"),
        F.col("_el.Name").alias("name"),
        F.col("_el.State").alias("state"),
        F.col("_arr").isNotNull().alias("valid"),
    )


def last_token(c):
    """Last blank-separated piece of the text after stripping its edges."""
    return F.element_at(F.split(strip_ws(c), " ", -1), -1)


def validate_counts(df: DataFrame, text_col: str) -> DataFrame:
    """Label count text: 'positive', 'zero' or 'invalid'; value null unless valid.

    Only ASCII digits that fit a signed 64-bit integer are accepted.
    """
    token = F.col("token")
    value = F.when(token.rlike("^[0-9]+$"), F.expr("try_cast(token AS BIGINT)"))
    labelled = df.withColumn("token", F.coalesce(last_token(F.col(text_col)), F.lit(""))).withColumn(
        "value", value
    )
    label = (
        F.when(F.col("value").isNull(), F.lit("invalid"))
        .when(F.col("value") == 0, F.lit("zero"))
        .otherwise(F.lit("positive"))
    )
    return labelled.withColumn("label", label)


def count_label(text: str) -> tuple[str, int | None]:
    """The same rule for one count already read on the driver."""
    if text is None or not _DIGITS.fullmatch(text):
        return "invalid", None
    value = int(text)
    if value > _MAX_LONG:
        return "invalid", None
    return ("zero" if value == 0 else "positive"), value
