r"""Chat formatting: typed content parts flattened into one marked-up string.

A turn's content is a list of parts (text, image, audio, document).  Parts are
rendered in order: text with its control strings escaped, any other kind as a
placeholder whose source and number of model tokens are recorded.  A turn becomes

    <|im_start|>role\ntext<|im_end|>\n

and a conversation is a list of segments, each with a flag that says whether the
model is trained on it.  Joined, the segments are the formatted conversation.

Escaping puts one more backslash between `<` and `|` wherever a text has these two
with only backslashes, or nothing, between them.  So no text can hold a control
string, and taking one backslash away gives the text back.

Turns are ordered by number, then role and text; repeated rows are turns of their
own.  Null numbers come first.  A null role or text counts as empty, a null list
of parts as no parts, and a part of an unknown kind renders as nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE_BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"
TRAINED_ROLE = "assistant"

PATCH = 28  # pixels along the side of the image square that takes one token
AUDIO_TOKENS = 25  # per second
PAGE_TOKENS = 1024  # per page of a document

PART_FIELDS = {"text": "string", "source": "string", "width": "int", "height": "int", "seconds": "double",
               "pages": "int"}
PART = "struct<kind: string, " + ", ".join(f"{name}: {kind}" for name, kind in PART_FIELDS.items()) + ">"


def content_part(kind: str, **values: Column) -> Column:
    """One part of a turn's content; fields not given are null."""
    fields = [values.get(name, F.lit(None)).cast(of).alias(name) for name, of in PART_FIELDS.items()]
    return F.struct(F.lit(kind).alias("kind"), *fields)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, content), where
    `content` is an array of `PART`.

    Returns conv_id; `segments`, an array of (text, trained); `attachments`, an
    array of (turn, kind, source, n_tokens) in the order of their placeholders.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    content = F.coalesce(F.col("content"), F.array().cast(f"array<{PART}>"))
    turn = F.struct(
        "turn", role.alias("role"),
        F.array_join(F.transform(content, _render), "").alias("text"),
        F.transform(F.filter(content, lambda part: part["kind"].isin("image", "audio", "document")),
                    lambda part: F.struct("turn", part["kind"].alias("kind"), part["source"].alias("source"),
                                          _expanded_tokens(part).alias("n_tokens"))).alias("attachments"),
    )
    return (
        turns.select("conv_id", turn.alias("t"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
        .select(
            "conv_id",
            F.flatten(F.transform("turns", _segments)).alias("segments"),
            F.flatten(F.col("turns.attachments")).alias("attachments"),
        )
    )


def formatted(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(segments["text"], "")


def trained_text(segments: Column) -> Column:
    """The texts under the training mask, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def read_turns(conversation: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    def read(turn: Column) -> Column:
        head = F.substring_index(turn, "\n", 1)
        body = F.substring_index(turn, END, 1).substr(F.length(head) + 2, F.length(turn))
        return F.struct(unescape(F.replace(head, F.lit(LINE_BREAK), F.lit("\n"))).alias("role"),
                        unescape(body).alias("text"))

    turns = F.split(conversation, "<\\|im_start\\|>")
    return F.transform(F.slice(turns, 2, F.size(turns)), read)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _render(part: Column) -> Column:
    placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
    return (F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit(""))))
            .when(part["kind"].isin("image", "audio", "document"), placeholder)
            .otherwise(F.lit("")))


def _expanded_tokens(part: Column) -> Column:
    """Tokens that the model reads in the placeholder's stead; at least one."""
    squares = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    tokens = (F.when(part["kind"] == "image", squares)
              .when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS))
              .otherwise(part["pages"] * PAGE_TOKENS))
    return F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long")


def _segments(turn: Column) -> Column:
    """A role's line breaks are marked, so the first one ends the head."""
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(LINE_BREAK))
    texts = (
        (F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)),
        (turn["text"], turn["role"] == TRAINED_ROLE),
        (F.lit(f"{END}\n"), F.lit(False)),
    )
    return F.array(*[F.struct(text.alias("text"), trained.alias("trained")) for text, trained in texts])
