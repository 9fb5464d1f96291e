"""Repair of damaged conversations at the least cost.

A whole conversation has the roles: a system turn or none, then user and assistant in
turns; or it is empty.  Blank and duplicate turns have to go; any other turn may stay,
change its role or go, and empty turns may be added.  The cheapest edits come from a
dynamic programme over the states between turns.  Its cost vectors, less their smallest
entry, are few, so what a block of four turns does to each of them is computed once, and
conversations are read block by block by looking that up, from their end to their start.
Only then are blocks expanded into the edits of single turns, which keeps ties exact.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.session import work_path

BLOCK = 4
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3

# States: nothing yet, after a system, a user and an assistant turn.
S, U, A, OTHER = range(4)  # initials of roles
KEPT = {(0, S): 1, (0, U): 2, (1, U): 2, (2, A): 3, (3, U): 2}
LEGAL_PAIRS = [4 * S + U, 4 * U + A, 4 * A + U]
NEEDED = (2, 2, 3, 2)  # the state after the user or assistant turn that each state calls for
WHOLE = (0, 3)  # states in which a conversation may end
ROLE_OF = {2: "user", 3: "assistant"}

# A turn is written as one letter, by its role's initial (s, u, a, other) and its fault.
FAULTS = ("none", "truncated", "duplicate", "blank")
LETTERS = b"ABCDEFGHIJKLMNOP"
# For the costs, turns that have to go are alike: two numbers for each initial, one for those.
GONE = 8
TURN_NUMBERS = bytes(2 * (i // 4) + i % 4 if i % 4 < 2 else GONE for i in range(len(LETTERS)))

# Edits of a turn: turns inserted before it (U, A), then what becomes of itself: kept (k),
# now a user's or an assistant's (u, a), or deleted (-).
AS_AUDIT = ("UAkua-", "IIKRRD")

NOT_BLANK = r"[^\x20\x09-\x0D]"
ENDS_WELL = r"[.!?][\x20\x09-\x0D]*\z"


def find_edits(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest edits of conversations given as rows (conv_id, turn, role, text).

    Turns are taken in the order of `turn`, those without one first, then of role and text;
    a null role or text counts as one blank.  Returns two written tables: the turns with
    their `place` in that order, and for each conversation, in parts, the first place of the
    part, the edits of its turns between blanks, and its numbers of faults.  Of equally cheap
    edits those win whose initials (Delete, Insert, Keep, Rerole) come first in the alphabet.
    """
    spark = turns.sparkSession
    folder = work_path(spark, "conversations")
    blank = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    # A long conversation is spread over several partitions, each a part of it.
    turns.select("conv_id", "turn", blank("role"), blank("text")).repartitionByRange("conv_id", "turn").sortWithinPartitions(
        "conv_id", "turn", "role", "text").select(
        "*", F.monotonically_increasing_id().alias("place"), F.spark_partition_id().alias("part"),
    ).write.parquet(f"{folder}/turns")
    ordered = spark.read.parquet(f"{folder}/turns")

    said = ordered.where(F.col("text").rlike(NOT_BLANK))
    same = ["conv_id", "role", F.xxhash64("text").alias("key"), F.xxhash64(F.lit(1), "text").alias("other_key")]
    first = said.groupBy(*same).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(~F.col("text").rlike(NOT_BLANK), 3).when(F.col("text").rlike(ENDS_WELL), 0).otherwise(1)
    start = F.left("role", F.lit(1))
    initial = F.when(start == "s", S).when(start == "u", U).when(start == "a", A).otherwise(OTHER)
    marked = ordered.select("conv_id", "part", "place", initial.alias("initial"), fault.alias("fault")).join(first, "place", "left")
    fault = F.when(F.col("first").isNull() & (F.col("fault") != 3), 2).otherwise(F.col("fault"))
    letters = marked.select("conv_id", "part", "place", F.substring(
        F.lit(LETTERS.decode()), 4 * F.col("initial") + fault + 1, F.lit(1)).alias("letter"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "letter")))
    parts = letters.groupBy("conv_id", "part").agg(F.min("place").alias("place"), F.array_join(
        F.transform(in_order, lambda turn: turn["letter"]), "").alias("letters"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "letters"))).alias("parts"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    whole.mapInArrow(_edit_conversations, f"conv_id {id_type}, place long, edits string, cost long, illegal long, "
                     "truncated long, duplicate long, blank long").write.parquet(f"{folder}/edits")
    return ordered, spark.read.parquet(f"{folder}/edits")


def repaired_turns(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, `place` and `step` (their order),
    role and text.  Inserted turns are empty."""
    single = edits.select("place", F.posexplode(F.split("edits", " ")).alias("after", "steps")).select(
        (F.col("place") + F.col("after")).alias("place"), "steps")
    step = F.col("edit")
    role = F.when(F.upper(step) == "U", ROLE_OF[2]).when(F.upper(step) == "A", ROLE_OF[3]).otherwise(F.col("role"))
    return ordered.join(single, "place").select(
        "conv_id", "place", "role", "text", F.posexplode(F.split("steps", "")).alias("step", "edit")).where(
        step.isin(*"UAkua")).select(
        "conv_id", "place", "step", role.alias("role"), F.when(step.isin("U", "A"), "").otherwise(F.col("text")).alias("text"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For every id of `conversations` (distinct `conv_id`) the faults of its turns, the cost
    and the initials of its edits, and a digest of the repaired conversation.  One without
    turns has no faults and an empty digest."""
    ordered, edits = find_edits(turns)
    gaps = ordered.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    parts = F.array_sort(F.collect_list(F.struct("place", "edits")))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    found = edits.groupBy("conv_id").agg(
        *[F.sum(name).alias(name) for name in counts],
        F.translate(F.array_join(F.transform(parts, lambda part: part["edits"]), ""), AS_AUDIT[0] + " ", AS_AUDIT[1]).alias("audit"))
    lines = repaired_turns(ordered, edits).select(
        "conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    digests = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select(
        "conv_id", "line").mapInArrow(_digest_lines, f"conv_id {id_type}, repaired_sha256 string")
    numbers = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ["gaps", *counts]]
    return conversations.join(gaps, "conv_id", "left").join(found, "conv_id", "left").join(digests, "conv_id", "left").select(
        "conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


class RepairTables:
    """Cost vectors, and what single turns and blocks of turns do to them.

    An entry is the least cost of the rest of a conversation from that state on.
    """

    def __init__(self) -> None:
        self.vectors = [self._with_inserts([0 if state in WHOLE else 99 for state in range(4)])]
        number, after, cost = {self.vectors[0]: 0}, [], []
        for vector in self.vectors:  # grows until no turn leads to a new vector
            after.append([])
            cost.append([])
            for turn in range(GONE + 1):
                costs = self.before_turn(vector, turn)
                least = min(costs)
                normal = tuple(entry - least for entry in costs)
                if normal not in number:
                    number[normal] = len(self.vectors)
                    self.vectors.append(normal)
                after[-1].append(number[normal])
                cost[-1].append(least)
        # By length of the block: the vector before it, and what its entries had in common,
        # for each vector behind it and each block, read as a number to the base 9.
        after, cost = np.array(after), np.array(cost)
        blocks = [(np.arange(len(after))[:, None], np.zeros((len(after), 1), dtype=np.int64))]
        for _ in range(BLOCK):
            vector, total = blocks[-1]
            longer = after[vector], total[:, :, None] + cost[vector]
            blocks.append(tuple(table.transpose(0, 2, 1).reshape(len(after), -1) for table in longer))
        self.blocks = [(vector.tolist(), total.tolist()) for vector, total in blocks]
        self.expand = functools.cache(self._expand)

    @staticmethod
    def _with_inserts(costs: list[int]) -> tuple[int, ...]:
        for _ in costs:
            costs = [min(cost, INSERT_COST + costs[NEEDED[state]]) for state, cost in enumerate(costs)]
        return tuple(costs)

    @staticmethod
    def _choices(state: int, turn: int) -> list[tuple[str, int, int]]:
        """What may become of a turn: edits with their cost and next state, by initials."""
        choices = [("-", DELETE_COST, state)]
        if turn != GONE:
            staying = TRUNCATED_COST * (turn % 2)
            if (state, turn // 2) in KEPT:
                choices.append(("k", staying, KEPT[state, turn // 2]))
            choices.append((ROLE_OF[NEEDED[state]][0], staying + REROLE_COST, NEEDED[state]))
        return choices

    def before_turn(self, vector: tuple[int, ...], turn: int) -> tuple[int, ...]:
        return self._with_inserts([
            min(cost + vector[after] for _, cost, after in self._choices(state, turn)) for state in range(4)])

    def _expand(self, vector: int, turns: bytes, state: int) -> tuple[tuple[str, ...], int]:
        """The edits of a block's turns, from the vector behind it and the state before it,
        and the state behind it.  Each step takes the first initial that costs no more."""
        costs = [self.vectors[vector]]
        for turn in reversed(turns):
            costs.append(self.before_turn(costs[-1], turn))
        edits = []
        for turn in turns:
            here, behind, inserted = costs.pop(), costs[-1], ""
            while True:
                best = [(edit, after) for edit, cost, after in self._choices(state, turn) if cost + behind[after] == here[state]]
                if best and best[0][0] == "-" or here[state] < INSERT_COST + here[NEEDED[state]]:
                    break
                state = NEEDED[state]
                inserted += ROLE_OF[state][0].upper()
            edit, state = best[0]
            edits.append(inserted + edit)
        return tuple(edits), state

    def edits(self, turns: bytes) -> tuple[int, list[str]]:
        """The least cost of a conversation of one turn at least, and the edits of each turn."""
        blocks = [turns[place:place + BLOCK] for place in range(0, len(turns), BLOCK)]
        vector, total, behind = 0, 0, []
        for block in reversed(blocks):
            behind.append(vector)
            number = functools.reduce(lambda number, turn: number * (GONE + 1) + turn, block)
            before, cost = self.blocks[len(block)]
            vector, total = before[vector][number], total + cost[vector][number]
        edits, state = [], 0
        for block in blocks:
            found, state = self.expand(behind.pop(), block, state)
            edits += found
        while state not in WHOLE:
            state = NEEDED[state]
            edits[-1] += ROLE_OF[state][0].upper()
        return total + self.vectors[vector][0], edits


repair_tables = functools.cache(RepairTables)


def _edit_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = repair_tables()
    codes = bytes.maketrans(LETTERS, bytes(range(len(LETTERS))))
    for batch in batches:
        rows = []
        for number, parts in enumerate(batch["parts"].to_pylist()):
            turns = "".join(part["letters"] for part in parts).encode().translate(codes)
            cost, edits = tables.edits(turns.translate(TURN_NUMBERS.ljust(256, b"\0")))
            code = np.frombuffer(turns, np.uint8)
            initial, faults = code // 4, np.bincount(code % 4, minlength=4)
            pairs = 4 * initial[:-1] + initial[1:]
            counts = [cost, int((~np.isin(pairs, LEGAL_PAIRS)).sum()), *faults[1:].tolist()]
            first = 0
            for part in parts:
                size = len(part["letters"])
                rows.append((number, part["place"], " ".join(edits[first:first + size]), *counts))
                first, counts = first + size, [0] * len(counts)  # a conversation's numbers stand in its first part
        number, *columns = zip(*rows) if rows else [()] * 8
        types = [pa.int64(), pa.string(), *[pa.int64()] * 5]
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"].take(pa.array(number, pa.int64())), *map(pa.array, columns, types)],
            names=["conv_id", "place", "edits", "cost", "illegal", "truncated", "duplicate", "blank"])


def _digest_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines joined by line breaks.  The rows are sorted, so
    only one digest is open at a time, however long its conversation is."""
    current, digest = None, None
    for batch in batches:
        ids, digests = [], []
        for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
            if digest is None or conv_id != current:
                if digest is not None:
                    ids.append(current)
                    digests.append(digest.hexdigest())
                current, digest = conv_id, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        schema = batch.schema
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, schema.field("conv_id").type), "repaired_sha256": pa.array(digests, pa.string())})
    if digest is not None:
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([current], schema.field("conv_id").type), "repaired_sha256": [digest.hexdigest()]})
