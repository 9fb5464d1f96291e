"""Conversation repair against a shortest-path search over all edits."""

import hashlib
import heapq
import random

from carrel.llm import conversation_repair

NEXT = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest(turns):
    """Cost, initials of the edits and repaired turns of rows (role, text, fault)."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, place, last, kept = heapq.heappop(heap)
        if place == len(turns) and last in ("", "a"):
            return cost, audit, kept
        if (place, last) in done:
            continue
        done.add((place, last))
        role, text, fault = turns[place] if place < len(turns) else ("", "", "end")
        steps = [("I", 3, place, name, "") for name in ("user", "assistant")]
        if fault != "end":
            heapq.heappush(heap, (cost + 4, audit + "D", place + 1, last, kept))
        if fault in ("", "truncated"):
            steps += [("K", 0, place + 1, role, text), *(("R", 3, place + 1, name, text) for name in ("user", "assistant"))]
        for edit, price, after, name, text in steps:
            if (last, name[:1]) in NEXT:
                price += 3 * (fault == "truncated" and edit != "I")
                heapq.heappush(heap, (cost + price, audit + edit, after, name[:1], kept + (f"{name}:{text}",)))


def expected(rows):
    rows = sorted(((turn is not None, turn or 0, role or " ", " " if text is None else text) for turn, role, text in rows))
    turns, counts, seen = [], {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}, set()
    for _, _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated"
        seen.add((role, text))
        counts[fault] += 1
        turns.append((role, text, fault))
    numbers = {row[1] for row in rows if row[0]}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, kept = cheapest(turns)
    digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, digest


def test_edits_are_the_cheapest_and_first_in_the_alphabet(spark):
    # Made-up turns with every kind of fault.
    rng = random.Random(2)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", None], ["Yes.", "No! \n", "and", "", " \t", None, "é?"]
    rows = {number: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) or rng.choice(["", None, f"{rng.random()}."]))
                     for _ in range(rng.randrange(1, 12))] for number in range(250)}
    # A long conversation lies in several partitions.
    rows[250] = [(turn, rng.choice(roles), f"{rng.randrange(900)}{rng.choice('.x')}") for turn in range(2500)]
    turns = spark.createDataFrame(
        [(number, *row, "x") for number, some in rows.items() for row in some], "conv_id int, turn int, role string, text string, part string")
    ids = spark.range(252).withColumnRenamed("id", "conv_id")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(turns.repartition(5), ids).collect()}
    assert found.pop(251) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {number: expected(some) for number, some in rows.items()}


def test_cost_vectors_are_few():
    assert len(conversation_repair.repair_tables().vectors) < 60


def test_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_report(none, none.select("conv_id")).count() == 0
