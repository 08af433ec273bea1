"""Conversation repair against a shortest-path search over all edits, on turns made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from heapq import heappop, heappush

import pytest

from tidewatch.llm.turn_repair import VECTORS, before, repair_summary, repaired_parts, speculate

SCHEMA = "conv_id long, turn long, role string, text string"
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def cheapest(turns: list[tuple[int | None, str, str]]) -> tuple:
    """The summary of one conversation by trying edits in order of cost and initials."""
    seen, faults = set(), []
    for _, role, text in turns:
        told = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not told else "duplicate" if (role, text) in seen else "" if told[-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers, counts = [t for t, _, _ in turns if t is not None], Counter(faults)
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    open_ones, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, lines = heappop(open_ones)
        if at == len(turns) and state in ("", "a"):
            return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        if (at, state) in done:
            continue
        done.add((at, state))
        edits = [("I", 5, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            heappush(open_ones, (cost + 2, audit + "D", at + 1, state, lines))
            if faults[at] in ("", "truncated"):
                more = 5 * (faults[at] == "truncated")
                edits += [("K", more, role, text), ("R", more + 1, "user", text), ("R", more + 1, "assistant", text)]
        for initial, price, role, text in edits:
            if following := FOLLOWS.get((state, role[:1])):
                heappush(open_ones, (cost + price, audit + initial, at + (initial != "I"), following, lines + (f"{role}:{text}",)))


def made_up_turns() -> dict[int, list[tuple[int, str, str]]]:
    chosen, found = random.Random(5), {}
    for conversation in range(60):
        roles = chosen.choice([["user"], ["user", "assistant"], ["user", "assistant", "system", "tool"]])
        texts = ["a.", "b", "c!", ""] if conversation % 2 else ["yes.", "no"]
        found[conversation] = [(turn, chosen.choice(roles), chosen.choice(texts) + (f"{turn}." if chosen.random() < 0.6 else ""))
                               for turn in range(chosen.choice([1, 3, 12, 90])) if chosen.random() < 0.9]
    return {k: v for k, v in found.items() if v}


@pytest.mark.parametrize("part_turns", [4096, 5])
def test_repairs_are_the_cheapest(spark, part_turns):
    made_up = made_up_turns()
    turns = spark.createDataFrame([(c, *t) for c, rows in made_up.items() for t in rows], SCHEMA).repartition(4)
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_summary(turns, part_turns).collect()}
    assert found == {c: cheapest(rows) for c, rows in made_up.items()}


def test_speculation_covers_every_vector():
    chosen = random.Random(3)
    for _ in range(300):
        kinds = bytes(chosen.choices(range(9), k=chosen.randint(0, 20)))
        for end, front in zip(VECTORS, speculate(kinds)):
            for kind in reversed(kinds):
                end = before(end, kind)
            assert end == VECTORS[front]


def test_odd_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 4, "assistant", "Yes."), (1, 4, "assistant", "Yes."), (1, 7, None, None), (None, 1, "user", "Lost."), (2, None, "", "")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", audit string")  # a column with a name of the result
    by_conversation = defaultdict(list)
    for conversation, turn, role, text in rows:
        by_conversation[conversation].append((turn, " " if role is None else role, " " if text is None else text))
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_summary(turns).collect()}
    assert found == {c: cheapest(by_conversation[c]) for c in (1, 2)}
    assert found[1][:7] == (2, 1, 1, 0, 2, 4, "KKDD")
    assert {r["conv_id"]: r["text"] for r in repaired_parts(turns).collect()} == {1: "user:Hi.\nassistant:Yes.", 2: None}
    assert repair_summary(turns.limit(0)).collect() == []


def test_a_turn_said_over_and_over_is_counted_not_gathered(spark):
    turns = spark.range(30_000).selectExpr("1L AS conv_id", "id % 3 AS turn", "'user' AS role", "'Again.' AS text")
    assert repair_summary(turns).first()[1:8] == (0, 0, 29_999, 0, 29_999, 2 * 30_000, "D" * 30_000)
