"""Repair of chat turns at the least cost: roles in turn, no blank, repeated or missing turns.

A repaired conversation is empty, or an optional system turn before pairs of
user and assistant turns.  The cheapest edits are a shortest path (Viterbi)
through four states, found from the end: for every place, a vector says what
the rest costs from each state.  Only differences within a vector matter, and
few different ones can occur.

Conversations of any length are cut into parts that are searched side by side
(rank convergence).  A part whose end isn't the conversation's starts from
speculative vectors: one pass from the first of them, then fix-up passes from
the others, each of which stops where its vector differs from the first
pass's only by a constant.  Stitching the parts together from the last to the first tells
which vector was right; from the first to the last, in which state each part is entered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import materialized

#: A part of a conversation ends at this many turns or characters.
PART_TURNS, PART_CHARACTERS = 4096, 1 << 20
DELETE, REROLE, INSERT, UNFINISHED = 2, 1, 5, 5
_WHITE = " \t\n\x0b\x0c\r"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: A turn's kind is the state its role leads to (0: none), plus this if its text breaks off.
_BROKEN = 4
#: The kind of turns that must go.
_DROPPED = 8
_NEVER = 10 ** 6
Vector = tuple[int, ...]


def _relative(costs: list[int]) -> Vector:
    """``costs`` less their smallest, once turns may be put in wherever that is cheaper."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[_NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(c - min(costs) for c in costs)


END = _relative([0, _NEVER, _NEVER, 0])


def _choices(after: Vector, kind: int, state: int) -> list[tuple[int, str, int]]:
    """(cost of it and the rest, initial, next state) of each edit of a turn that leaves a turn or removes it."""
    left = UNFINISHED if kind & _BROKEN else 0
    role, due = kind & 3, _NEXT[state]
    found = [(DELETE + after[state], "D", state), (left + REROLE + after[due], "R", due)]
    if role == due or (role == SYSTEM and state == EMPTY):
        found.append((left + after[role], "K", role))
    return found


@cache
def before(after: Vector, kind: int) -> Vector:
    """The vector in front of a turn, from the one behind it."""
    return after if kind == _DROPPED else _relative([min(_choices(after, kind, s))[0] for s in range(4)])


@cache
def edits(after: Vector, kind: int, state: int) -> tuple[str, int]:
    """Initials of the cheapest edits from ``state`` up to and with a turn, and the next state; of equal ones the least in ASCII order."""
    if kind == _DROPPED:
        return "D", state
    cheapest = [min(_choices(after, kind, s)) for s in range(4)]
    costs = [c for c, _, _ in cheapest]
    for _ in range(2):
        costs = [min(c, INSERT + costs[_NEXT[s]]) for s, c in enumerate(costs)]
    found = [(initial, following) for cost, initial, following in _choices(after, kind, state) if cost == costs[state]]
    if INSERT + costs[_NEXT[state]] == costs[state]:
        found.append(("I", _NEXT[state]))
    initial, following = min(found)
    if initial != "I":
        return initial, following
    rest, last = edits(after, kind, following)
    return "I" + rest, last


def _all_vectors() -> list[Vector]:
    found = [END]
    for vector in found:
        found += {v for kind in range(_DROPPED) if (v := before(vector, kind)) not in found}
    return found


#: Every vector that can occur; there are about twenty.
VECTORS = _all_vectors()


def vectors_behind(kinds: bytes, end: Vector) -> list[Vector]:
    """The vector behind every turn of a part, and last the one in front of its first turn, from the last turn to the first."""
    found = [end]
    for kind in reversed(kinds):
        found.append(before(found[-1], kind))
    return found


def speculate(kinds: bytes) -> bytes:
    """Which of ``VECTORS`` stands in front of a part for each that may stand behind it."""
    first = vectors_behind(kinds, VECTORS[0])
    found = [first[-1]]
    for vector in VECTORS[1:]:
        for place, kind in enumerate(reversed(kinds), 1):
            vector = before(vector, kind)
            if vector == first[place]:  # from here on as in the first pass
                vector = first[-1]
                break
        found.append(vector)
    return bytes(map(VECTORS.index, found))


def traced(kinds: bytes, end: Vector, state: int, last: bool) -> tuple[list[str], int]:
    """Initials of the edits up to and with each turn, those behind the ``last`` turn at the end, and the state left in."""
    behind, found = vectors_behind(kinds, end), []
    for place, kind in enumerate(kinds):
        initials, state = edits(behind[len(kinds) - 1 - place], kind, state)
        found.append(initials)
    rest = ""
    while last and state in (SYSTEM, USER):
        rest, state = rest + "I", _NEXT[state]
    return found + [rest], state


# ------------------------------------------------------------------ parts of conversations

_PART = {"conv_id": pa.int64(), "place": pa.int64(), "begins": pa.bool_(), "ends": pa.bool_(), "kinds": pa.binary(), "copies": pa.list_(pa.int64()),
         "roles": pa.list_(pa.string()), "texts": pa.list_(pa.string()), "first_role": pa.string(), "last_role": pa.string(), "first_turn": pa.int64(),
         "last_turn": pa.int64(), "n_turns": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64()}
_PART_DDL = ("conv_id bigint, place bigint, begins boolean, ends boolean, kinds binary, copies array<bigint>, roles array<string>, texts array<string>, "
             "first_role string, last_role string, first_turn bigint, last_turn bigint, n_turns bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint")
_COUNTS = ("blank", "duplicate", "truncated", "illegal")


def _batch(rows: list[dict], schema: dict[str, pa.DataType]) -> pa.RecordBatch:
    """``rows`` as a batch."""
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(schema.items())))


def _illegal(left: str | None, right: str | None) -> bool:
    return left is not None and right is not None and left[:1] + right[:1] not in ("su", "ua", "au")


def _parts(batches: Iterator[pa.RecordBatch], part_turns: int) -> Iterator[pa.RecordBatch]:
    """Parts of conversations from rows sorted by conversation and turn: first ones with their text, counts of equal rows without."""
    part, size, characters, number, first = None, 0, 0, 0, False
    done, held = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            other = part is None or row["conv_id"] != part["conv_id"]
            counted = first and row["text"] is None  # the row before is among the copies of this one
            if other or (not counted and (size >= part_turns or characters >= PART_CHARACTERS)):
                if part is not None:
                    part["ends"] = other
                    done.append(part)
                    held += characters
                    if len(done) >= 1000 or held >= PART_CHARACTERS:
                        yield _batch(done, _PART)
                        done, held = [], 0
                # the first part of a task may go on where the task before ended
                part = {"conv_id": row["conv_id"], "place": (row["task"] << 40) + number, "begins": other and number > 0, "ends": False, "kinds": bytearray(),
                        "copies": [], "roles": [], "texts": [], "first_role": row["role"], "last_role": None, "first_turn": None, "last_turn": None,
                        "n_turns": 0, **dict.fromkeys(_COUNTS, 0)}
                size, characters, number = 0, 0, number + 1
            first = row["text"] is not None
            rows = 1 if first else row["copies"] - counted
            if not rows:
                continue
            if counted:
                part["copies"][-1] += rows
            else:
                dropped = row["blank"] or not first
                part["kinds"].append(_DROPPED if dropped else _INITIALS.get(row["role"][:1], 0) + _BROKEN * row["truncated"])
                part["copies"].append(rows - 1)
                part["roles"].append(None if dropped else row["role"])
                part["texts"].append(None if dropped else row["text"])
                size += 1
                characters += 0 if dropped else len(row["text"])
            part["blank"] += rows * row["blank"]
            part["duplicate"] += rows * (not row["blank"] and not first)
            part["truncated"] += row["truncated"]
            part["illegal"] += _illegal(part["last_role"], row["role"]) + rows - 1
            part["last_role"] = row["role"]
            if row["turn"] is not None and row["turn"] != part["last_turn"]:
                part["n_turns"] += 1
                part["first_turn"] = row["turn"] if part["first_turn"] is None else part["first_turn"]
                part["last_turn"] = row["turn"]
    if part is not None:
        yield _batch(done + [part], _PART)


def conversation_parts(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) as parts of conversations, in order of ``place``.

    Rows equal in role and text meet by hash and are counted before they are
    sorted: only the first keeps its text, so neither a turn said a million
    times nor a very long conversation fills a task.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    marks = [F.xxhash64(F.lit(salt), "role", "text").alias(name) for salt, name in ((1, "h1"), (2, "h2"))]
    last = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    first_turn = F.when(F.count("turn") == F.count("*"), F.min("turn"))
    firsts = rows.groupBy("conv_id", "role", "text").agg(first_turn.alias("turn")).select(
        "conv_id", "turn", "role", *marks, "text", F.lit(0).cast("long").alias("copies"), (last == "").alias("blank"), (~last.isin("", ".", "!", "?")).alias("truncated"))
    equal = rows.select("conv_id", "turn", "role", *marks, (last == "").alias("blank")).groupBy("conv_id", "turn", "role", "h1", "h2", "blank").agg(F.count("*").alias("copies"))
    entries = materialized(firsts.unionByName(equal.withColumns({"text": F.lit(None).cast("string"), "truncated": F.lit(False)})), "turn-entries")
    keys = ["conv_id", "turn", "role", "h1", "h2"]
    ordered = entries.repartitionByRange(*keys).sortWithinPartitions(*keys, "copies").withColumn("task", F.spark_partition_id().cast("long"))
    return ordered.mapInArrow(lambda batches: _parts(batches, part_turns), _PART_DDL)


def _stitched(parts: DataFrame, tables: DataFrame, name: str, backward: bool) -> DataFrame:
    """``parts`` with the value ``name`` that holds where each is entered, and whether it is the ``outer`` one there.

    Going through the parts of a conversation, from the last one or the first,
    each part's table turns the value it is entered with into that of the next; the outer one gets 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, value = None, 0
        for batch in batches:
            values, outer = [], []
            for conv_id, table in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                outer.append(conv_id != conversation)
                values.append(0 if outer[-1] else value)
                conversation, value = conv_id, table[values[-1]]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(values, pa.int32()), pa.array(outer, pa.bool_())], names=["place", name, "outer"])

    order = F.col("place").desc() if backward else F.col("place")
    carried = tables.repartition("conv_id").sortWithinPartitions("conv_id", order).mapInArrow(run, f"place bigint, {name} int, outer boolean")
    return parts.join(carried, "place")


def _tables(parts: DataFrame, of) -> DataFrame:
    """(conv_id, place, table) with the bytes that ``of`` makes of each part's kinds and end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [of(*row) for row in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], names=["conv_id", "place", "table"])

    return parts.mapInArrow(run, "conv_id bigint, place bigint, table binary")


_REPAIRED = {"place": pa.int64(), "audit": pa.string(), "cost": pa.int64(), "text": pa.string()}
_KEPT = ["conv_id", "begins", "ends", "first_role", "last_role", "first_turn", "last_turn", "n_turns", *_COUNTS]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for part in batch.to_pylist():
            state = part["state"]
            initials, _ = traced(part["kinds"], VECTORS[part["end"]], state, part["final"])
            lines, audit, cost = [], [], 0
            for place, found in enumerate(initials):
                for initial in found:
                    if initial == "I":
                        state, cost = _NEXT[state], cost + INSERT
                        lines.append(_ROLES[state] + ":")
                    elif initial == "D":
                        cost += DELETE
                    else:
                        kind, role = part["kinds"][place], part["roles"][place]
                        state = kind & 3 if initial == "K" else _NEXT[state]
                        lines.append((role if initial == "K" else _ROLES[state]) + ":" + part["texts"][place])
                        cost += REROLE * (initial == "R") + UNFINISHED * bool(kind & _BROKEN)
                audit.append(found)
                if place < len(part["copies"]) and part["copies"][place]:
                    audit.append("D" * part["copies"][place])
                    cost += DELETE * part["copies"][place]
            rows.append({"place": part["place"], "audit": "".join(audit), "cost": cost, "text": "\n".join(lines) if lines else None, **{k: part[k] for k in _KEPT}})
        yield _batch(rows, _REPAIRED | {k: _PART[k] for k in _KEPT})


def repaired_parts(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """The conversations in ``turns`` (conv_id, turn, role, text, any other columns) repaired, in parts in order of ``place``.

    Almost every conversation has one part, which ``begins`` and ``ends`` it.
    ``audit`` has the initials of the edits (Keep, Rerole, Delete, Insert),
    ``text`` the repaired turns as ``role:text`` lines, null if none is left.
    Nulls in role and text count as one space.  Turns go by their number,
    those without one first, ties by role and text hash.  Rows without a
    conversation are left out; an empty table gives no rows.
    """
    parts = materialized(conversation_parts(turns, part_turns), "conversation-parts")
    # those at the edges of a task may belong together with parts of other tasks
    open_ones = parts.where("not begins or not ends")
    fronts = _tables(open_ones.select("conv_id", "place", "kinds"), speculate)
    ended = materialized(_stitched(open_ones, fronts, "end", backward=True).withColumnRenamed("outer", "final"), "ended-parts")
    exits = _tables(ended.select("conv_id", "place", "kinds", "end", "final"),
                    lambda kinds, end, final: bytes(traced(kinds, VECTORS[end], state, final)[1] for state in range(4)))
    entered = _stitched(ended, exits, "state", backward=False).withColumns({"begins": F.col("outer"), "ends": F.col("final")}).drop("outer")
    closed = parts.where("begins and ends").withColumns({"final": F.lit(True), "end": F.lit(0), "state": F.lit(EMPTY)})
    kept = [f for f in _PART_DDL.split(", ") if f.split(" ")[0] in _KEPT]
    return closed.unionByName(entered).mapInArrow(_repair, ", ".join(["place bigint, audit string, cost bigint, text string", *kept]))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its parts in order; texts only pass through a digest."""
    last, sums, audit, digest = None, {}, [], None

    def whole() -> pa.RecordBatch:
        return _batch([{**sums, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}], _SUMMARY)

    for batch in batches:
        for part in batch.to_pylist():
            if last is None or part["conv_id"] != last["conv_id"]:
                if last is not None:
                    yield whole()
                last, audit, digest, lines = None, [], hashlib.sha256(), False
                sums = {"conv_id": part["conv_id"], "first_turn": None, "last_turn": None, **dict.fromkeys(("n_turns", "cost", *_COUNTS), 0)}
            for name in ("n_turns", "cost", *_COUNTS):
                sums[name] += part[name]
            if last is not None:
                sums["illegal"] += _illegal(last["last_role"], part["first_role"])
            if part["first_turn"] is not None:
                sums["n_turns"] -= part["first_turn"] == sums["last_turn"]  # a turn on both sides of a cut
                sums["first_turn"] = part["first_turn"] if sums["first_turn"] is None else sums["first_turn"]
                sums["last_turn"] = part["last_turn"]
            audit.append(part["audit"])
            if part["text"] is not None:
                digest.update(("\n" * lines + part["text"]).encode())
                lines = True
            last = part
    if last is not None:
        yield whole()


_SUMMARY = {"conv_id": pa.int64(), "first_turn": pa.int64(), "last_turn": pa.int64(), "n_turns": pa.int64(), **{c: pa.int64() for c in _COUNTS},
            "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}


def repair_summary(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """What ails each conversation in ``turns`` and what its repair costs, a row per conversation.

    ``gaps`` counts missing turn numbers between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count rows by their first
    fault, ``illegal`` neighbours whose roles can't follow each other.  See
    :func:`repaired_parts` for ``audit`` and how odd rows are treated; the
    digest is that of all repaired lines.
    """
    parts = materialized(repaired_parts(turns, part_turns), "repaired-parts")
    ddl = "conv_id bigint, first_turn bigint, last_turn bigint, n_turns bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
    several = parts.where("not begins or not ends").repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_joined, ddl)
    single = parts.where("begins and ends").withColumn("repaired_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("n_turns"), F.lit(0)).cast("long")
    return single.select(several.columns).unionByName(several).select("conv_id", gaps.alias("gaps"), *_COUNTS, "cost", "audit", "repaired_sha256")
