"""Packing of tokenized documents into fixed-length training sequences by bin completion.

How many pieces there are of each length decides everything, so the search
runs on that histogram, which never has more rows than a sequence has tokens.
It completes the longest piece left with the filling that wastes least, found
by branch and bound from a best-fit filling, and repeats it as often as the
counts allow.  While that needs more sequences than the tokens fill, more and
more of the last fillings are taken back and searched again for a plan with one
sequence less, over all fillings not dominated by others.  Pieces then take their places by their rank within their length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import broadcast_if_small, materialized, read_table
from tidewatch.llm.tokens import END, encoder_of, shared_definition, tokenizer_path

CAPACITY = 2048
#: Fillings looked at before the best one so far is taken.
SEARCH_STEPS = 2000
#: Searches over fillings taken back, and sizes looked at in each (one to two seconds): more would hold up tables far from the bound.
SEARCHES, SEARCH_LOOKS = 20, 1_000_000
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, place bigint"


def best_filling(room: int, counts: dict[int, int], sizes: list[int], reachable: int) -> list[int]:
    """Sizes, largest first, that fill ``room`` with the least waste.

    ``sizes`` lists what is left in falling order.  Bit s of ``reachable`` is
    set if unlimited pieces could add up to s: the waste bound.  Larger pieces
    come first, so fillings dominated by one piece in place of several are
    looked at last.
    """
    def bound(space: int) -> int:
        return space + 1 - (reachable & ((2 << space) - 1)).bit_length()

    left, best = room, []
    for s in sizes:  # the incumbent: always the largest piece that fits
        n = min(left // s, counts[s] - best.count(s))
        best, left = best + [s] * n, left - s * n
    waste, steps = left, 0
    stack = [(room, 0, [])]
    while stack and waste > bound(room) and steps < SEARCH_STEPS:
        space, at, chosen = stack.pop()
        steps += 1
        if space < waste:
            best, waste = chosen, space
        options = []
        for i in range(at, len(sizes)):
            s = sizes[i]
            if s <= space and chosen.count(s) < counts[s] and bound(space - s) < waste:
                options.append((space - s, i, chosen + [s]))
                if len(options) == 64:
                    options.append((space, i + 1, chosen))  # the rest, later
                    break
        stack += reversed(options)
    return best


def undominated(capacity: int, counts: dict[int, int], slack: int, looks: Iterator[int]) -> Iterator[list[int]]:
    """Fillings with the largest piece left that waste at most ``slack``, larger pieces first.

    Left out are those in which a piece left over could be added or take the
    place of a smaller one: the fuller filling is never worse.
    """
    sizes = sorted((s for s, n in counts.items() if n), reverse=True)
    stack = [(capacity - sizes[0], 0, [sizes[0]])]
    while stack:
        space, at, chosen = stack.pop()
        left = []
        for i, s in enumerate(sizes):
            next(looks)
            if chosen.count(s) < counts[s]:
                left.append((s, i))
        if space <= slack and not any(t < s <= t + space for t in {0, *chosen} for s, _ in left):
            yield chosen
        stack += [(space - s, i, chosen + [s]) for s, i in reversed(left) if i >= at and s <= space]


def fitted(histogram: dict[int, int], capacity: int, sequences: int) -> list[list[int]] | None:
    """Fillings that put all of ``histogram`` into so many ``sequences``; None if there are none or the search gets too long."""
    counts, slack = dict(histogram), sequences * capacity - sum(s * n for s, n in histogram.items())
    if slack < 0:
        return None
    looks, path, seen = iter(range(SEARCH_LOOKS)), [], set()
    levels = [undominated(capacity, counts, slack, looks)]
    while levels:
        try:
            filling = next(levels[-1], None)
        except RuntimeError:  # no looks are left
            return None
        if filling is not None:
            path.append(filling)
            slack -= capacity - sum(filling)
            for s in filling:
                counts[s] -= 1
            if not any(counts.values()):
                return path
            state = slack, tuple(counts.values())
            if state not in seen:
                seen.add(state)
                levels.append(undominated(capacity, counts, slack, looks))
                continue
        else:
            levels.pop()
        if path:
            slack += capacity - sum(path[-1])
            for s in path.pop():
                counts[s] += 1
    return None


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Fillings (sizes, how many sequences get them) that use up ``histogram`` (pieces by length)."""
    fillings, again = completed(histogram, capacity), 2
    total, least = sum(n for _, n in fillings), -(-sum(s * n for s, n in histogram.items()) // capacity)
    for _ in range(SEARCHES):
        if total <= least:
            break
        kept, taken, pieces = list(fillings), 0, Counter()
        while kept and taken < again:
            sizes, times = kept.pop()
            back = min(times, again - taken)
            if back < times:
                kept.append((sizes, times - back))
            taken += back
            for s in sizes:
                pieces[s] += back
        if (better := fitted(pieces, capacity, taken - 1)) is not None:
            fillings, total = kept + [(f, 1) for f in better], total - 1
        elif taken == total:
            break
        else:
            again *= 2
    return fillings


def completed(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """A plan that never takes a filling back."""
    counts = {s: n for s, n in histogram.items() if n > 0}
    sizes, fillings, reachable = sorted(counts, reverse=True), [], None
    while sizes:
        if reachable is None:
            reachable, mask = 1, (2 << capacity) - 1
            for s in sizes:
                step = s
                while step <= capacity:
                    reachable |= (reachable << step) & mask
                    step *= 2
        largest = sizes[0]
        counts[largest] -= 1
        filling = [largest] + best_filling(capacity - largest, counts, sizes, reachable)
        counts[largest] += 1
        used = Counter(filling)
        times = min(counts[s] // n for s, n in used.items())
        fillings.append((filling, times))
        for s, n in used.items():
            counts[s] -= n * times
            if not counts[s]:
                sizes.remove(s)
                reachable = None
    return fillings


def places(fillings: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """By length, rows (first rank, first sequence, offset): pieces from that rank on go to that sequence and those after it."""
    ranks: Counter = Counter()
    found, sequence = defaultdict(list), 0
    for sizes, times in fillings:
        offset = 0
        for s in sizes:
            found[s].append((ranks[s], sequence, offset))
            ranks[s] += times
            offset += s
        sequence += times
    return {s: np.array(rows, np.int64) for s, rows in found.items()}


def cut(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` ids, the end id included, of every row of ``docs``.

    Only longer documents are cut.  ``place`` numbers the pieces of one length
    within their task, ``part``.
    """
    definition = shared_definition(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = encoder_of(definition.value, False), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + END
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], names=_NAMES)

    return docs.select("doc_id", "text").mapInArrow(run, _PIECES)


_NAMES = [c.split()[0] for c in _PIECES.split(", ")]
_TYPES = [{"int": pa.int32(), "bigint": pa.int64()}[c.split()[1]] for c in _PIECES.split(", ")]


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of ``docs`` (doc_id, text) with its sequence and its offset there.

    Null and empty texts are the end id alone; rows that repeat an id are
    packed like any other.
    """
    pieces = materialized(cut(docs, tokenizer, capacity), "pieces")
    counts = materialized(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = docs.sparkSession.sparkContext.broadcast(places(plan(histogram, capacity)))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = pieces.join(broadcast_if_small(counts.select("length", "part", earlier.alias("earlier"))), ["length", "part"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for length in np.unique(lengths):
                own, rows = lengths == length, table.value[int(length)]
                row = rows[np.searchsorted(rows[:, 0], ranks[own], "right") - 1]
                sequence[own], offset[own] = row[:, 1] + ranks[own] - row[:, 0], row[:, 2]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], names=[*_NAMES[:5], "sequence_id", "offset"])

    ranked = ranked.select(*_NAMES[:5], (F.col("earlier") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(run, ", ".join(_PIECES.split(", ")[:5]) + ", sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as bin completion finds."""
    return pack(read_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
