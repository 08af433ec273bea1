"""Periodic runs of words: stretches in which a phrase follows itself again and again.

Every run has a phrase as its period that is a Lyndon word (smaller than all
its own endings) under one of two opposite orders of the words.  So a text's
Lyndon arrays under both orders hold every period worth looking at, and
extending each to both sides gives all runs.  The Lyndon arrays come from the
first phase of a suffix sorter that groups suffixes by their longest Lyndon
beginning; the second phase, which would sort them, isn't needed.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words and repeats its period at least so many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
RUN = "struct<start: bigint, length: bigint, period: bigint>"
_BATCH_BYTES = 8 << 20


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """For each place in ``symbols``, the length of the longest Lyndon word that starts there.

    Suffixes start in a group per first symbol.  From the highest group down,
    the nearest suffix to the left of each member that lies in a lower group
    continues with the group's common beginning: it moves to a new group just
    above its old one, with that beginning appended.  When a group's turn
    comes, its common beginning is the longest Lyndon word.
    """
    n = len(symbols)
    if not n:
        return []
    members: dict[int, list[int]] = defaultdict(list)
    for i, s in enumerate(symbols):
        members[s].append(i)
    rows = [members[s] for s in sorted(members)]
    group = [0] * n
    for g, row in enumerate(rows):
        for i in row:
            group[i] = g
    below, above, length = list(range(-1, len(rows) - 1)), list(range(1, len(rows) + 1)), [1] * len(rows)
    above[-1] = -1
    found, left = [0] * n, [-1] * n
    now = len(rows) - 1
    while now >= 0:
        size, times = length[now], {}
        for i in sorted(i for i in rows[now] if group[i] == now):
            found[i] = size
            j = i - 1
            while j >= 0 and found[j]:  # done: in this group or a higher one
                j = left[j]
            left[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        rows[now] = []
        moved = defaultdict(list)
        for j, count in times.items():
            moved[count, group[j]].append(j)
        for count, old in sorted(moved, reverse=True):  # what repeats the beginning more often stands higher
            new, upper = len(rows), above[old]
            rows.append(moved[count, old])
            length.append(length[old] + count * size)
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new  # the current group is above all others, so there is one
            for j in rows[new]:
                group[j] = new
        now = below[now]
    return found


def _common(data: bytes, a: int, b: int, limit: int, width: int) -> int:
    """How many of at most ``limit`` symbols from ``a`` on equal those from ``b`` on, each ``width`` bytes long."""
    same, step = 0, 4
    while same < limit:
        size = min(step, limit - same)
        x, y = (a + same) * width, (b + same) * width
        if data[x:x + size * width] == data[y:y + size * width]:
            same, step = same + size, 2 * size
        else:  # they differ in here
            limit, step = same + size - 1, max(1, size // 2)
    return same


def runs(symbols: list[int], least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``symbols``, by start, then period."""
    n = len(symbols)
    forward, backward = array("i", symbols), array("i", reversed(symbols))
    width, ahead, behind = forward.itemsize, forward.tobytes(), backward.tobytes()
    found = set()
    for order in (symbols, [-s for s in symbols]):
        reached: dict[int, int] = {}  # by period, where its last run ends
        for i, period in enumerate(lyndon_lengths(order)):
            if i + least_times * period - period + 1 > n or i + period <= reached.get(period, 0):
                continue  # too near the end, or inside a run already known
            after = _common(ahead, i, i + period, n - i - period, width)
            if after < (least_times - 2) * period:
                continue  # no first period of a run that is long enough
            before = _common(behind, n - i, n - i - period, i, width)
            length = before + period + after
            reached[period] = i + period + after
            if length >= max(least_words, least_times * period):
                found.add((i - before, length, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def runs_of_words(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``.

    Each word of a run occurs in it at least ``LEAST_TIMES`` times.  Rarer
    words thus cut the text into stretches that are searched alone, over and
    over until no stretch holds a rare word.
    """
    found, open_ones = [], [(0, len(words))]
    while open_ones:
        start, end = open_ones.pop()
        part = words[start:end]
        counts = Counter(part)
        if min(counts.values(), default=0) >= LEAST_TIMES:
            numbers = {w: i for i, w in enumerate(counts)}
            found += [(start + s, length, period) for s, length, period in runs([numbers[w] for w in part])]
        elif max(counts.values(), default=0) >= LEAST_TIMES:
            often = bytes(counts[w] >= LEAST_TIMES for w in part)
            open_ones += [(start + m.start(), start + m.end()) for m in _STRETCH.finditer(often)]
    return sorted(found, key=lambda r: (r[0], r[2]))


_STRETCH = re.compile(b"\x01{%d,}" % LEAST_WORDS)


def collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that a run contains after its first period."""
    kept, done = [], 0
    for start, end in sorted((s + period, s + length) for s, length, period in found):
        kept += words[done:max(start, done)]
        done = max(done, end)
    return kept + words[done:]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        ids, counts, found, texts = zip(*rows)
        spans = [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in found]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(spans, kind), pa.array(texts, pa.binary())],
                                          names=["doc_id", "n_words", "runs", "collapsed"])

    for batch in batches:
        rows, size = [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = text.as_py().split()  # of bytes: at ASCII white space only
            found = runs_of_words(words)
            rows.append((doc_id, len(words), found, b" ".join(collapsed(words, found))))
            size += len(rows[-1][3])
            if size >= _BATCH_BYTES:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)


def word_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) per row of ``docs`` (doc_id, text, any other columns).

    ``runs`` has (start, length, period) of every stretch of words that
    repeats its smallest period ``LEAST_TIMES`` times or more over at least
    ``LEAST_WORDS`` words and that no neighbouring word extends; words count
    from 0.  ``collapsed`` is the text with each run cut to its first period,
    its words joined by single spaces.  A null text has no words.  Every row
    is searched alone, so repeated rows give repeated results and an empty
    table none.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    found = rows.mapInArrow(_search, f"doc_id bigint, n_words bigint, runs array<{RUN}>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_summary(found: DataFrame) -> DataFrame:
    """Per document of :func:`word_runs`: the number of runs, the one that repeats most, and digests of all runs and of the collapsed text.

    The run that repeats most has the greatest length by period; ties go to
    the smallest start, then the smallest period.  Without runs its columns
    are null.
    """
    # a/b > c/d exactly when a*d > c*b: no rounding
    more = lambda r, best: r["length"] * best["period"] > best["length"] * r["period"]
    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(more(r, best), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
