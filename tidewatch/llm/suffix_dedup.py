"""Exact removal of repeated text with suffix arrays.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier in
the corpus is removed.  Strings are grouped so that equal ones always meet:
each window of LENGTH bytes belongs to the anchor in it, the GRAM-byte
substring with the smallest hash.  Consecutive windows with one anchor form a
segment.  Whole segments that repeat are settled by their hashes; what is left
are segments that share an anchor but differ around it.  Those go to shards,
each with its own suffix array and common prefixes, and strings of a group
that spans several shards are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.common import materialized, read_table

LENGTH, GRAM = 100, 48
#: Bytes per suffix array.
SHARD = 1 << 20
_PLACE_BITS = 24
_MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive bytes, put together from hashes of 1, 2, 4, ... bytes."""
    power, width = data.astype(np.uint64) * _MIX + np.uint64(1), 1
    found, covered, factor = None, 0, 0xD6E8FEB86659FD93
    while True:
        if size & width:
            part = power[covered:]
            found = part if found is None else found[:len(part)] * np.uint64(0xC2B2AE3D27D4EB4F) + (part ^ (part >> np.uint64(31)))
            covered += width
        if covered == size:
            return (found ^ (found >> np.uint64(32))) * _MIX
        power = power[:-width] * np.uint64(factor) + (power[width:] ^ (power[width:] >> np.uint64(29)))
        width, factor = 2 * width, (factor * factor + 2) % (1 << 64)


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    return np.minimum(values[:step - width], values[width - step:]) if step < width else values


def segments(text: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first window, number of windows) of every segment of ``text``."""
    parts = []
    chunk = (1 << _PLACE_BITS) - 1
    for base in range(0, max(len(text) - length + 1, 0), chunk - length + 1):
        data = np.frombuffer(text, np.uint8, min(chunk, len(text) - base), base)
        hashes = gram_hashes(data, gram)
        place = np.uint64((1 << _PLACE_BITS) - 1)
        ranked = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
        anchor = (_least_in_windows(ranked, length - gram + 1) & place).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        parts.append((hashes[anchor[first]].view(np.int64), first + base, np.diff(first, append=len(anchor))))
    return tuple(np.concatenate(c) for c in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Suffixes of ``data`` in order, by Larsson-Sadakane refinement: only groups still tied are sorted again, by the rank twice as far on."""
    n = len(data)
    padded = np.concatenate((data.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)))  # the end sorts before any byte
    key = np.zeros(n, np.uint64)
    for i in range(7):
        key = (key << np.uint64(9)) | padded[i:i + n]
    order = np.argsort(key)
    ranks, key, at, reach = np.zeros(n + 1, np.int64), key[order], np.arange(n), 7
    while len(at):
        new = np.concatenate(([True], key[1:] != key[:-1]))
        start = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        ranks[order[at]] = start + 1
        tied = ~(new & np.concatenate((new[1:], [True])))
        at = at[tied]
        suffixes = order[at]
        key = ranks[suffixes] * (n + 1) + ranks[np.minimum(suffixes + reach, n)]
        resorted = np.argsort(key)
        order[at], key, reach = suffixes[resorted], key[resorted], 2 * reach
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length shared by each suffix in ``order`` with the one before it, by Kasai's rule.

    Going through the text, a suffix shares one byte less than the suffix
    before it did, unless the byte in front of the two differs.  Only there
    bytes are compared.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    where = np.arange(n)
    carried = (before > 0) & (where > 0) & (data[where - 1] == data[np.maximum(before, 1) - 1]) & (before[where - 1] == before - 1)
    fresh = np.flatnonzero(~carried)
    shared, active = np.zeros(len(fresh), np.int64), np.flatnonzero(before[fresh] >= 0)
    padded = np.concatenate((data.astype(np.int16), [-1]))
    while len(active):
        a, b = fresh[active] + shared[active], before[fresh[active]] + shared[active]
        same = (padded[np.minimum(a, n)] == padded[np.minimum(b, n)]) & (a < n) & (b < n)
        active = active[same]
        shared[active] += 1
    ends = np.zeros(n, np.int64)
    ends[fresh] = shared + fresh
    return (np.maximum.accumulate(ends) - where)[order]


def repeated_windows(parts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """Per segment, which of its windows equal one that starts earlier in ``parts``, by one suffix array over all."""
    marks = np.arange(1, len(parts) + 1, dtype=">u8")
    data = np.frombuffer(b"".join(x for p, m in zip(parts, marks) for x in (p, b"\xff", m.tobytes())), np.uint8)
    sizes = np.array([len(p) for p in parts])
    starts = np.cumsum(sizes + 9) - sizes - 9
    order = suffix_array(data)
    group = np.cumsum(common_prefixes(data, order) < length)
    valid = np.zeros(len(data) + 1, np.int64)
    np.add.at(valid, starts, 1)
    np.add.at(valid, starts + sizes - length + 1, -1)
    inside = np.cumsum(valid)[order] > 0
    order, group = order[inside], group[inside]
    first = np.full(group.max(initial=0) + 1, len(data))
    np.minimum.at(first, group, order)
    again = np.zeros(len(data), bool)
    again[order[order > first[group]]] = True
    return [again[s:s + n - length + 1] for s, n in zip(starts, sizes)]


def _spans(windows: np.ndarray, length: int) -> list[tuple[int, int]]:
    """(start, end) of the bytes under each run of marked ``windows``."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], windows.astype(np.int8), [0]))))
    return [(int(a), int(b) - 1 + length) for a, b in zip(edges[::2], edges[1::2])]


def _find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, copy, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            data = text.as_py()
            anchor, start, windows = segments(data)
            if len(anchor):
                hashes = np.fromiter((xxhash.xxh64_intdigest(data[s:e]) for s, e in zip(start.tolist(), (start + windows + LENGTH - 1).tolist())), np.uint64, len(anchor))
                n = len(anchor)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(hashes.view(np.int64)), pa.array(np.full(n, doc)), pa.array(np.full(n, copy, np.int64)),
                     pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))], names=["anchor", "hash", "doc", "copy", "start", "windows"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps, of segments sorted by anchor, hash and place, those that repeat whole and those whose anchor has other surroundings too."""
    names = ["anchor", "hash", "doc", "copy", "start", "windows"]
    last = first = None  # the row before; the only row so far of its anchor's only hash
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in names])
        before = np.column_stack((last if last is not None else np.array([~rows[0, 0], 0, 0, 0, 0, 0]), rows[:, :-1]))
        same_anchor = rows[0] == before[0]
        whole = same_anchor & (rows[1] == before[1])
        other = same_anchor & ~whole
        groups = np.concatenate(([0], np.cumsum(~same_anchor)))[1:]
        several = np.zeros(groups[-1] + 1, bool)
        several[groups[other]] = True
        begins = ~same_anchor & several[groups]
        if first is not None and several[0]:
            yield _marked(first[:, None], np.array([False]))
            first = None
        elif groups[-1] > 0:
            first = None
        if not several[groups[-1]] and (fresh := np.flatnonzero(~same_anchor)).size:
            first = rows[:, fresh[-1]]
        chosen = whole | other | begins
        repeats_itself = whole & (rows[2:5] == before[2:5]).all(axis=0)  # a row given twice is no earlier copy
        chosen &= ~repeats_itself
        yield _marked(rows[:, chosen], whole[chosen])
        last = rows[:, -1]


def _marked(rows: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(rows[0]), pa.array(rows[2]), pa.array(rows[3]), *(pa.array(r.astype(np.int32)) for r in rows[4:]), pa.array(whole)],
        names=["anchor", "doc", "copy", "start", "windows", "whole"])


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "doc", "copy", "start", "part"]
    for batch in batches:
        for doc, copy, text, found in zip(*(batch.column(i) for i in range(4))):
            data = text.as_py()
            rows = [(f["anchor"], f["start"], data[f["start"]:f["start"] + f["windows"] + LENGTH - 1]) for f in found.as_py()]
            anchor, start, part = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array([doc.as_py()] * len(rows), pa.int64()), pa.array([copy.as_py()] * len(rows), pa.int64()),
                                              pa.array(start, pa.int32()), pa.array(part, pa.binary())], names=names)


def _compare_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed spans of segments that arrive sorted by anchor and place, a suffix array per ``SHARD`` bytes."""
    held: list[dict] = []
    size, anchor, seen = 0, None, np.zeros(0, np.uint64)

    def compared() -> pa.RecordBatch:
        nonlocal anchor, seen
        again = repeated_windows([r["part"] for r in held])
        digests = lambda r: gram_hashes(np.frombuffer(r["part"], np.uint8), LENGTH)
        for r, marked in zip(held, again):
            if r["anchor"] != anchor:
                break
            if len(seen):  # the group began in an earlier shard: look its strings up there
                own = digests(r)
                marked |= seen[np.minimum(np.searchsorted(seen, own), len(seen) - 1)] == own
        if held[-1]["anchor"] != anchor:
            anchor, seen = held[-1]["anchor"], np.zeros(0, np.uint64)
        tail = []
        for r, marked in zip(reversed(held), reversed(again)):
            if r["anchor"] != anchor:
                break
            tail.append(digests(r)[~marked])
        seen = np.union1d(seen, np.concatenate(tail))
        spans = [(r["doc"], r["copy"], r["start"] + a, r["start"] + b) for r, marked in zip(held, again) for a, b in _spans(marked, LENGTH)]
        columns = list(zip(*spans)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], names=["doc", "copy", "start", "end"])

    last = None
    for batch in batches:
        for row in batch.to_pylist():
            if (place := (row["anchor"], row["doc"], row["copy"], row["start"])) == last:
                continue  # a row given twice
            last = place
            held.append(row)
            size += len(row["part"])
            if size >= SHARD:
                yield compared()
                held, size = [], 0
    if held:
        yield compared()


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch.column(i) for i in range(3))):
            data, kept, end, removed, runs = text.as_py(), [], 0, 0, 0
            for s in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if s[0] > end or not runs:
                    kept.append(data[end:s[0]])
                    runs, end = runs + 1, s[0]
                removed += max(0, s[1] - end)
                end = max(end, s[1])
            rows.append((doc_id.as_py(), len(data), removed, runs, b"".join(kept) + data[end:]))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per row of ``docs`` (doc_id, text); ``kept`` has the remaining bytes.

    Documents count as earlier by their id, rows without one before all
    others.  A null text is empty.  A row given twice is one document: neither
    is a copy of the other.
    """
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("copy"), data.alias("data"))
    found = rows.select("doc", "copy", "data").mapInArrow(_find_segments, "anchor bigint, hash bigint, doc bigint, copy bigint, start int, windows int")
    by_anchor = found.repartition("anchor").sortWithinPartitions("anchor", "hash", "doc", "copy", "start")
    marks = materialized(by_anchor.mapInArrow(_settle, "anchor bigint, doc bigint, copy bigint, start int, windows int, whole boolean"), "repeated-segments")
    dealt = rows.repartition("doc", "copy")
    open_ones = marks.where("not whole").groupBy("doc", "copy").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("found"))
    parts = dealt.join(open_ones, ["doc", "copy"]).select("doc", "copy", "data", "found").mapInArrow(
        _cut_segments, "anchor bigint, doc bigint, copy bigint, start int, part binary")
    compared = parts.repartition("anchor").sortWithinPartitions("anchor", "doc", "copy", "start").mapInArrow(
        _compare_shards, "doc bigint, copy bigint, start int, end int")
    whole = marks.where("whole").select("doc", "copy", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))
    spans = whole.unionByName(compared).groupBy("doc", "copy").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return dealt.join(spans, ["doc", "copy"], "left").select("doc_id", "data", "spans").mapInArrow(
        _remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its bytes, how many are removed as repeated in how many runs, and a digest of the rest."""
    found = without_repeats(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
