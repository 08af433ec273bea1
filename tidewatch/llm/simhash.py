"""SimHash near-duplicates by covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint of its word shingles.  Fingerprints link
when few bits differ.  Structured masks find all such pairs: each bit carries a
label of radius + 1 bits, and table v keeps the bits whose label has odd parity
with v.  As many labels as the radius always have some v with which all of them
are even, so every pair within the radius agrees on everything some table
keeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.common import broadcast_if_small, materialized, read_table
from tidewatch.llm.components import components

SHINGLE, RADIUS, SEED = 3, 3, 42
#: Buckets with more fingerprints are dealt out again by a second set of masks.
LARGE_BUCKET = 2000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bits set in over half of the shingles' XXH64 hashes; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, parts)), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[start:start + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fp) per row of ``docs``; ``fp`` holds the 64 bits as a signed number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, fp bigint")


def covering_masks(radius: int, step: int = 1) -> list[int]:
    """Masks, as signed numbers, one of which misses any ``radius`` bits.  ``step`` deals the labels out differently."""
    labels = (1 << (radius + 1)) - 1
    keep = lambda v: sum(1 << i for i in range(64) if ((((i // step) % labels + 1) & v).bit_count()) % 2)
    return [int(np.uint64(keep(v)).view(np.int64)) for v in range(1, labels + 1)]


def _keys(masks: list[int]) -> Column:
    return F.explode(F.array(*(F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks))))


def _linked(bucket: np.ndarray, radius: int) -> list[dict]:
    """Links that connect what is within ``radius`` of each other in ``bucket``: one per fingerprint at most."""
    left, links = bucket, []
    queue: list[int] = []
    while len(left) or queue:
        if not queue:
            queue, left = [left[0]], left[1:]
        now = queue.pop()
        near = np.bitwise_count((left ^ now).view(np.uint64)) <= radius  # of a signed number it counts the absolute value's bits
        if near.any():
            links += [{"a": int(now), "b": int(x)} for x in left[near]]
            queue += list(left[near])
            left = left[~near]
    return links


def links_within(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between different fingerprints (column ``fp``, distinct) that connect all pairs within ``radius`` bits."""
    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def linked(buckets: pd.Series) -> pd.Series:
        return buckets.map(lambda b: _linked(np.asarray(b, np.int64), radius))

    first = fingerprints.select("fp", _keys(covering_masks(radius)).alias("k")).select("fp", "k.*")
    sizes = first.groupBy("table", "key").count().where("count > 1")
    shared = materialized(first.join(sizes, ["table", "key"]), "buckets")
    small = shared.where(F.col("count") <= LARGE_BUCKET).select("fp", F.struct("table", "key").alias("bucket"), F.lit(None).cast("struct<table:int,key:bigint>").alias("part"))
    large = shared.where(F.col("count") > LARGE_BUCKET).select("fp", F.struct("table", "key").alias("bucket"), _keys(covering_masks(radius, 5)).alias("part"))
    groups = small.unionByName(large).groupBy("bucket", "part").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    return groups.select(F.explode(linked("fps")).alias("link")).select("link.*").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fp, component_id) per row of ``docs``: the smallest doc_id reachable over links of at most ``radius`` bits.

    Null and empty texts have fingerprint 0 and link like any other.
    """
    prints = materialized(add_fingerprints(docs, shingle), "fingerprints")
    nodes = materialized(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(links_within(nodes.select("fp"), radius)).withColumnRenamed("node", "fp")
    rooted = nodes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = materialized(rooted.join(least, "root").select("fp", "component_id"), "components")
    return prints.join(broadcast_if_small(named), "fp").select("doc_id", "fp", "component_id")


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its fingerprint and the smallest id among its near-duplicates."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near-duplicates.

    Rows that repeat an id count as one document; rows without an id stay.
    """
    found = materialized(near_duplicates(docs, shingle, radius), "near-duplicates")
    ids = found.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("component_id").alias("component_id"))
    ids = materialized(ids.where("doc_id <> component_id or n > 1"), "copies")
    copies = broadcast_if_small(ids.where("doc_id <> component_id").select("doc_id"))
    repeated = broadcast_if_small(ids.where("doc_id = component_id").select("doc_id"))
    left = docs.join(copies, "doc_id", "left_anti")
    if ids.where("doc_id = component_id").isEmpty():
        return left.select(docs.columns)
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)
