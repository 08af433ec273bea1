"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.plans.common import materialized

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

__all__ = ["SPACE", "WORD", "ascii_lower", "broadcast_if_small", "let", "materialized", "read_table", "running", "sample_rows"]


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it was."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, lower))


def sample_rows(docs: DataFrame, key: str, count: int) -> DataFrame:
    """At most about ``count`` rows of ``docs``, the same ones however the table is partitioned (smallest key hashes)."""
    chosen = docs.select(F.xxhash64(key).alias("_hash")).orderBy("_hash").limit(count).agg(F.max("_hash")).first()[0]
    return docs.where(F.xxhash64(key) <= F.lit(chosen)) if chosen is not None else docs.limit(0)


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000, size: Column | None = None) -> DataFrame:
    """``df`` (stored or cheap to count) marked for broadcast when it has at most ``rows`` rows, or values by ``size``, each row's number of them."""
    if size is None:
        return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
    return F.broadcast(df) if (df.agg(F.sum(size + 1)).first()[0] or 0) <= rows else df


def running(values: Column, merge: Callable[[Column, Column], Column], start: int, block: int = 64) -> Column:
    """For each of the integers ``values``, all up to it merged into ``start``.

    An array that grows is copied for every value, so short blocks are merged
    on their own and then joined with what all blocks before them come to.
    """
    def plain(numbers: Column) -> Column:
        step = lambda done, x: let(merge(done["last"], x), lambda last: F.struct(last.alias("last"), F.concat(done["all"], F.array(last)).alias("all")))
        empty = F.struct(F.lit(start).alias("last"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(numbers, empty, step, lambda done: done["all"])

    def joined(blocks: Column) -> Column:
        before = F.concat(F.array(F.lit(start)), plain(F.transform(blocks, lambda b: F.element_at(b, -1))))
        return let(before, lambda earlier: F.flatten(F.transform(blocks, lambda b, i: let(F.get(earlier, i), lambda e: F.transform(b, lambda x: merge(e, x))))))

    cut = lambda xs: F.transform(F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / block).cast("int")), lambda b: plain(F.slice(xs, b * block + 1, F.lit(block))))
    return let(values, lambda xs: F.when(F.size(xs) <= block, plain(xs)).otherwise(let(cut(xs), joined)))
