"""As-of alignment of two keyed time series tables, whatever their length and spacing.

For each left row, the latest right row of the same key at or before the left
row's time.  It is found in two steps, so that one long series is spread over
many tasks: a running maximum within each bucket of time, and the last right
row of every bucket carried into the later ones.  Only the second step sees a
whole series at once, as one row per bucket.  It is not needed when matches may
only have a certain age: right rows then also stand in the next bucket, as far
as they can be matched there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
              tolerance: str | None = None, bucket_seconds: int = 7 * 86400) -> DataFrame:
    """Each left row with the columns of the latest right row at or before it (nulls when none).

    Right columns other than the keys keep their names (they must not clash
    with left columns); ``right_time`` is returned too.  Of right rows at the
    same time the greatest counts.  A right row is taken whole, so its null
    fields stay null instead of falling back to an older value.  With
    ``tolerance`` (an interval such as ``"3 hours"``) an older match is
    treated as none.  Rows with a null key or time match nothing.  Without
    ``tolerance`` both tables are read twice; store them first if they are
    costly.
    """
    keys = list(keys)
    right_cols = [c for c in right.columns if c not in keys]
    clash = set(right_cols) & (set(left.columns) - set(keys))
    if clash:
        raise ValueError(f"right columns clash with left columns: {sorted(clash)}")
    usable = reduce(and_, (F.col(c).isNotNull() for c in [*keys, right_time]))
    ordered = [right_time, *(c for c in right_cols if c != right_time)]
    # Keys and time are columns of their own, so a left row need not carry them twice.
    types = {f.name: f.dataType for f in left.schema}
    apart = {c: F.col(c).cast(types[c]) for c in keys}
    if isinstance(types[left_time], TimestampType):
        apart.setdefault(left_time, F.col("_t"))
    rest = [F.col(c) for c in left.columns if c not in apart] or [F.lit(True).alias("_row")]
    rows = left.select(*keys, F.col(left_time).cast("timestamp").alias("_t"), F.struct(*rest).alias("_left"))
    others = right.where(usable).select(*keys, F.col(right_time).cast("timestamp").alias("_t"), F.struct(*ordered).alias("_right"))
    # Times only grow, so the greatest row so far is the latest one.
    so_far = F.max("_right").over(Window.partitionBy(*keys, "_bucket").orderBy("_t"))
    if tolerance is None:
        rows = rows.unionByName(others, allowMissingColumns=True).withColumn("_bucket", F.floor(F.unix_seconds("_t") / F.lit(bucket_seconds)))
        before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        carried = (rows.groupBy(*keys, "_bucket").agg(F.max("_right").alias("_last"))
                   .select(*keys, "_bucket", F.max("_last").over(before).alias("_carried")))
        matched = (rows.withColumn("_match", so_far).where(F.col("_left").isNotNull())
                   .join(carried, [*keys, "_bucket"], "left")
                   .withColumn("_match", F.when(F.col("_t").isNotNull(), F.coalesce("_match", "_carried"))))
    else:
        age = F.expr(f"INTERVAL {tolerance}")
        # Buckets are no shorter than the tolerance, so a right row stands in few of them.
        width = F.greatest(F.lit(bucket_seconds), F.unix_seconds(F.timestamp_seconds(F.lit(0)) + age))
        first, last = (F.floor(F.unix_seconds(t) / width) for t in (F.col("_t"), F.col("_t") + age))
        rows = rows.withColumn("_bucket", first).unionByName(
            others.withColumn("_bucket", F.explode(F.sequence(first, last))), allowMissingColumns=True)
        matched = rows.withColumn("_match", so_far).where(F.col("_left").isNotNull())
        recent = F.col(f"_match.{right_time}").cast("timestamp") + age >= F.col("_t")
        matched = matched.withColumn("_match", F.when(recent, F.col("_match")))
    return matched.select(*[apart.get(c, F.col(f"_left.{c}")).alias(c) for c in left.columns],
                          *[F.col(f"_match.{c}").alias(c) for c in right_cols])


def common_weeks(target: DataFrame, matched: DataFrame, keys: Sequence[str], time_col: str = "timestamp") -> DataFrame:
    """Target rows whose (keys, time) also appear in ``matched`` (a semi-join)."""
    return target.join(matched.select(*keys, time_col).distinct(), [*keys, time_col], "left_semi")
