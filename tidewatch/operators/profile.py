"""Distributions and profiles: value counts, kernel densities, null profiles, thresholds."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.clean import nan_to_null

#: Reach of a kernel in bandwidths; it is below 3e-18 of its peak beyond it.
REACH = 9.0
#: Values of one key that are added up together.
PART = 20_000


def value_counts(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Rows per exact value within each key, unbinned; nulls and NaN are left out.

    Negative zero counts as zero (adding 0.0 turns -0.0 into 0.0), so the
    value shown for that group does not depend on which row came first.
    """
    v = nan_to_null(F.col(value)) + F.lit(0.0)
    return (long.select(*keys, v.alias("value")).where(F.col("value").isNotNull())
            .groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("count")))


def kernel_density(long: DataFrame, keys: Sequence[str], value: str = "value", points: int = 200) -> DataFrame:
    """Gaussian kernel density per key at ``points`` even steps from its minimum to its maximum.

    Bandwidth follows Scott's rule, ``h = stddev_samp * n^(-1/5)``, and
    ``density(x) = mean_v exp(-0.5 ((x - v) / h)^2) / (h sqrt(2 pi))``.  Keys
    with fewer than two values or zero variance give no rows.

    Values are first collapsed to ``(value, count)``.  Each then meets only the
    steps within :data:`REACH` bandwidths of it; to those farther away it adds
    less than a double can show.  A key's values are added up in parts of at
    most about :data:`PART` values, so one with many is spread over tasks.

    A key is small until it meets its steps.  The number of tasks is therefore
    set here: adaptive execution, going by size, would put all keys into one.
    """
    data = long.select(*keys, nan_to_null(F.col(value)).alias("v")).where(F.col("v").isNotNull())
    counts = data.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("w"))
    # A constant key is recognised by min == max, not by a rounded variance.
    bw = (data.groupBy(*keys)
          .agg(F.count("v").alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("lo"), F.max("v").alias("hi"))
          .where((F.col("n") >= 2) & (F.col("lo") < F.col("hi")))
          .select(*keys, "n", "lo", ((F.col("hi") - F.col("lo")) / F.lit(points - 1)).alias("step"),
                  (F.col("sd") * F.pow(F.col("n").cast("double"), -0.2)).alias("h")))
    tasks = int(long.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("v"), F.ceil(F.col("n") / F.lit(PART)))
    values = counts.join(bw, [*keys]).withColumn("part", part).repartition(tasks, *keys, "part")
    reach = F.lit(REACH) * F.col("h")
    first = F.greatest(F.ceil((F.col("v") - F.col("lo") - reach) / F.col("step")), F.lit(0))
    last = F.least(F.floor((F.col("v") - F.col("lo") + reach) / F.col("step")), F.lit(points - 1))
    # The least value meets every step, so that those in a wide gap between values are there too.
    met = F.when(F.col("v") == F.col("lo"), F.sequence(F.lit(0).cast("long"), F.lit(points - 1).cast("long"))).when(first <= last, F.sequence(first, last))
    x = F.col("lo") + F.col("point") * F.col("step")
    z = (x - F.col("v")) / F.col("h")
    sums = (values.withColumn("point", F.explode(met)).groupBy(*keys, "part", "point", "n", "h", "lo", "step")
            .agg(F.sum(F.col("w") * F.exp(F.lit(-0.5) * z * z)).alias("k")))
    total = sums.repartition(tasks, *keys).groupBy(*keys, "point", "n", "h", "lo", "step").agg(F.sum("k").alias("k"))
    density = F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return total.select(*keys, F.col("point").cast("int").alias("point"), x.alias("x"), density.alias("density"))


def null_profile(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Per key: null share, and distinct non-null values plus one when any null exists."""
    is_null = F.col(value).isNull().cast("int")
    return long.groupBy(*keys).agg(
        F.avg(is_null).alias("null_share"),
        (F.count_distinct(F.col(value)) + F.max(is_null)).cast("long").alias("distinct"),
    )


def breaches(long: DataFrame, threshold: float, value: str = "value") -> DataFrame:
    """Rows whose value is at or above ``threshold``; NaN and null never breach."""
    v = nan_to_null(F.col(value))
    return long.where(v >= F.lit(threshold))
