"""Densities of many small series are computed in many tasks."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidewatch.operators.profile import kernel_density


def test_densities_of_many_series_do_not_meet_in_one_task(spark):
    values = (0.0, 1.0, 1.0, 100.0)
    long = spark.range(50).select(F.col("id").alias("series"), F.explode(F.array(*map(F.lit, values))).alias("value"))
    density = kernel_density(long, ["series"], points=5)
    # a number of tasks that adaptive execution may not lower
    assert "REPARTITION_BY_NUM" in density._jdf.queryExecution().executedPlan().toString()
    found = density.collect()
    assert len(found) == 250
    mean = sum(values) / 4
    h = math.sqrt(sum((v - mean) ** 2 for v in values) / 3) * 4 ** -0.2
    for r in found:
        expected = sum(math.exp(-0.5 * ((r.x - v) / h) ** 2) for v in values) / (4 * h * math.sqrt(2 * math.pi))
        assert r.x == 25.0 * r.point and math.isclose(r.density, expected, rel_tol=1e-9)


def test_a_step_in_a_wide_gap_has_density_zero(spark):
    long = spark.range(5000).select(F.lit("s").alias("series"), F.when(F.col("id") == 0, 1e6).otherwise(F.col("id") % 7).alias("value"))
    found = {r.point: r.density for r in kernel_density(long, ["series"], points=11).collect()}
    assert sorted(found) == list(range(11)) and found[5] == 0.0 and found[0] > found[10] > 0.0
