"""Small hand-computed cases for the operators, including the awkward rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.calendar import iso_week_start, sundays_between, week_start
from tidewatch.functions.text import measure_label, series_name
from tidewatch.functions.times import parse_iso_instant
from tidewatch.operators.clean import element_allowed, encode_nested, fill_zero, replace_null_text
from tidewatch.operators.profile import kernel_density, null_profile, value_counts
from tidewatch.operators.series import backfill, holdout_split, lag_features
from tidewatch.operators.weekly import mean_duplicates, sample_weekly
from tidewatch.plans import reports, sites
from tidewatch.operators.periods import year_range
from tidewatch.plans.forecast import impute, random_walk_backtest, trend_backtest
from tidewatch.plans.weather import weekly_series_null_profile

D = dt.date


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_week_start_counts_weeks_from_the_first_sunday(spark):
    df = spark.createDataFrame([(2021, 1), (2020, 1), (2024, 52), (2023, 53)], "year int, week int")
    got = rows(df.select("year", week_start("year", "week").alias("d"), iso_week_start("year", "week").alias("iso")),
               "year", "d", "iso")
    assert got == [(2021, D(2021, 1, 4), D(2021, 1, 4)), (2020, D(2020, 1, 6), D(2019, 12, 30)),
                   (2024, D(2024, 12, 30), D(2024, 12, 23)), (2023, D(2024, 1, 1), None)]


def test_sunday_grid_of_2021_and_of_a_range_without_sunday(spark):
    df = spark.range(1).select(
        sundays_between(F.lit("2021-01-01").cast("date"), F.lit("2021-12-31").cast("date")).alias("a"),
        sundays_between(F.lit("2021-01-04").cast("date"), F.lit("2021-01-09").cast("date")).alias("b"))
    a, b = df.first()
    assert len(a) == 52 and a[0] == D(2021, 1, 3) and a[-1] == D(2021, 12, 26) and b == []


def test_series_name_and_label(spark):
    df = spark.createDataFrame([("sum(precipitation_amount P1D)", "SN1:0"), ("air_temperature", "SN5001350:1")],
                               "e string, s string").select(series_name("e", "s").alias("n"))
    got = rows(df.select("n", measure_label("n").alias("l")), "n", "l")
    assert got == [("sum_precipitation_amount_p1d_sn1", "precipitation"),
                   ("air_temperature_sn5001350:1", "air temperature")]


def test_times_with_zone_offset_and_without_zone(spark):
    # Made-up landed times, including one that is not a time at all.
    df = spark.createDataFrame([("2021-03-04T06:00:00.000Z",), ("2021-03-04T06:00:00",),
                                ("2021-03-04T07:00:00+01:00",), ("yesterday",)], "t string")
    got = [r[0] for r in df.select(F.unix_micros(parse_iso_instant("t"))).collect()]
    assert got[0] == got[1] == got[2] and got[3] is None


def test_fill_zero_and_null_text(spark):
    df = spark.createDataFrame([(None, None, None)], "n double, b boolean, s string")
    assert rows(fill_zero(df), "n", "b", "s") == [(0.0, False, "0")]
    nested = spark.createDataFrame([(None,)], "cleanerFish struct<species:string,count:bigint>")
    encoded = encode_nested(nested, ["cleanerFish"])
    assert rows(encoded, "cleanerFish") == [("null",)]
    assert rows(replace_null_text(encoded, ["cleanerFish"]), "cleanerFish") == [("0",)]


def test_year_range_clamps_a_reversed_range():
    assert year_range(2022, 2021) == (2022, 2022) and year_range(2021, None) == (2021, 2021)


def test_denied_elements(spark):
    df = spark.createDataFrame([("mean(x P1M)",), ("mean(x P1D)",), ("max(x PT1H)",)], "elementId string")
    assert rows(df.where(element_allowed(F.col("elementId"))), "elementId") == [("mean(x P1D)",), ("max(x PT1H)",)]


def test_breach_is_at_or_above_but_alarm_is_strictly_above(spark):
    df = spark.createDataFrame([(1, D(2021, 1, 4), 2.9), (1, D(2021, 1, 11), 3.0), (1, D(2021, 1, 18), None),
                                (2, D(2021, 1, 4), float("nan"))],
                               "localityno long, timestamp date, avgadultfemalelice double")
    breaches = reports.lice_breaches(df, measures=["avgadultfemalelice"])
    assert rows(breaches, "timestamp", "value") == [(D(2021, 1, 11), 3.0)]
    alarm = sorted(rows(reports.lice_alarm(df, measures=["avgadultfemalelice"]), "localityno", "alarm", "breaches"))
    assert alarm == [(1, False, 1), (2, False, 0)]


def test_impute_below_the_null_share_only(spark):
    data = [(1, D(2021, 1, d), v) for d, v in zip(range(1, 7), [1.0, 2.0, 3.0, 4.0, 5.0, None])]
    data += [(2, D(2021, 1, d), v) for d, v in zip(range(1, 6), [1.0, 2.0, 3.0, 4.0, None])]
    df = spark.createDataFrame(data, "localityno long, timestamp date, air double")
    out = dict(((r.localityno, r.timestamp), r.air) for r in impute(df, ["air"]).collect())
    assert out[(1, D(2021, 1, 6))] == 3.0 and out[(2, D(2021, 1, 5))] is None


def test_weekly_sample_averages_duplicates_backfills_and_samples(spark):
    readings = [("SN1:0", "x", dt.datetime(2021, 1, d), v)
                for d, v in [(1, 2.0), (1, 4.0), (2, None), (5, 7.0), (10, 9.0), (16, None)]]
    df = spark.createDataFrame(readings, "sourceId string, elementId string, referenceTime timestamp, value double")
    deduped = mean_duplicates(df, ["sourceId", "elementId"])
    weekly = sample_weekly(deduped, ["sourceId", "elementId"], "2021-01-01", "2021-01-17")
    assert sorted(rows(weekly, "timestamp", "value")) == [(D(2021, 1, 3), 7.0), (D(2021, 1, 10), 9.0),
                                                          (D(2021, 1, 17), None)]


def test_a_reading_at_sunday_midnight_belongs_to_that_sunday(spark):
    df = spark.createDataFrame([("S:0", "x", dt.datetime(2021, 1, 3, 0, 0), 1.0),
                                ("S:0", "x", dt.datetime(2021, 1, 3, 0, 0, 1), 2.0)],
                               "sourceId string, elementId string, referenceTime timestamp, value double")
    weekly = sample_weekly(df, ["sourceId", "elementId"], "2021-01-01", "2021-01-10")
    assert sorted(rows(weekly, "timestamp", "value")) == [(D(2021, 1, 3), 1.0), (D(2021, 1, 10), 2.0)]


def test_prevalence_of_one_week(spark):
    df = spark.createDataFrame([(i, D(2021, 1, 4), f) for i, f in enumerate([True, False, False, False])],
                               "localityweekid long, timestamp date, haspd boolean")
    assert rows(sites.pd_prevalence(df), "position", "flagged", "sites", "share") == [(0, 1, 4, 0.25)]


def test_rollup_counts_booleans_and_averages_numbers(spark):
    df = spark.createDataFrame([(D(2021, 1, 4), True, 1.0), (D(2021, 1, 4), True, 2.0), (D(2021, 1, 4), False, 6.0)],
                               "timestamp date, haspd boolean, avgadultfemalelice double")
    out = sites.weekly_rollup(df, booleans=["haspd"]).first()
    assert out.haspd == 2 and out.avgadultfemalelice == 3.0


def test_value_counts_leave_nulls_out(spark):
    df = spark.createDataFrame([("m", 1.0), ("m", 1.0), ("m", 2.0), ("m", None)], "measure string, value double")
    assert sorted(rows(value_counts(df, ["measure"]), "value", "count")) == [(1.0, 2), (2.0, 1)]


def test_density_of_one_to_five_and_of_a_constant(spark):
    df = spark.createDataFrame([("a", float(v)) for v in range(1, 6)] + [("c", 7.0)] * 3, "measure string, value double")
    dens = kernel_density(df, ["measure"]).orderBy("point").collect()
    assert len(dens) == 200 and {r.measure for r in dens} == {"a"}
    h = math.sqrt(2.5) * 5 ** -0.2
    assert abs(h - 1.145977) < 1e-6
    assert abs(dens[0].density - 0.134807) < 1e-6 and abs(dens[-1].density - 0.134807) < 1e-6


def test_null_profile_counts_null_as_a_distinct_value(spark):
    df = spark.createDataFrame([("s", "e", v) for v in [1.0, 1.0, None, None]] +
                               [("s", "f", v) for v in [1.0, None, None, None]],
                               "sourceId string, elementId string, value double")
    prof = sorted(rows(weekly_series_null_profile(df, 0.5), "elementId", "null_share", "distinct", "kept"))
    assert prof == [("e", 0.5, 2, True), ("f", 0.75, 2, False)]
    assert all(r.kept for r in weekly_series_null_profile(df, 0).collect())
    assert rows(null_profile(df.where("elementId = 'e'"), ["elementId"]), "distinct") == [(2,)]


def test_lags_then_backfill(spark):
    df = spark.createDataFrame([(1, D(2021, 1, d), v) for d, v in [(3, 10.0), (10, 20.0), (17, 30.0)]],
                               "localityno long, timestamp date, air double")
    lagged = backfill(lag_features(df, ["localityno"], "timestamp", ["air"], 2), ["localityno"], "timestamp",
                      ["air", "air_lag1", "air_lag2"])
    got = sorted(rows(lagged, "timestamp", "air_lag1", "air_lag2"))
    assert [g[1:] for g in got] == [(10.0, 10.0), (10.0, 10.0), (20.0, 10.0)]


def test_holdout_split_of_52_weeks(spark):
    df = spark.createDataFrame([(1, D(2021, 1, 4) + dt.timedelta(weeks=i)) for i in range(52)],
                               "localityno long, timestamp date")
    counts = dict(rows(holdout_split(df, ["localityno"], "timestamp", 8).groupBy("split").count(), "split", "count"))
    assert counts == {"train": 44, "test": 8}
    with pytest.raises(ValueError):
        holdout_split(df, ["localityno"], "timestamp", 0)


def test_closed_form_backtests(spark):
    values = [1.0, 2.0, 4.0, 7.0, 8.0, 10.0, 0.0, 0.0]
    df = spark.createDataFrame([(1, D(2021, 1, 4) + dt.timedelta(weeks=i), v) for i, v in enumerate(values)],
                               "localityno long, timestamp date, avgadultfemalelice double")
    walk = sorted(rows(random_walk_backtest(df, 2), "timestamp", "prediction"))
    trend = sorted(rows(trend_backtest(df, 2), "timestamp", "prediction"))
    assert [w[1] for w in walk] == [10.0, 10.0] and [t[1] for t in trend] == [12.0, 14.0]


def test_conform_types_and_measures(spark):
    from tidewatch.operators.clean import conform_types, measures, union_batches
    df = spark.createDataFrame([(1, 2.5, "a", True, [1, 2])], "i int, d double, s string, b boolean, l array<int>")
    wide = conform_types(df)
    assert [f.dataType.simpleString() for f in wide.schema.fields] == ["bigint", "double", "string", "boolean", "string"]
    assert wide.first().l == "[1,2]"
    narrow = conform_types(df, narrow=True)
    assert [f.dataType.simpleString() for f in narrow.schema.fields][:2] == ["int", "float"]
    assert measures(wide.withColumn("timestamp", F.current_date())) == ["i", "d", "b"]
    both = union_batches(df.select("i"), df.select("i", "s"))
    assert both.count() == 2 and both.columns == ["i", "s"]


def test_sparse_series_are_dropped_above_the_threshold(spark):
    from tidewatch.plans.weather import drop_sparse_series
    df = spark.createDataFrame([("s", "e", v) for v in [1.0, None]] + [("s", "f", v) for v in [1.0, None, None, None]],
                               "sourceId string, elementId string, value double")
    assert {r.elementId for r in drop_sparse_series(df, 0.5).collect()} == {"e"}
    assert drop_sparse_series(df, 0).count() == 6


def test_narrowing_fails_instead_of_wrapping(spark):
    from pyspark.errors import PySparkException
    from pyspark.sql.utils import AnalysisException
    from tidewatch.operators.clean import narrow_numbers
    ok = spark.createDataFrame([(20000416, 1.5)], "localityno long, v double")
    assert [tuple(r) for r in narrow_numbers(ok, ["localityno"]).collect()] == [(20000416, 1.5)]
    too_big = spark.createDataFrame([(2 ** 40, 1.5)], "localityno long, v double")
    with pytest.raises((PySparkException, AnalysisException, Exception)):
        narrow_numbers(too_big, ["localityno"]).collect()


def test_asof_join_takes_the_latest_row_at_or_before(spark):
    from tidewatch.operators.align import asof_join, common_weeks
    features = spark.createDataFrame([(1, D(2021, 1, 3), 5.0), (1, D(2021, 1, 10), None), (2, D(2021, 1, 3), 7.0)],
                                     "site long, sunday date, air double")
    targets = spark.createDataFrame([(1, D(2020, 12, 28)), (1, D(2021, 1, 4)), (1, D(2021, 1, 11)),
                                     (2, D(2021, 1, 3)), (3, D(2021, 1, 4))], "site long, timestamp date")
    got = sorted(rows(asof_join(targets, features, ["site"], "timestamp", "sunday"), "site", "timestamp", "sunday", "air"))
    assert got == [(1, D(2020, 12, 28), None, None), (1, D(2021, 1, 4), D(2021, 1, 3), 5.0),
                   (1, D(2021, 1, 11), D(2021, 1, 10), None), (2, D(2021, 1, 3), D(2021, 1, 3), 7.0),
                   (3, D(2021, 1, 4), None, None)]
    matched = asof_join(targets, features, ["site"], "timestamp", "sunday").where(F.col("sunday").isNotNull())
    kept = sorted(rows(common_weeks(targets, matched, ["site"]), "site", "timestamp"))
    assert kept == [(1, D(2021, 1, 4)), (1, D(2021, 1, 11)), (2, D(2021, 1, 3))]


def test_asof_join_of_one_hot_irregular_series_equals_brute_force(spark):
    """Nine tenths of the rows belong to one series with gaps longer than a bucket of time."""
    import random
    from datetime import datetime, timedelta

    from tidewatch.operators.align import asof_join
    rng = random.Random(3)
    start = datetime(2021, 1, 1)

    def made(n, name):
        return [(rng.choices(["hot", "cold", None], [18, 1, 1])[0], start + timedelta(hours=rng.randrange(0, 5000) // 7 * 7), i)
                for i in range(n)], f"s string, {name} timestamp, {name}_id int"

    left, right = made(400, "t"), made(120, "r")
    left[0].append(("hot", None, -1))
    for tolerance, limit in ((None, timedelta.max), ("9 hours", timedelta(hours=9))):
        found = asof_join(spark.createDataFrame(*left), spark.createDataFrame(*right), ["s"], "t", "r", tolerance, bucket_seconds=86400)
        want = []
        for s, t, i in left[0]:
            earlier = [(r, j) for o, r, j in right[0] if s is not None and t is not None and o == s and r <= t]
            best = max(earlier, default=None)
            want.append((i, best[1] if best and t - best[0] <= limit else None))
        assert sorted((r.t_id, r.r_id) for r in found.collect()) == sorted(want)


def test_banded_density_equals_the_full_sum_with_fewer_pairs(spark):
    """Two made-up clusters far apart, 4000 values with repeats, far from zero."""
    import numpy as np
    rng = np.random.default_rng(4)
    values = np.round(np.concatenate([rng.normal(1e6, 1, 3990), rng.normal(1e6 + 300, 1, 10)]), 2)
    found = kernel_density(spark.createDataFrame([("m", float(v)) for v in values], "series string, value double"), ["series"], points=100)
    rows = sorted(found.collect(), key=lambda r: r.point)
    h = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min(), values.max(), 100)
    full = np.exp(-0.5 * ((x[:, None] - values) / h) ** 2).mean(axis=1) / (h * np.sqrt(2 * np.pi))
    assert np.allclose([r.x for r in rows], x) and np.allclose([r.density for r in rows], full, rtol=1e-7, atol=1e-9)
    bands = lambda places: np.floor((places - values.min()) / (9 * h))
    met = (np.abs(bands(x)[:, None] - bands(np.unique(values))) <= 1).mean()
    assert met < 0.5


def test_readings_of_chosen_stations_and_elements(spark):
    """Made-up entries: two sensors of one station, another station whose name starts alike, a denied element."""
    from tidewatch.plans.weather import readings
    observed = [("air_temperature", 1.0), ("wind_speed", 2.0), ("mean(air_temperature P1M)", 3.0)]
    entries = spark.createDataFrame([(source, "2021-05-01T00:00:00Z", observed) for source in ("SN1:0", "SN1:1", "SN10:0")],
                                    "sourceId string, referenceTime string, observations array<struct<elementId string, value double>>")

    def found(**chosen):
        return sorted((r.sourceId, r.value) for r in readings(entries, **chosen).collect())

    assert found(stations=["SN1"]) == [("SN1:0", 1.0), ("SN1:0", 2.0), ("SN1:1", 1.0), ("SN1:1", 2.0)]
    assert found(elements=["wind_speed"]) == [("SN10:0", 2.0), ("SN1:0", 2.0), ("SN1:1", 2.0)]
    assert found(stations=["SN10"], elements=["mean(air_temperature P1M)"]) == [("SN10:0", 3.0)]
    assert found(stations=[]) == []


def test_panel_joins_stored_weather_without_broadcast(spark, tmp_path):
    """Made-up: one site, a station with two elements, a week without wind and one after the last weather."""
    import datetime as dt
    from tidewatch.plans.geo import site_weather_panel
    sunday = dt.date(2021, 5, 2)
    mondays = [sunday + dt.timedelta(days) for days in (1, 8, 15)]
    weekly = spark.createDataFrame([("SN1:0", "air", sunday, 1.0), ("SN1:0", "wind", sunday, None), ("SN1:1", "air", sunday, 9.0),
                                    ("SN1:0", "wind", sunday + dt.timedelta(7), 3.0)], "sourceId string, elementId string, timestamp date, value double")
    weekly.write.parquet(f"{tmp_path}/weekly")
    panel = site_weather_panel(
        spark.createDataFrame([(7, m, 0.5) for m in mondays], "localityno long, timestamp date, avgadultfemalelice double"),
        spark.createDataFrame([(7, mondays[0], True)], "localityno long, timestamp date, haspd boolean"),
        spark.createDataFrame([(7, 1, "SN1", 2.0)], "localityno long, rank int, station_id string, distance_km double"),
        spark.read.parquet(f"{tmp_path}/weekly"))
    assert "Broadcast" not in panel._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.timestamp, r.elementId, r.haspd, r.value) for r in panel.collect()) == [
        (mondays[0], "air", True, 1.0), (mondays[0], "wind", True, None), (mondays[1], "air", None, None),
        (mondays[1], "wind", None, 3.0), (mondays[2], "air", None, None), (mondays[2], "wind", None, None)]
