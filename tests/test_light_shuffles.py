"""Tables that grow with the landed weather are shuffled in their most compact form."""

from __future__ import annotations

import datetime as dt
import re

from tidewatch.operators.align import asof_join
from tidewatch.plans.geo import site_weather_filled
from tidewatch.plans.regressors import regressor_correlations
from tidewatch.plans.weather import mean_duplicate_readings, weekly_mean_weather

ENTRIES = "sourceId string, referenceTime string, observations array<struct<elementId:string,value:double>>"


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def entries(spark):
    return spark.createDataFrame([
        ("A:0", "2021-03-01T00:00:00Z", [("air", 1.0), ("wind", 4.0)]),
        ("A:0", "2021-03-01T01:00:00+01:00", [("air", 3.0)]),
        ("A:0", "2021-03-07T23:00:00Z", [("air", 5.0), ("wind", None)]),
        ("A:0", "2021-03-08T00:00:00Z", [("air", 7.0)])], ENTRIES)


def test_asof_rows_carry_keys_and_time_once(spark):
    time = dt.datetime(2021, 3, 1)
    left = spark.createDataFrame([("a", time, 1.0)], "k string, t timestamp, v double")
    right = spark.createDataFrame([("a", time, 2.0)], "k string, r timestamp, w double")
    found = asof_join(left, right, ["k"], "t", "r")
    assert [tuple(r) for r in found.collect()] == [("a", time, 1.0, time, 2.0)]
    assert "named_struct(k," not in optimized(found)


def test_an_asof_join_with_a_tolerance_needs_one_pass(spark):
    """Matches reach over the end of a bucket of time, even with a tolerance of several buckets."""
    at = lambda hour: dt.datetime(2021, 3, 1) + dt.timedelta(hours=hour)
    left = spark.createDataFrame([("a", at(h), h) for h in (0, 1, 5, 24, 26, 80)] + [(None, at(0), -1), ("a", None, -2)], "k string, t timestamp, v int")
    right = spark.createDataFrame([("a", at(h), h) for h in (0, 0, 23, 50)] + [(None, at(0), 7), ("b", at(0), 8)], "k string, r timestamp, w int")
    for tolerance, want in (("3 hours", {0: 0, 1: 0, 5: None, 24: 23, 26: 23, 80: None}), ("2 days", {0: 0, 1: 0, 5: 0, 24: 23, 26: 23, 80: 50})):
        found = asof_join(left, right, ["k"], "t", "r", tolerance, bucket_seconds=3600 * 12)
        assert {r.v: r.w for r in found.collect()} == want | {-1: None, -2: None} and found.count() == 8
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "SortAggregate" not in plan


def test_entries_are_shuffled_before_they_are_flattened(spark):
    found = mean_duplicate_readings(entries(spark))
    assert sorted((r.elementId, r.referenceTime.day, r.value, r.readings) for r in found.collect() if r.elementId == "air") == [
        ("air", 1, 2.0, 2), ("air", 7, 5.0, 1), ("air", 8, 7.0, 1)]
    plan = optimized(found)
    assert plan.index("Generate") < plan.index("RepartitionByExpression")


def test_weekly_means_need_one_shuffle_and_leave_denied_elements_out(spark):
    found = weekly_mean_weather(entries(spark), denied=("wind",))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.elementId, str(r.timestamp), r.value, r.readings) for r in found.collect()) == [
        ("air", "2021-03-07", 3.5, 2), ("air", "2021-03-14", 7.0, 1)]


def test_series_reach_their_sites_as_one_row_each(spark):
    day = dt.date(2021, 3, 7)
    weekly = spark.createDataFrame([("A:0", "air", day, 1.0), ("A:0", "air", day + dt.timedelta(14), None), ("B:0", "air", day + dt.timedelta(14), 2.0)],
                                   "sourceId string, elementId string, timestamp date, value double")
    nearest = spark.createDataFrame([(7, 1, "A"), (7, 2, "B")], "localityno long, rank int, station_id string")
    found = site_weather_filled(nearest, weekly)
    assert sorted((str(r.timestamp), r.value, r.station_id, r.rank) for r in found.collect()) == [
        ("2021-03-07", 1.0, "A", 1), ("2021-03-14", None, None, None), ("2021-03-21", 2.0, "B", 2)]
    plan = optimized(found)
    assert plan.index("Generate") < plan.index("RepartitionByExpression")


def test_pairs_of_weeks_are_summed_up_before_any_shuffle(spark):
    """Repeated, missing and unusable weeks of a made-up site count as they are."""
    day = lambda week, days=0: dt.date(2021, 3, 7) + dt.timedelta(weeks=week, days=days)
    weekly = spark.createDataFrame([("A:0", "air", day(w), v) for w, v in ((0, 1.0), (1, 4.0), (3, 2.0), (4, None))], "sourceId string, elementId string, timestamp date, value double")
    lice = [(7, day(0, 1), 1.0), (7, day(1, 1), 3.0), (7, day(1, 1), 3.0), (7, day(2, 1), 5.0), (7, day(3, 1), None), (7, day(4, 1), 2.0), (None, day(0, 1), 1.0), (7, None, 1.0)]
    targets = spark.createDataFrame(lice, "localityno long, timestamp date, target double")
    nearest = spark.createDataFrame([(7, 1, "A"), (8, 1, "A"), (7, 2, "B")], "localityno long, rank int, station_id string")
    found = regressor_correlations(targets, nearest, weekly, lags=1)
    assert {(r.localityno, r.station_id, r.lag): (r["rank"], r.weeks, r.correlation and round(r.correlation, 9)) for r in found.collect()} == {
        (7, "A", 0): (1, 3, 1.0), (7, "A", 1): (1, 4, 0.749268649), (8, "A", 0): (1, 0, None), (8, "A", 1): (1, 0, None)}
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", found._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("sunday" in k for k in keys)
