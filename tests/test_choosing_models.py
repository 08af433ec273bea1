"""Regressor correlations and lice outlooks on small series made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tidewatch.plans import forecast, outlook
from tidewatch.plans.regressors import regressor_correlations

SUNDAY = dt.date(2021, 1, 3)


def week(n: int, days: int = 0) -> dt.date:
    return SUNDAY + dt.timedelta(weeks=n, days=days)


# ---------------------------------------------------------------- correlations

def correlations(spark, values, lice, shift=0.0, lags=2):
    weekly = [("S1:0", "air", week(i), None if v is None else v + shift) for i, v in enumerate(values)]
    weekly += [("S1:0", "sparse", week(i), 1.0 if i < 2 else None) for i in range(len(values))]
    weekly += [("S1:0", "steady", week(i), 3.0) for i in range(len(values))]
    found = regressor_correlations(
        spark.createDataFrame([(7, week(i, 1), v) for i, v in enumerate(lice)], "localityno long, timestamp date, target double"),
        spark.createDataFrame([(7, 1, "S1"), (8, 2, "S1")], "localityno long, rank int, station_id string"),
        spark.createDataFrame(weekly, "sourceId string, elementId string, timestamp date, value double"), lags)
    return {(r.localityno, r.elementId, r.lag): (r["rank"], r.weeks, r.correlation) for r in found.collect()}


def test_lags_reach_back_and_gaps_give_no_pair(spark):
    air = [1.0, 5.0, 2.0, None, 8.0, 3.0, float("nan"), 9.0]
    lice = [2.0, 1.0, 4.0, 3.0, 1.0, 6.0, 2.0, 5.0, 7.0, 1.0]  # two weeks more than the weather
    found = correlations(spark, air, lice)
    for lag in range(3):
        pairs = [(air[i - lag], y) for i, y in enumerate(lice) if 0 <= i - lag < len(air) and air[i - lag] is not None and air[i - lag] == air[i - lag]]
        rank, weeks, correlation = found[7, "air", lag]
        assert (rank, weeks) == (1, len(pairs)) and correlation == pytest.approx(np.corrcoef(*zip(*pairs))[0, 1], abs=1e-12)
    assert {k[1] for k in found} == {"air", "steady"}  # the sparse series is dropped first
    assert found[7, "steady", 0] == (1, 8, None)
    assert [found[8, "air", lag] for lag in range(3)] == [(2, 0, None)] * 3  # a site without reports


def test_a_shifted_series_correlates_as_before(spark):
    air, lice = [1.0, 5.0, 2.0, 4.0, 8.0, 3.0], [2.0, 1.0, 4.0, 3.0, 1.0, 6.0]
    assert correlations(spark, air, lice) == correlations(spark, air, lice, shift=1e9)


# ---------------------------------------------------------------- outlooks

def test_the_latest_outlook_counts(spark):
    at = lambda day: dt.datetime(2021, 1, day)
    rows = [(1, "S:0", at(1), at(9), [(week(3), "t", 1.0)]), (2, "S:0", at(4), at(5), [(week(3), "t", 2.0), (week(4), "t", 5.0), (week(4), "other", 6.0)]),
            (3, "S:0", at(4), at(6), [(week(3), "t", 3.0)]), (4, "S:0", at(4), at(6), [(week(3), "t", None)])]
    outlooks = spark.createDataFrame([(*r[:4], [(*w, "C") for w in r[4]]) for r in rows],
                                     "response_id long, sourceId string, issuedAt timestamp, fetched_at timestamp, "
                                     "weeks array<struct<sunday: date, elementId: string, value: double, unit: string>>")
    assert {r.sunday: r.air for r in outlook.current_outlook(outlooks, {"air": "t"}).collect()} == {week(3): None, week(4): 5.0}


def test_coming_weeks_look_back_into_known_ones(spark):
    features = spark.createDataFrame([(7, week(0, 1), 1.0, "train", 10.0, 9.0, 8.0), (7, week(2, 1), 1.0, "test", 12.0, 11.0, 10.0)],
                                     "localityno long, timestamp date, target double, split string, air double, air_lag1 double, air_lag2 double")
    expected = spark.createDataFrame([("S:0", week(3), 13.0), ("S:0", week(4), 14.0), ("S:0", week(5), None)], "sourceId string, sunday date, air double")
    nearest = spark.createDataFrame([(7, 1, "S")], "localityno long, rank int, station_id string")
    found = outlook.coming_weeks(features, nearest, expected, ["air"], lags=2, horizon=3).orderBy("timestamp").collect()
    assert [tuple(r)[1:] for r in found] == [(week(3, 1), None, "test", 13.0, 12.0, 11.0), (week(4, 1), None, "test", 14.0, 13.0, 12.0),
                                             (week(5, 1), None, "test", None, 14.0, 13.0)]


def predicted(model, past, coming, site=7):
    return ([(site, model, True, week(i, 1), 1.0, p) for i, p in enumerate(past)]
            + [(site, model, False, week(9 + i, 1), None, p) for i, p in enumerate(coming)])


def test_the_best_complete_model_is_chosen(spark):
    rows = predicted("random_walk", [2.0, 2.0], [5.0, 5.0]) + predicted("trend", [0.0, 0.0], [6.0, 6.0])  # equally good: the first
    rows += predicted("arima", [1.0, 1.0], [7.0, None]) + predicted("arimax", [1.0, None], [8.0, 8.0])  # each lacks a week
    rows += predicted("random_walk", [None, None], [5.0, 5.0], site=8) + predicted("trend", [float("nan"), 1.0], [1.0, 1.0], site=8)
    found = outlook.best_outlook(spark.createDataFrame(rows, "localityno long, model string, past boolean, timestamp date, actual double, prediction double"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        (7, week(9, 1), 5.0, "random_walk", 1.0, 1.0, None, None), (7, week(10, 1), 5.0, "random_walk", 1.0, 1.0, None, None),
        (8, week(9, 1), None, None, None, None, None, None), (8, week(10, 1), None, None, None, None, None, None)]


def test_closed_forms_continue_the_whole_series(spark):
    values = [1.0, 2.0, 4.0, 7.0, 8.0]
    features = spark.createDataFrame([(7, week(i, 1), v, "test" if i > 2 else "train") for i, v in enumerate(values)],
                                     "localityno long, timestamp date, target double, split string")
    found = {(r.model, r.timestamp): r.prediction for r in outlook.closed_forms(features, horizon=2).collect()}
    weeks = [week(i, 1) for i in range(3, 7)]
    assert [found["random_walk", w] for w in weeks] == [4.0, 4.0, 8.0, 8.0]
    assert [found["trend", w] for w in weeks] == [6.0, 8.0, 9.0, 10.0]


def test_callers_choose_target_regressors_and_order(spark, small_dir):
    chosen = {"target": "avgmobilelice", "regressors": {"wind": "wind_speed"}, "lags": 1, "horizon": 3}
    features = forecast.features_of(spark, small_dir, **chosen)
    assert features.columns == ["localityno", "timestamp", "target", "split", "wind", "wind_lag1"]
    rows = forecast.arimax_forecast_job(spark, small_dir, **chosen, order=(1, 1, 0)).toPandas()
    assert (rows.groupby("localityno").size() == 3).all() and (rows.status == "ok").any()
    terms = {r.term for r in forecast.arimax_coefficients_job(spark, small_dir, **chosen, order=(1, 1, 0)).select("term").distinct().collect()}
    assert {"ar.L1", "sigma2"} <= terms <= {"wind", "wind_lag1", "ar.L1", "sigma2"}


def test_every_site_gets_an_outlook(spark, small_dir):
    from tidewatch.plans import reports
    found = outlook.site_lice_outlook_job(spark, small_dir, order=(2, 1, 1)).toPandas()
    last = reports.all_reports(spark, small_dir).groupBy("localityno").agg({"timestamp": "max"}).collect()
    assert sorted(zip(found.localityno, found.timestamp)) == sorted((s, t + dt.timedelta(weeks=h)) for s, t in last for h in range(1, 9))
    assert (found.prediction.isna() == found.model.isna()).all()
