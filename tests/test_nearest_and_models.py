"""Nearest stations against brute force, and the model fit against closed forms and known coefficients."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile

import numpy as np
import pytest

from tidewatch.operators import arima
from tidewatch.operators.arima import fit_arma
from tidewatch.operators.nearest import AXES, LEVELS, _cube, nearest_stations
from tidewatch.plans import forecast


def haversine(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_grid_search_equals_brute_force_anywhere_on_the_globe(spark):
    rng = random.Random(7)
    # Made-up coordinates: clustered stations, a pole, the antimeridian, shared coordinates.
    stations = [(f"S{i:03d}", rng.uniform(55, 72), rng.uniform(3, 32)) for i in range(40)]
    stations += [("P1", 89.9, 10.0), ("A1", 10.0, 179.9), ("A2", 10.0, -179.9), ("T1", 60.0, 5.0), ("T0", 60.0, 5.0)]
    sites = [(i, rng.uniform(-89, 89), rng.uniform(-180, 180)) for i in range(25)]
    sites += [(100, 10.0, -179.95), (101, 89.95, -170.0), (102, 60.0, 5.0), (103, -60.0, 0.0)]
    got = nearest_stations(spark.createDataFrame(sites, "localityno long, lat double, lon double"),
                           spark.createDataFrame(stations, "station_id string, lat double, lon double"),
                           tempfile.mkdtemp(prefix="tidewatch-nearest-") + "/work", k=3)
    got = sorted((r.localityno, r.rank, r.station_id) for r in got.collect())
    want = []
    for sid, la, lo in sites:
        ranked = sorted((haversine((la, lo), (sla, slo)), st) for st, sla, slo in stations)
        want += [(sid, i + 1, st) for i, (_, st) in enumerate(ranked[:3])]
    assert got == sorted(want)

def test_station_search_matches_groups_and_compares_no_cross_pairs(spark):
    """Made-up places: every station is on the other side of the globe from every site."""
    rng = random.Random(5)
    stations = [(rng.choice("ab"), f"S{i:03d}", rng.uniform(60, 61), rng.uniform(5, 6)) for i in range(300)]
    sites = [(rng.choice("abc"), i, rng.uniform(-61, -60), rng.uniform(-175, -174)) for i in range(40)]
    found = nearest_stations(spark.createDataFrame(sites, "kind string, localityno long, lat double, lon double"),
                             spark.createDataFrame(stations, "kind string, station_id string, lat double, lon double"),
                             tempfile.mkdtemp(prefix="tidewatch-nearest-") + "/work", k=2, match=["kind"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    want = [(sid, i + 1, st) for kind, sid, la, lo in sites for i, (_, st) in enumerate(
        sorted((haversine((la, lo), (sla, slo)), st) for other, st, sla, slo in stations if other == kind)[:2])]
    assert sorted((r.localityno, r.rank, r.station_id) for r in found.collect()) == sorted(want)


def test_dense_stations_lie_in_cubes_of_their_own(spark):
    """Stations 30 km apart, made up for the test: a site is not compared with all of a region's."""
    places = [(60.0 + 0.27 * i, 5.0 + 0.54 * j) for i in range(6) for j in range(6)]
    points = []
    for la, lo in places:
        p, q = math.radians(la), math.radians(lo)
        points.append((math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)))
    assert spark.createDataFrame(points, list(AXES)).select(_cube(LEVELS[-1])).distinct().count() == len(places)


def weekly_rows(spark, values, test=0):
    """One site's series, of which the last ``test`` weeks are to be predicted."""
    split = lambda i: "test" if i >= len(values) - test else "train"
    return spark.createDataFrame([(1, dt.date(2021, 1, 4) + dt.timedelta(weeks=i), v, split(i)) for i, v in enumerate(values)],
                                 "localityno long, timestamp date, target double, split string")


@pytest.mark.parametrize("order, expected", [((0, 1, 0), [10, 10]), ((0, 2, 0), [12, 14])])
def test_closed_forms_of_random_walk_and_trend(spark, order, expected):
    rows = weekly_rows(spark, [1.0, 2.0, 4.0, 7.0, 8.0, 10.0, None, None], test=2)
    found = forecast.forecasts(forecast.fit_all_sites(rows, order=order)).orderBy("timestamp").collect()
    assert np.allclose([r.prediction for r in found], expected)


def test_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    n = 400
    e = rng.normal(size=n)
    u = np.zeros(n)
    for t in range(2, n):
        u[t] = 0.6 * u[t - 1] - 0.2 * u[t - 2] + e[t] + 0.3 * e[t - 1]
    x = rng.normal(size=(n, 2))
    y = x @ np.array([2.0, -1.0]) + u
    fit = fit_arma(y, x, 2, 1, np.zeros((0, 2)), ["a", "b"])
    est = dict(zip(fit.terms, fit.params))
    assert fit.status == "ok" and fit.terms == ["a", "b", "ar.L1", "ar.L2", "ma.L1", "sigma2"]
    assert abs(est["a"] - 2.0) < 0.1 and abs(est["b"] + 1.0) < 0.1
    assert abs(est["ar.L1"] - 0.6) < 0.15 and abs(est["sigma2"] - 1.0) < 0.2
    assert fit.p_values[0] < 0.01


def test_a_fit_reaches_the_maximum_of_the_likelihood():
    """No parameters nearby leave smaller shocks, at the default order too; a search cut short says so."""
    rng = np.random.default_rng(4)
    y = np.diff(np.cumsum(rng.normal(size=240)), 3)
    model = arima._Model(y, np.zeros((len(y), 0)), 11, 7)
    b, settled = arima._minimum(model)
    least = np.sum(model.shocks(b)[0] ** 2)
    nearby = [np.sum(model.shocks(b + rng.normal(size=18) * size)[0] ** 2) for size in (1e-3, 1e-2, 1e-1) for _ in range(200)]
    assert settled and min(nearby) > least * 0.999


def test_a_fit_that_is_still_gaining_is_not_ok(monkeypatch):
    monkeypatch.setattr(arima, "STEPS", 3)
    y = np.diff(np.cumsum(np.random.default_rng(4).normal(size=240)), 3)
    assert fit_arma(y, np.zeros((len(y), 0)), 11, 7, np.zeros((2, 0)), []).status == "not converged"


def test_short_or_null_series_report_a_status():
    nothing = np.zeros((2, 0))
    assert fit_arma(np.arange(10.0), np.zeros((10, 0)), 11, 7, nothing, []).status == "too few train rows"
    assert fit_arma(np.array([1.0, np.nan] * 40), np.zeros((80, 0)), 1, 0, nothing, []).status == "null values"


def test_all_site_fits_reduce_to_the_closed_forms(spark, sf_dir):
    from tidewatch.plans import forecast, reports
    rep = reports.all_reports(spark, sf_dir)
    frame = forecast.backtest_frame(rep)
    walk = {(r.localityno, r.timestamp): r.prediction for r in forecast.random_walk_backtest(rep).collect()}
    trend = {(r.localityno, r.timestamp): r.prediction for r in forecast.trend_backtest(rep).collect()}
    for order, want in (((0, 1, 0), walk), ((0, 2, 0), trend)):
        got = forecast.forecasts(forecast.fit_all_sites(frame, (), order)).collect()
        assert {(r.localityno, r.timestamp) for r in got} == set(want)
        for r in got:
            if r.status == "ok":
                assert abs(r.prediction - want[(r.localityno, r.timestamp)]) < 1e-6
            else:
                assert r.prediction is None


def test_coefficient_terms_are_named_after_regressors_then_model_terms(spark, sf_dir):
    from tidewatch.plans import forecast
    import datetime as dt
    rows = spark.createDataFrame(
        [(1, dt.date(2021, 1, 4) + dt.timedelta(weeks=i), float(i % 5) + 0.1 * i, float(i % 3), "train")
         for i in range(60)], "localityno long, timestamp date, target double, air double, split string")
    coefs = forecast.coefficients(forecast.fit_all_sites(rows, ["air"], (1, 1, 1))).collect()
    assert [r.term for r in coefs] == ["air", "ar.L1", "ma.L1", "sigma2"]


def test_accuracy_of_the_baselines_against_a_direct_computation(spark, sf_dir):
    from tidewatch.plans import forecast, reports
    rep = reports.all_reports(spark, sf_dir)
    walk = forecast.random_walk_backtest(rep)
    acc = forecast.forecast_accuracy({"random_walk": walk}).collect()
    rows = walk.collect()
    for r in acc:
        mine = [(x.actual, x.prediction) for x in rows if x.localityno == r.localityno]
        errs = [a - p for a, p in mine if p is not None]
        assert r.weeks == len(mine) and r.predicted == len(errs)
        if errs:
            assert abs(r.mae - sum(abs(e) for e in errs) / len(errs)) < 1e-12
            assert abs(r.rmse - math.sqrt(sum(e * e for e in errs) / len(errs))) < 1e-12


@pytest.mark.parametrize("q, n", [(0, 5), (1, 1), (3, 2), (7, 229)])
def test_answers_to_a_shock_follow_from_the_few_before(q, n):
    ma = arima.moving_average(np.linspace(-1.2, 0.9, q))
    plain = [1.0]
    for t in range(1, n):
        plain.append(-sum(ma[i] * plain[t - 1 - i] for i in range(min(q, t))))
    assert np.allclose(arima.response(ma, n), plain, rtol=1e-9, atol=1e-12)


def test_slopes_are_the_derivatives_of_the_shocks():
    rng = np.random.default_rng(5)
    model = arima._Model(rng.normal(size=40), rng.normal(size=(40, 2)), 3, 2)
    b = np.array([0.4, -0.2, 0.3, 0.1, -0.2, 0.5, -0.3])
    slopes = model.slopes(b, *model.shocks(b)) @ model.turn(b)
    for i, step in enumerate(np.eye(len(b)) * 1e-6):
        assert np.allclose(slopes[:, i], (model.shocks(b + step)[0] - model.shocks(b - step)[0]) / 2e-6, atol=1e-6)


def test_slopes_of_the_shocks_equal_small_differences_beyond_one_block_of_rows():
    random = np.random.default_rng(3)
    n, k, p, q = 2 * arima.ROWS + 30, 2, 3, 2
    model = arima._Model(random.normal(size=n), random.normal(size=(n, k)), p, q)
    b = random.normal(size=k + p + q) / 5
    together = arima.moving_average(np.column_stack([b[-q:], -b[-q:]]))
    assert np.allclose(together, np.column_stack([arima.moving_average(b[-q:]), arima.moving_average(-b[-q:])]))
    slopes = model.slopes(b, *model.shocks(b)) @ model.turn(b)
    for i, tiny in enumerate(1e-6 * np.eye(len(b))):
        assert np.allclose(slopes[:, i], (model.shocks(b + tiny)[0] - model.shocks(b - tiny)[0]) / 2e-6, atol=1e-6)


def test_series_fitted_side_by_side_share_steps_and_equal_those_fitted_alone(monkeypatch):
    rng = np.random.default_rng(8)
    series = [(rng.normal(size=n).cumsum(), rng.normal(size=(n, k)), rng.normal(size=(3, k)), [f"x{i}" for i in range(k)])
              for n, k in ((90, 1), (60, 1), (120, 0), (7, 1), (75, 0), (110, 1))]
    series.append((np.full(50, np.nan), np.zeros((50, 0)), np.zeros((3, 0)), []))
    calls, shocks = [], arima._Model.shocks
    monkeypatch.setattr(arima._Model, "shocks", lambda self, b: calls.append(1) or shocks(self, b))
    alone = [fit_arma(y, x, 2, 1, x_future, names) for y, x, x_future, names in series]
    one_by_one = len(calls)
    together = arima.fit_many(series, 2, 1)
    assert len(calls) - one_by_one < 0.7 * one_by_one
    assert [f.status for f in together] == [f.status for f in alone] == ["ok"] * 3 + ["too few train rows", "ok", "ok", "null values"]
    for a, b in zip(alone, together):
        if a.status == "ok":
            assert a.terms == b.terms and np.allclose(a.params, b.params, rtol=1e-4, atol=1e-6) and np.allclose(a.forecast, b.forecast, rtol=1e-4)
