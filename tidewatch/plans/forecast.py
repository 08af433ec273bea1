"""Per-site forecasts: feature tables, closed-form baselines and regression-with-ARIMA-errors fits.

The feature table puts every site's weekly lice target beside weather
regressors from its nearest station, imputed, lagged and back-filled on the
Sunday grid, then aligned to the target's Mondays.  Fits run for all sites
in one job: Spark deals the sites into groups and hands the weekly rows (at most a
few hundred a site) of each group to NumPy fits on the executors.

Imputation and back-filling happen before the train/test split, as in the
original analysis, so held-out weather values do leak into the training
regressors; the backtests are therefore optimistic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.calendar import sundays_between
from tidewatch.functions.text import station_of
from tidewatch.operators import arima as arima_module
from tidewatch.operators.arima import fit_many
from tidewatch.operators.profile import null_profile
from tidewatch.operators.series import backfill, difference_weights, differences, holdout_split, lag_features, recent_rows
from tidewatch.plans import geo
from tidewatch.plans import reports as report_plans
from tidewatch.plans.common import ALL_YEARS, materialized, sql_site_reports, sql_weekly_weather, table_path
from tidewatch.plans.geo import nearest_stations_sql
from tidewatch.plans.weather import analysis_weekly_weather, weekly_weather
from tidewatch.sources import store
from tidewatch.sources.landed import read_landed
from tidewatch.sources.schemas import ENTRY_VALUES

# Regressor column name -> weather element id.
REGRESSORS = {"air": "mean(air_temperature P1D)", "precip": "sum(precipitation_amount P1D)"}
TARGET = "avgadultfemalelice"
LAGS = 6
HORIZON = 8
ORDER = (11, 4, 7)
MAX_NULL_SHARE = 0.2
GRID_START, GRID_END = dt.date(ALL_YEARS[0], 1, 1).isoformat(), dt.date(ALL_YEARS[1], 12, 31).isoformat()


def feature_columns(regressors: Sequence[str] = tuple(REGRESSORS), lags: int = LAGS) -> list[str]:
    return [c for r in regressors for c in [r, *[f"{r}_lag{n}" for n in range(1, lags + 1)]]]


def regressor_grid(nearest: DataFrame, weekly: DataFrame, regressors: dict[str, str] = REGRESSORS,
                   start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    """Every site and Sunday of the period with the raw weekly regressors of its rank-1 station."""
    sites = nearest.where(F.col("rank") == 1).select(
        "localityno", F.concat(F.col("station_id"), F.lit(":0")).alias("sourceId"))
    grid = sites.select("localityno", "sourceId", F.explode(
        sundays_between(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("timestamp"))
    wanted = weekly.where(F.col("elementId").isin(list(regressors.values())))
    values = wanted.groupBy("sourceId", "timestamp").agg(
        *[F.max(F.when(F.col("elementId") == element, F.col("value"))).alias(name)
          for name, element in regressors.items()])
    return grid.join(values, ["sourceId", "timestamp"], "left").select("localityno", "timestamp", *regressors)


def impute(grid: DataFrame, columns: Sequence[str], max_null: float = MAX_NULL_SHARE) -> DataFrame:
    """Per site: a column with null share below ``max_null`` takes its mean in place of nulls.

    A share of exactly ``max_null`` is left as is; a wholly null column stays null.
    """
    site = Window.partitionBy("localityno")
    out = {}
    for c in columns:
        share = F.avg(F.col(c).isNull().cast("double")).over(site)
        out[c] = F.when(share < F.lit(max_null), F.coalesce(F.col(c), F.avg(c).over(site))).otherwise(F.col(c))
    return grid.withColumns(out)


def forecast_features(targets: DataFrame, nearest: DataFrame, weekly: DataFrame,
                      regressors: dict[str, str] = REGRESSORS, lags: int = LAGS,
                      horizon: int = HORIZON) -> DataFrame:
    """The per-site feature table: target, split and regressors with their lags.

    ``targets`` has ``localityno, timestamp`` (Mondays) and ``target``.  Each
    Monday takes the grid row of the Sunday before it.
    """
    names = list(regressors)
    grid = impute(regressor_grid(nearest, weekly, regressors), names)
    grid = lag_features(grid, ["localityno"], "timestamp", names, lags)
    cols = feature_columns(names, lags)
    grid = backfill(grid, ["localityno"], "timestamp", cols)
    grid = grid.select("localityno", F.col("timestamp").alias("sunday"), *cols)
    rows = (targets.withColumn("sunday", F.date_sub("timestamp", 1))
            .join(grid, ["localityno", "sunday"], "left"))
    rows = holdout_split(rows, ["localityno"], "timestamp", horizon)
    return rows.select("localityno", "timestamp", "target", "split", *cols)


def lice_targets(reports: DataFrame, target: str = TARGET) -> DataFrame:
    return reports.select("localityno", "timestamp", F.col(target).cast("double").alias("target"))


def forecast_inputs(spark: SparkSession, source_dir: str, target: str = TARGET, regressors: Mapping[str, str] = REGRESSORS):
    """Targets, each site's nearest station, and the weekly ``regressors`` of just those stations."""
    targets = lice_targets(report_plans.all_reports(spark, source_dir), target)
    nearest = geo.nearest_stations_job(spark, source_dir, k=1)
    chosen = nearest.where("rank = 1").select("station_id").distinct()
    entries = read_landed(spark, source_dir, "weather_readings", ENTRY_VALUES)
    near = entries.join(chosen, station_of("sourceId") == F.col("station_id"), "left_semi")
    weekly = weekly_weather(near, elements=list(regressors.values()), from_year=ALL_YEARS[0], to_year=ALL_YEARS[1])
    return targets, nearest, weekly


def features_of(spark: SparkSession, source_dir: str, target: str = TARGET, regressors: Mapping[str, str] = REGRESSORS,
                lags: int = LAGS, horizon: int = HORIZON) -> DataFrame:
    """The feature table of all landed sites for a report measure ``target`` and ``regressors`` (column name to weather element)."""
    return forecast_features(*forecast_inputs(spark, source_dir, target, regressors), dict(regressors), lags, horizon)


def forecast_features_job(spark: SparkSession, source_dir: str, path: str | None = None, target: str = TARGET,
                          regressors: Mapping[str, str] = REGRESSORS, lags: int = LAGS, horizon: int = HORIZON) -> DataFrame:
    """Writes the feature table for the per-site fits and returns it."""
    path = path or table_path(spark, "forecast_features")
    return store.write_table(features_of(spark, source_dir, target, regressors, lags, horizon), path)


def regressor_null_profile(nearest: DataFrame, weekly: DataFrame, regressors: dict[str, str] = REGRESSORS,
                           max_null: float = MAX_NULL_SHARE) -> DataFrame:
    """Per site and regressor on the raw Sunday grid: null share, distinct count and the action taken."""
    grid = regressor_grid(nearest, weekly, regressors)
    long = grid.unpivot(["localityno", "timestamp"], list(regressors), "regressor", "value")
    prof = null_profile(long, ["localityno", "regressor"])
    action = (F.when(F.col("null_share") < F.lit(max_null), "impute")
              .when(F.col("null_share") >= F.lit(1.0), "drop").otherwise("keep"))
    return prof.withColumn("action", action)


def regressor_null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, nearest, weekly = forecast_inputs(spark, source_dir)
    return regressor_null_profile(nearest, weekly)


def forecast_recent_view(features: DataFrame, n: int = HORIZON + 3) -> DataFrame:
    """The last ``n`` rows of each site's feature table, positioned 0..n-1 from the oldest kept."""
    kept = recent_rows(features, ["localityno"], "timestamp", n)
    pos = (F.row_number().over(Window.partitionBy("localityno").orderBy("timestamp")) - 1).cast("int")
    return kept.select("localityno", "timestamp", F.col("target").alias("actual"), "split", pos.alias("position"))


def forecast_recent_view_job(spark: SparkSession, source_dir: str) -> DataFrame:
    # The view shows only the target, so the regressors are not built for it.
    return forecast_recent_view(backtest_frame(report_plans.all_reports(spark, source_dir)))


# ---------------------------------------------------------------- backtests

def backtest_frame(reports: DataFrame, horizon: int = HORIZON, target: str = TARGET) -> DataFrame:
    """Each site's ``target`` series with its train/test split (the last ``horizon`` weeks are test)."""
    return holdout_split(lice_targets(reports, target), ["localityno"], "timestamp", horizon)


def random_walk_backtest(reports: DataFrame, horizon: int = HORIZON, target: str = TARGET) -> DataFrame:
    """ARIMA(0,1,0) in closed form: every test week predicts the last train value."""
    df = backtest_frame(reports, horizon, target)
    site = Window.partitionBy("localityno")
    last = F.max_by(F.col("target"), F.when(F.col("split") == "train", F.col("timestamp"))).over(site)
    return (df.withColumn("prediction", last).where(F.col("split") == "test")
            .select("localityno", "timestamp", F.col("target").alias("actual"), "prediction"))


def random_walk_backtest_job(spark: SparkSession, source_dir: str, horizon: int = HORIZON, target: str = TARGET) -> DataFrame:
    return random_walk_backtest(report_plans.all_reports(spark, source_dir), horizon, target)


def trend_backtest(reports: DataFrame, horizon: int = HORIZON, target: str = TARGET) -> DataFrame:
    """ARIMA(0,2,0) in closed form: the h-th test week predicts ``b + h (b - a)``.

    ``a`` and ``b`` are the last two train values; sites with fewer than two
    train rows get null.
    """
    df = backtest_frame(reports, horizon, target)
    site = Window.partitionBy("localityno")
    rn = F.row_number().over(Window.partitionBy("localityno", "split").orderBy(F.col("timestamp").desc()))
    df = df.withColumn("_rn", rn)
    b = F.max(F.when((F.col("split") == "train") & (F.col("_rn") == 1), F.col("target"))).over(site)
    a = F.max(F.when((F.col("split") == "train") & (F.col("_rn") == 2), F.col("target"))).over(site)
    n_test = F.count(F.when(F.col("split") == "test", 1)).over(site)
    df = df.withColumns({"_a": a, "_b": b, "_h": n_test - F.col("_rn") + 1})
    pred = F.col("_b") + F.col("_h") * (F.col("_b") - F.col("_a"))
    return (df.where(F.col("split") == "test")
            .select("localityno", "timestamp", F.col("target").alias("actual"), pred.alias("prediction")))


def trend_backtest_job(spark: SparkSession, source_dir: str, horizon: int = HORIZON, target: str = TARGET) -> DataFrame:
    return trend_backtest(report_plans.all_reports(spark, source_dir), horizon, target)


# ---------------------------------------------------------------- model fits

FIT_SCHEMA = ("localityno long, variant string, kind string, timestamp date, actual double, prediction double, "
              "term string, value double, p_value double, status string")


#: Series fitted side by side in one call, on average, once there are enough for every core.
TOGETHER = 256


def _fit_sites(order: tuple[int, int, int], regressors: list[str]):
    """The fits of some dozens of series, run by ``applyInPandas`` on their rows and differences."""
    p, d, q = order
    weights = -np.array(difference_weights(d)[:0:-1], float)  # of the last d values in the next one

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        series, ready = [], []
        for own, rows in pdf.sort_values("timestamp").groupby(["localityno", "variant"], dropna=False, sort=False):
            train, test = rows[rows["split"] == "train"], rows[rows["split"] == "test"]
            used = [c for c in regressors if rows[c].notna().any()]
            changes, status = [f"{c}_diff" for c in used], None
            if len(train) <= d:
                status = "too few train rows"
            elif used and rows[used].isna().any().any():
                status = "null regressors"
            else:
                ready.append((train["target_diff"].to_numpy(float)[d:], train[changes].to_numpy(float)[d:], test[changes].to_numpy(float), used))
            own = rows["localityno"].iloc[0], rows["variant"].iloc[0]
            series.append((own, train["target"].to_numpy(float)[len(train) - d:], test, status))
        fits, found = iter(fit_many(ready, p, q)), []
        for own, last, test, status in series:
            result = None if status else next(fits)
            status = status or result.status
            ahead, terms = [None] * len(test), []
            if status == "ok":
                values = list(last)
                for change in result.forecast:
                    values.append(change + (weights @ values[-d:] if d else 0.0))
                ahead, terms = values[d:], zip(result.terms, result.params, result.p_values)
            found += [(*own, "forecast", t, y, f, None, None, None, status) for t, y, f in zip(test["timestamp"], test["target"].astype(float), ahead)]
            found += [(*own, "term", None, None, None, *term, status) for term in terms]
        return pd.DataFrame(found, columns=[c.split()[0] for c in FIT_SCHEMA.split(", ")], dtype=object)

    return fit


def fit_all_sites(features: DataFrame, regressors: Sequence[str] = (), order=ORDER) -> DataFrame:
    """Fits every site in one job; returns forecast rows and coefficient rows (``kind``).

    Rows with split ``train`` are fitted, those with ``test`` predicted.  A
    column ``variant`` in ``features``, if there is one, gives each site one
    fit per variant.  Regressors that are wholly null for a site are left out
    of its fit.

    Differences are taken here for all sites.  The NumPy model code is shipped
    to the Python workers with the function itself, so executors need only
    NumPy and pandas, not this package.  Sites are dealt into groups of about
    ``TOGETHER``, which are fitted side by side, or smaller ones where these
    would not keep every core busy.  Fits are CPU-bound while their input is tiny,
    so adaptive execution would coalesce all sites into a handful of tasks: the
    input is stored, then explicitly repartitioned by group, a shuffle that it
    keeps at the requested width.
    """
    cloudpickle.register_pickle_by_value(arima_module)
    if "variant" not in features.columns:
        features = features.withColumn("variant", F.lit("backtest"))
    keys = ["localityno", "variant"]
    rows = differences(features.select(*keys, "timestamp", "target", "split", *regressors), keys, "timestamp", ["target", *regressors], order[1])
    stored = materialized(rows, "fit_input")
    groups = max(2 * features.sparkSession.sparkContext.defaultParallelism, stored.select(*keys).distinct().count() // TOGETHER)
    # four times as many partitions as groups, so that few tasks get more than one
    return (stored.withColumn("group", F.pmod(F.xxhash64(*keys), F.lit(groups))).repartition(4 * groups, "group")
            .groupBy("group").applyInPandas(_fit_sites(tuple(order), list(regressors)), FIT_SCHEMA))


def forecasts(fits: DataFrame) -> DataFrame:
    return fits.where(F.col("kind") == "forecast").select("localityno", "timestamp", "actual", "prediction", "status")


def coefficients(fits: DataFrame) -> DataFrame:
    return fits.where(F.col("kind") == "term").select("localityno", "term", "value", "p_value")


def arimax_forecast_job(spark: SparkSession, source_dir: str, path: str | None = None, target: str = TARGET,
                        regressors: Mapping[str, str] = REGRESSORS, lags: int = LAGS, horizon: int = HORIZON, order=ORDER) -> DataFrame:
    """Backtests every site with weather regressors; writes the forecasts and returns them."""
    path = path or table_path(spark, "arimax_forecast")
    features = features_of(spark, source_dir, target, regressors, lags, horizon)
    return store.write_table(forecasts(fit_all_sites(features, feature_columns(tuple(regressors), lags), order)), path)


def arimax_coefficients_job(spark: SparkSession, source_dir: str, target: str = TARGET, regressors: Mapping[str, str] = REGRESSORS,
                            lags: int = LAGS, horizon: int = HORIZON, order=ORDER) -> DataFrame:
    """Every site's fitted regression-with-ARIMA-errors terms with value and p-value."""
    features = features_of(spark, source_dir, target, regressors, lags, horizon)
    return coefficients(fit_all_sites(features, feature_columns(tuple(regressors), lags), order))


def arima_forecast_plain_job(spark: SparkSession, source_dir: str, target: str = TARGET, horizon: int = HORIZON, order=ORDER) -> DataFrame:
    """Backtests every site from its lice series alone."""
    return forecasts(fit_all_sites(backtest_frame(report_plans.all_reports(spark, source_dir), horizon, target), order=order))


def forecast_accuracy(predictions: dict[str, DataFrame]) -> DataFrame:
    """Per site and model: held-out weeks, weeks predicted, mean absolute and root mean squared error.

    ``predictions`` maps a model name to its backtest rows
    (``localityno, timestamp, actual, prediction``); weeks without a
    prediction (failed fits) count in ``weeks`` but not in the errors.
    """
    parts = [df.select("localityno", "timestamp", "actual", "prediction", F.lit(name).alias("model"))
             for name, df in predictions.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    err = F.col("actual") - F.col("prediction")
    return rows.groupBy("localityno", "model").agg(
        F.count(F.lit(1)).alias("weeks"), F.count("prediction").alias("predicted"),
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"))


def forecast_accuracy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest errors of the weather-regression ARIMA, the plain ARIMA and the two closed-form baselines."""
    reports = report_plans.all_reports(spark, source_dir)
    with_weather = forecasts(fit_all_sites(forecast_features(*forecast_inputs(spark, source_dir)), feature_columns()))
    plain = forecasts(fit_all_sites(backtest_frame(reports)))
    return forecast_accuracy({"arimax": with_weather, "arima": plain,
                              "random_walk": random_walk_backtest(reports), "trend": trend_backtest(reports)})


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

REFERENCE_SQL_QUERIES = ("forecast_features", "regressor_null_profile", "forecast_recent_view",
                         "random_walk_backtest", "trend_backtest")

_TARGETS_SQL = f"SELECT localityno, timestamp, avgadultfemalelice AS target FROM ({sql_site_reports()})"
_SPLIT_SQL = f"""
SELECT *, CASE WHEN row_number() OVER (PARTITION BY localityno ORDER BY timestamp DESC) <= {HORIZON}
               THEN 'test' ELSE 'train' END AS split
FROM ({_TARGETS_SQL})
"""

_RAW_GRID_SQL = f"""
WITH n1 AS (SELECT * FROM ({nearest_stations_sql(1)}) WHERE rank = 1),
w AS ({sql_weekly_weather(ALL_YEARS[0], ALL_YEARS[1])}),
days AS (SELECT CAST(day AS DATE) AS timestamp FROM
         (SELECT unnest(generate_series(DATE '{GRID_START}', DATE '{GRID_END}', INTERVAL 1 DAY)) AS day)
         WHERE dayofweek(day) = 0),
g AS (SELECT n1.localityno, n1.station_id || ':0' AS sourceId, days.timestamp FROM n1, days)
SELECT g.localityno, g.timestamp,
       {', '.join(f"max(w.value) FILTER (WHERE w.elementId = '{e}') AS {name}" for name, e in REGRESSORS.items())}
FROM g LEFT JOIN w ON w.sourceId = g.sourceId AND w.timestamp = g.timestamp GROUP BY ALL
"""

_REG = list(REGRESSORS)
_FEATURES = feature_columns(_REG)

FORECAST_FEATURES_SQL = f"""
WITH raw AS ({_RAW_GRID_SQL}),
imp AS (SELECT localityno, timestamp,
          {', '.join(f"CASE WHEN avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) OVER s < {MAX_NULL_SHARE} THEN coalesce({c}, avg({c}) OVER s) ELSE {c} END AS {c}" for c in _REG)}
        FROM raw WINDOW s AS (PARTITION BY localityno)),
lagged AS (SELECT localityno, timestamp, {', '.join(_REG)},
          {', '.join(f"lag({c}, {i}) OVER o AS {c}_lag{i}" for c in _REG for i in range(1, LAGS + 1))}
        FROM imp WINDOW o AS (PARTITION BY localityno ORDER BY timestamp)),
bf AS (SELECT localityno, timestamp,
          {', '.join(f"coalesce({c}, first({c} IGNORE NULLS) OVER f) AS {c}" for c in _FEATURES)}
        FROM lagged WINDOW f AS (PARTITION BY localityno ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT t.localityno, t.timestamp, t.target, t.split, {', '.join('bf.' + c for c in _FEATURES)}
FROM ({_SPLIT_SQL}) t LEFT JOIN bf ON bf.localityno = t.localityno AND bf.timestamp = t.timestamp - 1
"""

REGRESSOR_NULL_PROFILE_SQL = f"""
SELECT localityno, regressor, null_share, "distinct",
       CASE WHEN null_share < {MAX_NULL_SHARE} THEN 'impute' WHEN null_share >= 1 THEN 'drop' ELSE 'keep' END AS action
FROM (SELECT localityno, regressor, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS null_share,
             count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS "distinct"
      FROM (SELECT localityno, timestamp, 'air' AS regressor, air AS value FROM ({_RAW_GRID_SQL})
            UNION ALL SELECT localityno, timestamp, 'precip', precip FROM ({_RAW_GRID_SQL}))
      GROUP BY ALL)
"""

FORECAST_RECENT_VIEW_SQL = f"""
SELECT localityno, timestamp, actual, split,
       CAST(row_number() OVER (PARTITION BY localityno ORDER BY timestamp) - 1 AS INTEGER) AS position
FROM (SELECT localityno, timestamp, target AS actual, split FROM ({_SPLIT_SQL})
      QUALIFY row_number() OVER (PARTITION BY localityno ORDER BY timestamp DESC) <= {HORIZON + 3})
"""

RANDOM_WALK_BACKTEST_SQL = f"""
SELECT localityno, timestamp, target AS actual,
       arg_max(target, timestamp) FILTER (WHERE split = 'train') OVER (PARTITION BY localityno) AS prediction
FROM ({_SPLIT_SQL}) QUALIFY split = 'test'
"""

TREND_BACKTEST_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY localityno, split ORDER BY timestamp DESC) AS rn,
                  count(*) FILTER (WHERE split = 'test') OVER (PARTITION BY localityno) AS n_test
           FROM ({_SPLIT_SQL})),
ab AS (SELECT localityno, max(target) FILTER (WHERE split = 'train' AND rn = 1) AS b,
              max(target) FILTER (WHERE split = 'train' AND rn = 2) AS a FROM s GROUP BY localityno)
SELECT s.localityno, s.timestamp, s.target AS actual, ab.b + (s.n_test - s.rn + 1) * (ab.b - ab.a) AS prediction
FROM s JOIN ab USING (localityno) WHERE s.split = 'test'
"""
