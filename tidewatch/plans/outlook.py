"""Lice outlook: every site's next weeks, by the model that did best in its backtest.

Four models compete: the last value again, the last trend, an ARIMA model of
the lice alone and one with weather.  The two ARIMA models need the coming
weather and two fits each, one on the train weeks for the backtest and one on
all weeks.  All these fits of all sites run in one job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.operators.clean import nan_to_null
from tidewatch.operators.latest import latest_by_key
from tidewatch.plans import forecast
from tidewatch.plans.common import materialized, table_path
from tidewatch.plans.forecast import HORIZON, LAGS, ORDER, REGRESSORS, TARGET, feature_columns, fit_all_sites
from tidewatch.sources import store
from tidewatch.sources.landed import read_landed

#: In order of preference between equally good ones.
MODELS = ("random_walk", "trend", "arima", "arimax")


def current_outlook(outlooks: DataFrame, regressors: Mapping[str, str] = REGRESSORS) -> DataFrame:
    """(sourceId, sunday, one column per regressor): what the latest outlook for each station and Sunday expects.

    The latest issue counts, of several fetches of it the latest, then the greater response id.
    """
    weeks = outlooks.select("sourceId", "issuedAt", "fetched_at", "response_id", F.inline("weeks"))
    wanted = weeks.where(F.col("elementId").isin(list(regressors.values())))
    current = latest_by_key(wanted.drop("unit"), ["sourceId", "sunday", "elementId"], ["issuedAt", "fetched_at", "response_id"])
    return current.groupBy("sourceId", "sunday").agg(
        *(F.max(F.when(F.col("elementId") == element, F.col("value"))).alias(name) for name, element in regressors.items()))


def coming_weeks(features: DataFrame, nearest: DataFrame, outlook: DataFrame, regressors: Sequence[str] = tuple(REGRESSORS),
                 lags: int = LAGS, horizon: int = HORIZON) -> DataFrame:
    """The ``horizon`` Mondays after each site's last one in ``features``, with regressors from ``outlook`` and, as lags, from the last weeks known."""
    columns = feature_columns(regressors, lags)
    last = features.groupBy("localityno").agg(F.max("timestamp").alias("last"), F.max_by(F.struct(*columns), "timestamp").alias("known"))
    station = nearest.where("rank = 1").select("localityno", F.concat("station_id", F.lit(":0")).alias("sourceId"))
    ahead = last.join(station, "localityno", "left").withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    ahead = ahead.withColumns({"timestamp": F.expr("date_add(last, 7 * week)"), "sunday": F.expr("date_add(last, 7 * week - 1)")})
    ahead = ahead.join(outlook, ["sourceId", "sunday"], "left")
    # a site has few coming weeks: their lags reach back through those before, then into the known ones
    site = Window.partitionBy("localityno").orderBy("week")
    values = {}
    for name in regressors:
        own = [name, *(f"{name}_lag{n}" for n in range(1, lags + 1))]
        for lag, column in enumerate(own):
            earlier = F.lag(name, lag).over(site) if lag else F.col(name)
            known = F.array(*(F.col(f"known.{c}") for c in own))
            values[column] = F.when(F.col("week") > lag, earlier).otherwise(F.get(known, F.lit(lag) - F.col("week")))
    return ahead.select("localityno", "timestamp", F.lit(None).cast("double").alias("target"), F.lit("test").alias("split"), *(v.alias(c) for c, v in values.items()))


def all_fits(features: DataFrame, ahead: DataFrame, columns: Sequence[str], order=ORDER) -> DataFrame:
    """(localityno, model, past, timestamp, actual, prediction) of both ARIMA models, for held-out weeks (``past``) and coming ones."""
    # a regressor that was never measured stays out of the fit, whatever its outlook
    site = Window.partitionBy("localityno")
    full = features.withColumn("split", F.lit("train")).unionByName(ahead)
    full = full.withColumns({c: F.when(F.count(F.when(F.col("split") == "train", F.col(c))).over(site) > 0, F.col(c)) for c in columns})
    both = features.withColumn("variant", F.lit("past")).unionByName(full.withColumn("variant", F.lit("coming")))
    alone = both.withColumns({c: F.lit(None).cast("double") for c in columns})
    variants = both.withColumn("variant", F.concat(F.lit("arimax "), "variant")).unionByName(alone.withColumn("variant", F.concat(F.lit("arima "), "variant")))
    model = F.split("variant", " ")
    return fit_all_sites(variants, columns, order).where("kind = 'forecast'").select(
        "localityno", model[0].alias("model"), (model[1] == "past").alias("past"), "timestamp", "actual", "prediction")


def closed_forms(features: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The same rows for the last value repeated and for the last trend continued."""
    kept = features.select("localityno", "timestamp", "target", "split")
    full = kept.withColumn("past", F.lit(False)).unionByName(kept.where("split = 'train'").withColumn("past", F.lit(True)))
    ends = full.groupBy("localityno", "past").agg(F.max("timestamp").alias("last"), F.max_by("target", "timestamp").alias("b"),
                                                  F.sort_array(F.collect_list(F.struct("timestamp", "target")), asc=False).alias("rows"))
    ends = ends.select("localityno", "past", "last", "b", F.get("rows", F.lit(1))["target"].alias("a"))
    held_out = kept.where("split = 'test'").select("localityno", "timestamp", F.col("target").alias("actual"), F.lit(True).alias("past"),
                                                   F.row_number().over(Window.partitionBy("localityno").orderBy("timestamp")).alias("week"))
    coming = ends.where("not past").select("localityno", F.col("past"), "last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("week"))
    coming = coming.select("localityno", F.expr("date_add(last, 7 * week)").alias("timestamp"), F.lit(None).cast("double").alias("actual"), "past", "week")
    rows = held_out.unionByName(coming).join(ends.drop("last"), ["localityno", "past"], "left")
    return rows.select("localityno", F.explode(F.create_map(F.lit("random_walk"), F.col("b"), F.lit("trend"), F.expr("b + week * (b - a)"))).alias("model", "prediction"),
                       "past", "timestamp", "actual")


def best_outlook(predictions: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per site and coming week, the prediction of the model with the smallest backtest error, beside all models' errors.

    A model counts only if it predicted every held-out and every coming week.
    """
    rows = materialized(predictions.withColumn("prediction", nan_to_null(F.col("prediction"))), "predictions")
    complete = F.count("prediction") == F.count("*")
    error = F.round(F.avg(F.when(F.col("past"), F.abs(F.col("actual") - F.col("prediction")))), 6)
    errors = rows.groupBy("localityno", "model").agg(F.when(complete & (F.count_if("past") > 0), nan_to_null(error)).alias("mae"))
    place = F.array_position(F.array(*map(F.lit, MODELS)), F.col("model"))
    per_site = errors.groupBy("localityno").agg(
        F.min(F.when(F.col("mae").isNotNull(), F.struct("mae", place.alias("place"), "model")))["model"].alias("model"),
        *(F.max(F.when(F.col("model") == m, F.col("mae"))).alias(f"mae_{m}") for m in MODELS))
    weeks = rows.where("not past").groupBy("localityno", "timestamp").agg(F.map_from_entries(F.collect_list(F.struct("model", "prediction"))).alias("by_model"))
    return weeks.join(per_site, "localityno").select(
        "localityno", "timestamp", F.when(F.col("model").isNotNull(), F.col("by_model")[F.col("model")]).alias("prediction"), "model", *(f"mae_{m}" for m in MODELS))


def site_lice_outlook(targets: DataFrame, nearest: DataFrame, weekly: DataFrame, outlooks: DataFrame, regressors: Mapping[str, str] = REGRESSORS,
                      lags: int = LAGS, horizon: int = HORIZON, order=ORDER) -> DataFrame:
    """The outlook of all sites in ``targets``; see the module for the models and :func:`tidewatch.plans.forecast.forecast_features` for the inputs."""
    names = list(regressors)
    features = materialized(forecast.forecast_features(targets, nearest, weekly, dict(regressors), lags, horizon), "features")
    ahead = coming_weeks(features, nearest, current_outlook(outlooks, regressors), names, lags, horizon)
    fits = all_fits(features, ahead, feature_columns(names, lags), order)
    return best_outlook(closed_forms(features, horizon).unionByName(fits), horizon)


def site_lice_outlook_job(spark: SparkSession, source_dir: str, path: str | None = None, target: str = TARGET, regressors: Mapping[str, str] = REGRESSORS,
                          lags: int = LAGS, horizon: int = HORIZON, order=ORDER) -> DataFrame:
    """Writes the lice outlook of every site for the weeks after its last report and returns it."""
    targets, nearest, weekly = forecast.forecast_inputs(spark, source_dir, target, regressors)
    found = site_lice_outlook(targets, nearest, weekly, read_landed(spark, source_dir, "weather_outlooks"), regressors, lags, horizon, order)
    return store.write_table(found, path or table_path(spark, "site_lice_outlook"))
