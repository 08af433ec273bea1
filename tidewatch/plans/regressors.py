"""Choosing weather regressors: how closely each site's lice followed each nearby series, week by week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.clean import nan_to_null
from tidewatch.plans import geo
from tidewatch.plans import reports as report_plans
from tidewatch.plans.common import ALL_YEARS, sql_site_reports, sql_weekly_weather
from tidewatch.plans.forecast import LAGS, TARGET, lice_targets
from tidewatch.plans.weather import analysis_weekly_weather, drop_sparse_series


def whole_series(weekly: DataFrame) -> DataFrame:
    """(sourceId, elementId, first, values): each series as one row, ``values`` with a place for every Sunday from ``first`` on.

    Values are given from the smallest of their series on: that takes away
    what an offset common to all of them would cost in precision.
    """
    series = weekly.groupBy("sourceId", "elementId").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.min("value").alias("lowest"),
        F.map_from_entries(F.collect_list(F.struct("timestamp", "value"))).alias("by_week"))
    weeks = F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))
    return series.select("sourceId", "elementId", "first", F.transform(weeks, lambda w: F.col("by_week")[w] - F.col("lowest")).alias("values"))


def lagged_values(lags: int) -> list[Column]:
    """The values of 0 to ``lags`` weeks before ``sunday``, out of ``values`` that start at ``first``; null where there is none.

    Sundays up to ``lags`` weeks behind the end of a series have lags too.
    """
    place = (F.datediff("sunday", "first") / 7).cast("int")
    return [F.get("values", place - n).alias(f"x{n}") for n in range(lags + 1)]


def _correlation(x: Column, y: Column) -> Column:
    """Pearson's correlation of the pairs without nulls, from centred sums that merge across tasks."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    found = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found)))


def regressor_correlations(targets: DataFrame, nearest: DataFrame, weekly_all: DataFrame, lags: int = LAGS, threshold: float | None = 0.5) -> DataFrame:
    """Per site, series at one of its ``nearest`` stations and lag: pairs of weeks and their correlation.

    ``targets`` has a Monday's ``target`` per site; at lag n it pairs with the
    value of the Sunday 7n + 1 days before.  Series null in more than
    ``threshold`` of the weeks of ``weekly_all`` are left out first.  All weeks
    of a site meet a whole series in one row, so that their pairs are summed up
    where they arise and none of them is shuffled.
    """
    weekly_all = weekly_all.where(F.col("sourceId").endswith(":0")).withColumn("value", nan_to_null(F.col("value")))
    kept = drop_sparse_series(weekly_all, threshold).select("sourceId", "elementId", "timestamp", "value")
    stations = nearest.select("localityno", "rank", "station_id", F.concat("station_id", F.lit(":0")).alias("sourceId"))
    weeks = targets.select("localityno", F.date_sub("timestamp", 1).alias("sunday"), nan_to_null(F.col("target")).alias("y"))
    by_site = (weeks.where(F.col("y").isNotNull() & (F.dayofweek("sunday") == 1))
               .groupBy("localityno").agg(F.collect_list(F.struct("sunday", "y")).alias("weeks")))
    # Sites without a usable week keep their series, with no pairs.
    pairs = (stations.join(by_site, "localityno", "left").join(whole_series(kept), "sourceId")
             .select("localityno", "station_id", "elementId", "rank", "first", "values", F.inline_outer("weeks"))
             .select("localityno", "station_id", "elementId", "rank", "y", *lagged_values(lags)))
    found = pairs.groupBy("localityno", "station_id", "elementId", "rank").agg(F.array(*(
        F.struct(F.lit(n).alias("lag"), F.count(F.when(F.col("y").isNotNull(), F.col(f"x{n}"))).alias("weeks"), _correlation(F.col(f"x{n}"), F.col("y")).alias("correlation"))
        for n in range(lags + 1))).alias("lags"))
    return (found.select("localityno", "station_id", "elementId", "rank", F.inline("lags"))
            .select("localityno", "station_id", "elementId", "lag", "rank", "weeks", "correlation"))


def regressor_correlations_job(spark: SparkSession, source_dir: str, k: int = 5, lags: int = LAGS, threshold: float | None = 0.5,
                               target: str = TARGET) -> DataFrame:
    """Per site, how closely its weekly ``target`` followed each series at its ``k`` nearest stations, at each lag."""
    return regressor_correlations(lice_targets(report_plans.all_reports(spark, source_dir), target), geo.nearest_stations_job(spark, source_dir, k),
                                  analysis_weekly_weather(spark, source_dir, drop_empty=False), lags, threshold)


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

REFERENCE_SQL_QUERIES = ("regressor_correlations",)

REGRESSOR_CORRELATIONS_SQL = f"""
WITH w AS ({sql_weekly_weather(*ALL_YEARS)}),
kept AS (SELECT sourceId, elementId FROM w WHERE sourceId LIKE '%:0' GROUP BY ALL
         HAVING avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) <= 0.5),
c AS (SELECT n.localityno, n.station_id, k.elementId, n.rank, k.sourceId, l.lag
      FROM ({geo.NEAREST_STATIONS_SQL}) n JOIN kept k ON k.sourceId = n.station_id || ':0',
           (SELECT CAST(unnest(range(0, {LAGS + 1})) AS INTEGER) AS lag) l),
p AS (SELECT c.localityno, c.station_id, c.elementId, c.lag, w.value AS x, r.{TARGET} AS y
      FROM c JOIN ({sql_site_reports()}) r ON r.localityno = c.localityno
      JOIN w ON w.sourceId = c.sourceId AND w.elementId = c.elementId AND w.timestamp = r.timestamp - 1 - 7 * c.lag
      WHERE w.value IS NOT NULL AND r.{TARGET} IS NOT NULL),
s AS (SELECT localityno, station_id, elementId, lag, count(*) AS weeks,
             CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation FROM p GROUP BY ALL)
SELECT c.localityno, c.station_id, c.elementId, c.lag, c.rank, coalesce(s.weeks, 0) AS weeks, s.correlation
FROM c LEFT JOIN s ON s.localityno = c.localityno AND s.station_id = c.station_id AND s.elementId = c.elementId AND s.lag = c.lag
"""
