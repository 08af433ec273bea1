"""How far measured weather can be trusted: sensors beside their neighbours, and outlooks beside what came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.calendar import utc_day
from tidewatch.functions.text import station_of
from tidewatch.operators.align import asof_join
from tidewatch.operators.clean import nan_to_null
from tidewatch.operators.latest import latest_by_key
from tidewatch.operators.nearest import nearest_stations
from tidewatch.plans.common import materialized, scratch_path
from tidewatch.plans.weather import (
    INGEST_STATIONS_SQL,
    MEAN_DUPLICATE_READINGS_SQL,
    SERIES_KEYS,
    mean_duplicate_readings,
    station_table,
)
from tidewatch.sources.landed import read_landed
from tidewatch.sources.schemas import ENTRY_VALUES


def measured_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """(sourceId, elementId, referenceTime, value) of every series, one row per time, without nulls and NaN; stored once.

    Neighbouring rows are of one series and near in time, which makes the
    table and every later shuffle of it compress better.
    """
    readings = mean_duplicate_readings(read_landed(spark, source_dir, "weather_readings", ENTRY_VALUES))
    values = readings.where(nan_to_null(F.col("value")).isNotNull()).select(*SERIES_KEYS, "referenceTime", "value")
    return materialized(values.sortWithinPartitions(*SERIES_KEYS, "referenceTime"), "measured")


def neighbouring_series(series: DataFrame, stations: DataFrame, work: str) -> DataFrame:
    """(station_id, elementId, neighbour, distance_km): the nearest series of the same element at another station.

    Of series equally near the smallest source id counts.  Stations without
    coordinates have no neighbour and are nobody's.
    """
    # A station's series of one element are equally near, so its smallest source id stands for them.
    placed = (series.groupBy("elementId", station_of("sourceId").alias("own")).agg(F.min("sourceId").alias("sourceId"))
              .join(stations.select(F.col("station_id").alias("own"), "lat", "lon"), "own"))
    # Two are enough: at most one of them is the station itself.
    found = nearest_stations(placed.drop("sourceId"), placed.select("elementId", F.col("sourceId").alias("station_id"), "lat", "lon"),
                             work, k=2, site_key="own", match=["elementId"])
    best = F.min_by(F.struct("station_id", "distance_km"), "rank")
    return (found.where(station_of("station_id") != F.col("own")).groupBy("own", "elementId").agg(best.alias("best"))
            .select(F.col("own").alias("station_id"), "elementId", F.col("best.station_id").alias("neighbour"), "best.distance_km"))


def sensor_check(values: DataFrame, stations: DataFrame, work: str, max_age: str = "3 hours") -> DataFrame:
    """Every series beside its neighbouring series: how many readings could be compared, and how they differ.

    A reading is compared with the neighbour's latest one at or before its
    time, unless that is older than ``max_age``.  ``bias`` is the mean
    difference and ``mean_difference`` the mean of its absolute value; a large
    bias points to a faulty or badly placed sensor.  ``values`` is read
    several times, so pass a stored table.
    """
    # Stored, as the search for neighbours reads the few series again and again.
    series = materialized(values.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("readings")).withColumn("station_id", station_of("sourceId")), "series")
    neighbours = materialized(series.join(neighbouring_series(series, stations, work), ["station_id", "elementId"], "left"), "neighbours")
    own = values.join(neighbours.where("neighbour IS NOT NULL").select(*SERIES_KEYS, "neighbour"), SERIES_KEYS)
    other = values.select(F.col("sourceId").alias("neighbour"), "elementId", F.col("referenceTime").alias("other_time"), F.col("value").alias("other_value"))
    difference = F.col("value") - F.col("other_value")
    compared = asof_join(own, other, ["neighbour", "elementId"], "referenceTime", "other_time", tolerance=max_age).groupBy(*SERIES_KEYS).agg(
        F.count("other_value").alias("compared"), F.avg(difference).alias("bias"), F.avg(F.abs(difference)).alias("mean_difference"))
    return neighbours.join(compared, SERIES_KEYS, "left").select(
        *SERIES_KEYS, "neighbour", "distance_km", "readings", F.coalesce("compared", F.lit(0)).alias("compared"), "bias", "mean_difference")


def sensor_check_job(spark: SparkSession, source_dir: str, max_age: str = "3 hours") -> DataFrame:
    stations = station_table(read_landed(spark, source_dir, "weather_stations"))
    return sensor_check(measured_values(spark, source_dir), stations, scratch_path(spark, "neighbours"), max_age)


def outlook_accuracy(outlooks: DataFrame, values: DataFrame) -> DataFrame:
    """How far the outlooks of each series missed the mean of the day they were for, by weeks ahead.

    ``mae_last`` is the error of simply keeping the last value measured before
    the outlook was issued; an outlook worth using has a smaller ``mae``.  All
    three are taken over the ``compared`` entries, which have an expected, a
    measured and a last value.  Of several fetches of one outlook the latest
    counts.  ``values`` is read twice, so pass a stored table.
    """
    current = latest_by_key(outlooks, ["sourceId", "issuedAt"], ["fetched_at", "response_id"])
    ahead = F.datediff("sunday", utc_day("issuedAt"))
    entries = (current.select("sourceId", "issuedAt", F.inline("weeks")).where(F.col("elementId").isNotNull() & (ahead >= 0))
               .select(*SERIES_KEYS, "issuedAt", "sunday", nan_to_null(F.col("value")).alias("expected"),
                       (F.floor(ahead / 7) + 1).cast("int").alias("weeks_ahead")))
    daily = values.groupBy(*SERIES_KEYS, utc_day("referenceTime").alias("sunday")).agg(F.avg("value").alias("actual"))
    known = values.select(*SERIES_KEYS, F.col("referenceTime").alias("last_time"), F.col("value").alias("last"))
    rows = asof_join(entries, known, SERIES_KEYS, "issuedAt", "last_time").join(daily, [*SERIES_KEYS, "sunday"], "left")
    whole = F.col("expected").isNotNull() & F.col("actual").isNotNull() & F.col("last").isNotNull()
    missed = F.when(whole, F.col("expected") - F.col("actual"))
    return rows.groupBy(*SERIES_KEYS, "weeks_ahead").agg(
        F.count(missed).alias("compared"), F.avg(F.abs(missed)).alias("mae"), F.avg(missed).alias("bias"),
        F.avg(F.when(whole, F.abs(F.col("last") - F.col("actual")))).alias("mae_last"))


def outlook_accuracy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return outlook_accuracy(read_landed(spark, source_dir, "weather_outlooks"), measured_values(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

REFERENCE_SQL_QUERIES = ("sensor_check", "outlook_accuracy")

_MEASURED_SQL = f"SELECT * FROM ({MEAN_DUPLICATE_READINGS_SQL}) WHERE value IS NOT NULL AND NOT isnan(value)"

SENSOR_CHECK_SQL = f"""
WITH v AS MATERIALIZED ({_MEASURED_SQL}),
s AS (SELECT sourceId, elementId, split_part(sourceId, ':', 1) AS station_id, count(*) AS readings FROM v GROUP BY ALL),
p AS (SELECT s.*, lat, lon FROM s LEFT JOIN ({INGEST_STATIONS_SQL}) USING (station_id)),
n AS (SELECT a.sourceId, a.elementId, b.sourceId AS neighbour,
             2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
      FROM p a JOIN p b ON a.elementId = b.elementId AND a.station_id <> b.station_id
      WHERE a.lat + a.lon + b.lat + b.lon IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY a.sourceId, a.elementId ORDER BY distance_km, b.sourceId) = 1),
o AS (SELECT v.*, n.neighbour FROM v JOIN n USING (sourceId, elementId)),
c AS (SELECT o.sourceId, o.elementId, o.value - v.value AS d
      FROM o ASOF JOIN v ON o.neighbour = v.sourceId AND o.elementId = v.elementId AND o.referenceTime >= v.referenceTime
      WHERE o.referenceTime - v.referenceTime <= INTERVAL 3 HOURS)
SELECT s.sourceId, s.elementId, any_value(n.neighbour) AS neighbour, any_value(n.distance_km) AS distance_km,
       any_value(s.readings) AS readings, count(c.d) AS compared, avg(c.d) AS bias, avg(abs(c.d)) AS mean_difference
FROM s LEFT JOIN n USING (sourceId, elementId) LEFT JOIN c USING (sourceId, elementId)
GROUP BY s.sourceId, s.elementId
"""

OUTLOOK_ACCURACY_SQL = f"""
WITH v AS MATERIALIZED ({_MEASURED_SQL}),
o AS (SELECT sourceId, timezone('UTC', issuedAt) AS issued, unnest(weeks) AS w FROM (
        SELECT * FROM weather_outlooks
        QUALIFY row_number() OVER (PARTITION BY sourceId, issuedAt ORDER BY fetched_at DESC, response_id DESC) = 1)),
e AS (SELECT sourceId, w.elementId AS elementId, issued, w.sunday AS sunday,
             CASE WHEN NOT isnan(w.value) THEN w.value END AS expected,
             CAST((w.sunday - CAST(issued AS DATE)) // 7 + 1 AS INTEGER) AS weeks_ahead
      FROM o WHERE w.elementId IS NOT NULL AND w.sunday >= CAST(issued AS DATE)),
d AS (SELECT sourceId, elementId, CAST(referenceTime AS DATE) AS sunday, avg(value) AS actual FROM v GROUP BY ALL),
l AS (SELECT e.*, v.value AS last
      FROM e ASOF LEFT JOIN v ON e.sourceId = v.sourceId AND e.elementId = v.elementId AND e.issued >= v.referenceTime),
r AS (SELECT l.*, d.actual, expected + actual + last IS NOT NULL AS whole FROM l LEFT JOIN d USING (sourceId, elementId, sunday))
SELECT sourceId, elementId, weeks_ahead, count(*) FILTER (WHERE whole) AS compared,
       avg(abs(expected - actual)) FILTER (WHERE whole) AS mae, avg(expected - actual) FILTER (WHERE whole) AS bias,
       avg(abs(last - actual)) FILTER (WHERE whole) AS mae_last
FROM r GROUP BY ALL
"""
