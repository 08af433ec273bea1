"""Sites and stations: nearest stations, the map point table, offered elements, the weather panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import station_of
from tidewatch.operators.clean import DENIED_ELEMENT_TOKENS, element_allowed
from tidewatch.operators.nearest import nearest_stations
from tidewatch.plans import reports as report_plans
from tidewatch.plans import sites as site_plans
from tidewatch.plans.common import (
    SQL_DENIED_ELEMENT,
    materialized,
    scratch_path,
    sql_site_reports,
    sql_site_weeks,
    sql_weekly_weather,
    table_path,
)
from tidewatch.plans.sites import SITE_DIRECTORY_BY_SITE_SQL, SITE_DIRECTORY_SQL
from tidewatch.plans.weather import (
    INGEST_STATIONS_SQL,
    WEEKLY_MEAN_WEATHER_SQL,
    analysis_weekly_weather,
    station_table,
    weekly_mean_weather,
)
from tidewatch.sources import store
from tidewatch.sources.landed import read_landed
from tidewatch.sources.schemas import ENTRY_VALUES


def located_sites(pages: DataFrame) -> DataFrame:
    """Sites from the directory keyed by site id, with coordinates."""
    return (site_plans.site_directory(pages, by="localityNo")
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("localityno", "lat", "lon"))


def nearest_stations_job(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    pages = read_landed(spark, source_dir, "farm_week_responses")
    stations = station_table(read_landed(spark, source_dir, "weather_stations"))
    return nearest_stations(located_sites(pages), stations, scratch_path(spark, "nearest"), k=k)


def station_site_map(stations: DataFrame, directory_by_name: DataFrame) -> DataFrame:
    """One point table of weather stations and fish farms."""
    st = (stations.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
          .select(F.col("station_id").alias("name"), "lon", "lat",
                  F.lit("Weather station").alias("type"), F.lit(0).cast("long").alias("locality")))
    farms = directory_by_name.select(
        F.col("key_value").alias("name"), "lon", "lat", F.lit("Fish breeding facility").alias("type"),
        F.coalesce(F.col("localityno"), F.lit(0)).cast("long").alias("locality"))
    return st.unionByName(farms)


def station_site_map_job(spark: SparkSession, source_dir: str) -> DataFrame:
    pages = read_landed(spark, source_dir, "farm_week_responses")
    stations = station_table(read_landed(spark, source_dir, "weather_stations"))
    return station_site_map(stations, site_plans.site_directory(pages, by="name"))


def site_offered_elements(nearest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per site, usable elements offered by its nearest stations, how many offer it and the best rank."""
    offers = (catalog.where(element_allowed(F.col("elementId")))
              .select(station_of("sourceId").alias("station_id"), "elementId").distinct())
    return (nearest.join(offers, "station_id")
            .groupBy("localityno", "elementId")
            .agg(F.count(F.lit(1)).alias("stations"), F.min("rank").cast("int").alias("best_rank")))


def site_offered_elements_job(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return site_offered_elements(nearest_stations_job(spark, source_dir, k),
                                 read_landed(spark, source_dir, "series_catalog"))


def site_weather_panel(reports: DataFrame, site_weeks: DataFrame, nearest: DataFrame, weekly: DataFrame) -> DataFrame:
    """Each report beside the weekly weather of the Sunday before it at each of its nearest stations.

    One row per (site, week, station rank, element) for the elements that
    have a weekly series at the station's ``:0`` sensor; the value is null
    when that Sunday has none.
    """
    # Stored tables are far smaller than their rows, so the joins with tables that
    # grow are told to merge: Spark would send whole ones through the driver.
    flags = site_weeks.groupBy("localityno", "timestamp").agg(F.bool_or("haspd").alias("haspd"))
    rows = (reports.select("localityno", "timestamp", "avgadultfemalelice")
            .join(flags.hint("merge"), ["localityno", "timestamp"], "left"))
    main = weekly.where(F.col("sourceId").endswith(":0"))
    offered = (main.groupBy("sourceId").agg(F.collect_set("elementId").alias("offered"))
               .withColumn("station_id", station_of("sourceId")))
    # One row per station and Sunday, so that the elements only multiply the rows after the last shuffle.
    measured = (main.groupBy("sourceId", F.col("timestamp").alias("sunday"))
                .agg(F.collect_list(F.struct("elementId", "value")).alias("measured")))
    per_site = nearest.select("localityno", "rank", "station_id").join(offered.hint("merge"), "station_id")
    panel = (rows.hint("merge").join(per_site, "localityno")
             .withColumn("sunday", F.date_sub("timestamp", 1))
             .join(measured.hint("merge"), ["sourceId", "sunday"], "left"))
    known = F.coalesce("measured", F.array().cast("array<struct<elementId:string,value:double>>"))
    absent = F.transform(F.array_except("offered", known["elementId"]),
                         lambda e: F.struct(e.alias("elementId"), F.lit(None).cast("double").alias("value")))
    return panel.select("localityno", "timestamp", "avgadultfemalelice", "haspd", "rank", "station_id",
                        F.inline(F.concat(known, absent)))


def site_weather_panel_job(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    # The weekly table is read twice (which series exist, and their values);
    # materializing it computes the weekly alignment once.
    return site_weather_panel(report_plans.all_reports(spark, source_dir),
                              site_plans.all_site_weeks(spark, source_dir),
                              nearest_stations_job(spark, source_dir, k),
                              materialized(analysis_weekly_weather(spark, source_dir), "weekly_weather"))


def site_weather_filled(nearest: DataFrame, weekly: DataFrame) -> DataFrame:
    """Per site, element and Sunday, the weekly mean of the nearest station that measured that week.

    ``nearest`` ranks each site's stations and ``weekly`` holds the weekly
    means, one row per series and Sunday; it is read twice, so pass a stored
    table.  The weeks run from the first to the last of ``weekly`` without
    gaps; one that no station measured has nulls.

    A series goes to its sites as one array with a place for every week, so
    that sites with many stations in common do not multiply its rows before
    the shuffle, and weeks without a value need no join.
    """
    first, last = weekly.agg(F.min("timestamp"), F.max("timestamp")).first()
    weeks = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 7 DAYS"))
    series = (weekly.groupBy("sourceId", "elementId")
              .agg(F.map_from_entries(F.collect_list(F.struct("timestamp", "value"))).alias("by_week"))
              .select("sourceId", "elementId", F.transform(weeks, lambda w: F.col("by_week")[w]).alias("means")))
    ranked = nearest.select("localityno", "rank", "station_id", F.concat("station_id", F.lit(":0")).alias("sourceId"))
    offered = ranked.join(series, "sourceId").repartition("localityno", "elementId")
    rows = offered.select("localityno", "elementId", "rank", "station_id", F.posexplode("means").alias("week", "value"))
    best = F.min(F.when(F.col("value").isNotNull(), F.struct("rank", "station_id", "value")))
    return rows.groupBy("localityno", "elementId", "week").agg(best.alias("b")).select(
        "localityno", "elementId", F.date_add(F.lit(first).cast("date"), F.col("week") * 7).alias("timestamp"), "b.value", "b.station_id", "b.rank")


def site_weather_filled_job(spark: SparkSession, source_dir: str, k: int = 5, path: str | None = None) -> DataFrame:
    """Writes the gap-filled weekly weather of every site and returns it."""
    entries = read_landed(spark, source_dir, "weather_readings", ENTRY_VALUES)
    weekly = materialized(weekly_mean_weather(entries, denied=DENIED_ELEMENT_TOKENS), "weekly_means")
    filled = site_weather_filled(nearest_stations_job(spark, source_dir, k), weekly)
    return store.write_table(filled, path or table_path(spark, "site_weather"))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

REFERENCE_SQL_QUERIES = ("nearest_stations", "station_site_map", "site_offered_elements", "site_weather_panel",
                         "site_weather_filled")

_STATIONS_SQL = "SELECT * FROM (" + INGEST_STATIONS_SQL + ") WHERE lon IS NOT NULL AND lat IS NOT NULL"


def nearest_stations_sql(k: int = 5) -> str:
    """DuckDB: brute-force k nearest stations per located site."""
    return f"""
WITH s AS (SELECT localityno, lat, lon FROM ({SITE_DIRECTORY_BY_SITE_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL),
st AS ({_STATIONS_SQL}),
d AS (SELECT s.localityno, st.station_id,
             2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(st.lat - s.lat) / 2), 2)
               + cos(radians(s.lat)) * cos(radians(st.lat)) * pow(sin(radians(st.lon - s.lon) / 2), 2))))
               AS distance_km
      FROM s, st)
SELECT localityno, CAST(rank AS INTEGER) AS rank, station_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY localityno ORDER BY distance_km, station_id) AS rank FROM d)
WHERE rank <= {k}
"""


NEAREST_STATIONS_SQL = nearest_stations_sql(5)

STATION_SITE_MAP_SQL = f"""
SELECT station_id AS name, lon, lat, 'Weather station' AS type, CAST(0 AS BIGINT) AS locality FROM ({_STATIONS_SQL})
UNION ALL
SELECT key_value AS name, lon, lat, 'Fish breeding facility' AS type, coalesce(localityno, 0) AS locality
FROM ({SITE_DIRECTORY_SQL})
"""

SITE_OFFERED_ELEMENTS_SQL = f"""
WITH n AS ({NEAREST_STATIONS_SQL}),
o AS (SELECT DISTINCT split_part(sourceId, ':', 1) AS station_id, elementId FROM series_catalog
      WHERE NOT {SQL_DENIED_ELEMENT})
SELECT n.localityno, o.elementId, count(*) AS stations, CAST(min(n.rank) AS INTEGER) AS best_rank
FROM n JOIN o ON n.station_id = o.station_id GROUP BY ALL
"""

SITE_WEATHER_PANEL_SQL = f"""
WITH r AS ({sql_site_reports()}),
wk AS (SELECT localityno, timestamp, bool_or(haspd) AS haspd FROM ({sql_site_weeks()}) GROUP BY ALL),
n AS ({NEAREST_STATIONS_SQL}),
w AS ({sql_weekly_weather(2019, 2023)}),
e AS (SELECT DISTINCT sourceId, elementId FROM w WHERE sourceId LIKE '%:0')
SELECT r.localityno, r.timestamp, r.avgadultfemalelice, wk.haspd, n.rank, n.station_id, e.elementId, w.value
FROM r LEFT JOIN wk ON r.localityno = wk.localityno AND r.timestamp = wk.timestamp
JOIN n ON n.localityno = r.localityno
JOIN e ON e.sourceId = n.station_id || ':0'
LEFT JOIN w ON w.sourceId = e.sourceId AND w.elementId = e.elementId AND w.timestamp = r.timestamp - 1
"""

SITE_WEATHER_FILLED_SQL = f"""
WITH n AS ({NEAREST_STATIONS_SQL}),
w AS (SELECT * FROM ({WEEKLY_MEAN_WEATHER_SQL}) WHERE NOT {SQL_DENIED_ELEMENT}),
g AS (SELECT DISTINCT n.localityno, w.elementId FROM n JOIN w ON w.sourceId = n.station_id || ':0'),
t AS (SELECT CAST(unnest(generate_series(CAST(min(timestamp) AS TIMESTAMP), CAST(max(timestamp) AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE)
      AS timestamp FROM w),
b AS (SELECT n.localityno, w.elementId, w.timestamp, w.value, n.station_id, n.rank
      FROM n JOIN w ON w.sourceId = n.station_id || ':0' WHERE w.value IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY n.localityno, w.elementId, w.timestamp ORDER BY n.rank) = 1)
SELECT localityno, elementId, timestamp, b.value, b.station_id, b.rank
FROM (SELECT * FROM g, t) LEFT JOIN b USING (localityno, elementId, timestamp)
"""
