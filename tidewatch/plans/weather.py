"""Weather: stations, the series catalogue, readings, and their weekly alignment.

Landed observation entries are flattened into long readings (one row per
source, element and time), duplicate landings are averaged, and each series
is point-sampled on a Sunday grid.  Weather stays long; a wide table is
built only for a named set of series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.calendar import sundays_between, utc_day
from tidewatch.functions.text import measure_label, sensor_of, series_name, station_of
from tidewatch.functions.times import parse_iso_instant
from tidewatch.operators.clean import DENIED_ELEMENT_TOKENS, element_allowed
from tidewatch.operators.periods import filter_period, year_range
from tidewatch.operators.profile import kernel_density, null_profile, value_counts
from tidewatch.operators.series import positions
from tidewatch.operators.weekly import (
    mean_duplicates,
    sample_buckets,
    sunday_grid,
    week_buckets_from_readings,
    week_ending,
    weekly_mean,
)
from tidewatch.plans.common import (
    ALL_YEARS,
    DEFAULT_YEAR,
    SQL_DENIED_ELEMENT,
    materialized,
    sql_kde,
    sql_measure_label,
    sql_parse_time,
    sql_readings,
    sql_series_name,
    sql_weekly_weather,
    table_path,
)
from tidewatch.sources import store
from tidewatch.sources.landed import read_landed
from tidewatch.sources.schemas import ENTRY_VALUES

SERIES_KEYS = ["sourceId", "elementId"]
READING_COLUMNS = ["sourceId", "elementId", "referenceTime", "value"]
WEEKLY_COLUMNS = ["series", "sourceId", "elementId", "timestamp", "value"]


# ---------------------------------------------------------------- stations and catalogue

def station_table(stations: DataFrame) -> DataFrame:
    """Station id, name, and lon/lat split out of ``geometry.coordinates`` (null when absent or short)."""
    coords = F.col("geometry.coordinates")
    return stations.select(
        F.col("id").alias("station_id"), "name",
        F.get(coords, 0).alias("lon"), F.get(coords, 1).alias("lat"))


def ingest_stations_job(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Lands the station catalogue as the station table (replacing it) and returns the stored table."""
    path = path or table_path(spark, "stations")
    return store.write_table(station_table(read_landed(spark, source_dir, "weather_stations")), path)


def _catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "series_catalog")


def offered_elements(catalog: DataFrame, stations: Sequence[str] | None = None,
                     denied: Sequence[str] = DENIED_ELEMENT_TOKENS, prefer_level: bool = False) -> DataFrame:
    """Distinct usable element ids offered by the chosen stations (all when ``stations`` is None).

    With ``prefer_level`` a series' level type (when it has one) is listed
    instead of its element id, as some catalogue consumers expect.
    """
    rows = catalog
    if stations is not None:
        rows = rows.where(station_of("sourceId").isin(list(stations)))
    rows = rows.where(element_allowed(F.col("elementId"), denied))
    element = F.coalesce(F.col("level.levelType"), F.col("elementId")) if prefer_level else F.col("elementId")
    return rows.select(element.alias("elementId")).distinct()


def offered_elements_job(spark: SparkSession, source_dir: str, stations: Sequence[str] | None = None) -> DataFrame:
    return offered_elements(_catalog(spark, source_dir), stations)


def station_series(catalog: DataFrame, prefer_level: bool = False) -> DataFrame:
    """The series each station offers: one row per (station, sensor, element) with its resolutions.

    ``element`` is the element id, or the level type when ``prefer_level``
    and the series has one.  ``resolutions`` holds the distinct time
    resolutions, ascending (a handful of ISO durations per series).
    """
    element = F.coalesce(F.col("level.levelType"), F.col("elementId")) if prefer_level else F.col("elementId")
    return (catalog.select(station_of("sourceId").alias("station_id"), sensor_of("sourceId").alias("sensor"),
                           element.alias("element"), "timeResolution")
            .groupBy("station_id", "sensor", "element")
            .agg(F.array_sort(F.collect_set("timeResolution")).alias("resolutions")))


def station_series_job(spark: SparkSession, source_dir: str, prefer_level: bool = False) -> DataFrame:
    return station_series(_catalog(spark, source_dir), prefer_level)


def series_names(catalog: DataFrame) -> DataFrame:
    """Column name of every catalogued series; ``collides`` flags names shared by another series."""
    pairs = catalog.select(*SERIES_KEYS).distinct().withColumn("series", series_name("elementId", "sourceId"))
    clash = F.count(F.lit(1)).over(Window.partitionBy("series")) > 1
    return pairs.withColumn("collides", clash)


def series_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_names(_catalog(spark, source_dir))


def measure_labels(catalog: DataFrame) -> DataFrame:
    """Readable chart label of every distinct catalogued series name."""
    return series_names(catalog).select("series").distinct().withColumn("label", measure_label("series"))


def measure_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return measure_labels(_catalog(spark, source_dir))


def series_sunday_grid(catalog: DataFrame, start: str = "2021-01-01", end: str = "2021-12-31") -> DataFrame:
    """Every Sunday of ``[start, end]`` for every distinct catalogued series."""
    return sunday_grid(catalog, SERIES_KEYS, start, end)


def series_sunday_grid_job(spark: SparkSession, source_dir: str, start: str = "2021-01-01",
                           end: str = "2021-12-31") -> DataFrame:
    return series_sunday_grid(_catalog(spark, source_dir), start, end)


# ---------------------------------------------------------------- entries and readings

def _entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "weather_readings", ENTRY_VALUES)


def parse_reference_times(entries: DataFrame) -> DataFrame:
    """Every landed entry with its time parsed to a UTC instant and UTC day (null when unparsable)."""
    time = parse_iso_instant("referenceTime")
    return entries.select("response_id", "sourceId", "referenceTime", time.alias("time")) \
        .withColumn("day", utc_day("time"))


def parse_reference_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_reference_times(_entries(spark, source_dir))


def quarantine_reasons(entries: DataFrame, stations: DataFrame) -> DataFrame:
    """Every entry with the first failing check, or a null reason when it is usable.

    Checks, in order: no observations, a time that does not parse, a station
    missing from the catalogue.  The station lookup is an ordinary left join;
    adaptive execution broadcasts the station ids when they are small.
    """
    ids = station_table(stations).select(F.col("station_id").alias("_known")).distinct()
    checked = entries.withColumn("_station", station_of("sourceId")).join(
        ids, F.col("_station") == F.col("_known"), "left")
    reason = (F.when(F.coalesce(F.size("observations"), F.lit(0)) <= 0, "no observations")
              .when(parse_iso_instant("referenceTime").isNull(), "bad time")
              .when(F.col("_known").isNull(), "unknown station"))
    return checked.withColumn("reason", reason).drop("_station", "_known")


def readings_quarantine(entries: DataFrame, stations: DataFrame) -> DataFrame:
    """Entries the weekly analysis cannot use, with the reason."""
    return (quarantine_reasons(entries, stations).where(F.col("reason").isNotNull())
            .select("response_id", "sourceId", "referenceTime", "reason"))


def readings_quarantine_job(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Writes the quarantined entries to their own folder and returns them."""
    path = path or table_path(spark, "readings_quarantine")
    quarantined = readings_quarantine(_entries(spark, source_dir), read_landed(spark, source_dir, "weather_stations"))
    return store.write_table(quarantined, path)


def timed_entries(entries: DataFrame, from_year: int | None, to_year: int | None) -> DataFrame:
    """Entries ``(sourceId, referenceTime, observations)`` of the years, with their time parsed to a UTC instant."""
    lo, hi = year_range(from_year, to_year)
    # Coarse, pushable bound on the text (offsets move an instant at most a day);
    # the exact bound is applied to the parsed instant, parsed once per entry.
    text_lo, text_hi = dt.date(lo - 1, 12, 31).isoformat(), dt.date(hi + 1, 1, 2).isoformat()
    return filter_period(
        entries.where((F.col("referenceTime") >= text_lo) & (F.col("referenceTime") < text_hi))
        .select("sourceId", parse_iso_instant("referenceTime").alias("referenceTime"), "observations"),
        "referenceTime", lo, hi)


def readings(entries: DataFrame, stations: Sequence[str] | None = None,
             elements: Sequence[str] | None = None, from_year: int | None = DEFAULT_YEAR,
             to_year: int | None = DEFAULT_YEAR, denied: Sequence[str] = DENIED_ELEMENT_TOKENS) -> DataFrame:
    """Long readings ``(sourceId, elementId, referenceTime, value)`` for the chosen stations, elements, years.

    ``elements=None`` keeps every element not denied (pass ``denied=()`` to
    keep all).  Times are parsed to UTC instants; the period runs from
    1 January of ``from_year`` 00:00 to the end of 31 December of ``to_year``.
    Repeated rows are kept (a multiset); null values stay null.
    """
    timed = timed_entries(entries, from_year, to_year)
    rows = timed.select("sourceId", "referenceTime", F.inline("observations")).select(*READING_COLUMNS)
    if stations is not None:
        rows = rows.where(station_of("sourceId").isin(list(stations)))
    if elements is not None:
        rows = rows.where(F.col("elementId").isin(list(elements)))
    else:
        rows = rows.where(element_allowed(F.col("elementId"), denied))
    return rows


def ingest_readings_job(spark: SparkSession, source_dir: str, stations: Sequence[str] | None = None,
                        elements: Sequence[str] | None = None, from_year: int = DEFAULT_YEAR,
                        to_year: int | None = DEFAULT_YEAR, path: str | None = None) -> DataFrame:
    """Writes the long readings table (kept when nothing was ingested) and returns it."""
    path = path or table_path(spark, "readings")
    rows = readings(_entries(spark, source_dir), stations, elements, from_year, to_year)
    return store.write_table(rows, path, keep_if_empty=True)


def _means_with_week(entries: DataFrame, from_year: int, to_year: int, denied: Sequence[str] = ()) -> DataFrame:
    """:func:`mean_duplicate_readings` with the Sunday that ends each reading's week as ``week``.

    Whole entries are shuffled, by source and week, and flattened afterwards:
    the readings of an entry share its source and time, and neither the means
    nor weekly aggregates of them need another shuffle.
    """
    timed = timed_entries(entries, from_year, to_year).withColumn("week", week_ending("referenceTime"))
    if denied:
        timed = timed.withColumn("observations", F.filter("observations", lambda o: element_allowed(o["elementId"], denied)))
    rows = timed.repartition("sourceId", "week").select("sourceId", "week", "referenceTime", F.inline("observations"))
    return mean_duplicates(rows, [*SERIES_KEYS, "week"])


def mean_duplicate_readings(entries: DataFrame, from_year: int = ALL_YEARS[0], to_year: int = ALL_YEARS[1]) -> DataFrame:
    """One reading per series and instant over all stations and elements: mean value and row count."""
    return _means_with_week(entries, from_year, to_year).drop("week")


def mean_duplicate_readings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return mean_duplicate_readings(_entries(spark, source_dir))


def weekly_mean_weather(entries: DataFrame, from_year: int = ALL_YEARS[0], to_year: int = ALL_YEARS[1],
                        denied: Sequence[str] = ()) -> DataFrame:
    """True Monday-to-Sunday mean of every series not ``denied``, labelled by the Sunday (not a point sample)."""
    return weekly_mean(_means_with_week(entries, from_year, to_year, denied), SERIES_KEYS, week="week")


def weekly_mean_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_mean_weather(_entries(spark, source_dir))


# ---------------------------------------------------------------- weekly alignment

def weekly_weather(entries: DataFrame, stations: Sequence[str] | None = None,
                   elements: Sequence[str] | None = None, from_year: int = DEFAULT_YEAR,
                   to_year: int | None = DEFAULT_YEAR, drop_empty: bool = True) -> DataFrame:
    """Each series point-sampled on every Sunday of the period, long, with its column name.

    Duplicate times are averaged, a null takes the next later non-null
    value, and each Sunday takes the latest such reading at or before it.
    Series null in every week are dropped (unless ``drop_empty=False``).
    Only the readings at each week's last and first non-null time leave
    their map tasks (see :func:`week_buckets_from_readings`).
    """
    lo, hi = year_range(from_year, to_year)
    buckets = week_buckets_from_readings(readings(entries, stations, elements, lo, hi), SERIES_KEYS)
    weekly = sample_buckets(buckets, SERIES_KEYS, dt.date(lo, 1, 1).isoformat(), dt.date(hi, 12, 31).isoformat(),
                            drop_empty=drop_empty)
    return weekly.withColumn("series", series_name("elementId", "sourceId")).select(*WEEKLY_COLUMNS)


def weekly_weather_job(spark: SparkSession, source_dir: str, from_year: int = DEFAULT_YEAR,
                       to_year: int | None = DEFAULT_YEAR, path: str | None = None) -> DataFrame:
    """Writes the weekly weather table and returns it."""
    path = path or table_path(spark, "weekly_weather")
    weekly = weekly_weather(_entries(spark, source_dir), from_year=from_year, to_year=to_year)
    return store.write_table(weekly, path)


def analysis_weekly_weather(spark: SparkSession, source_dir: str, drop_empty: bool = True) -> DataFrame:
    """Weekly weather of the whole analysis period (2019-2023), default elements, all stations."""
    return weekly_weather(_entries(spark, source_dir), from_year=ALL_YEARS[0], to_year=ALL_YEARS[1],
                          drop_empty=drop_empty)


def weekly_series_null_profile(weekly_all: DataFrame, threshold: float | None = 0.5) -> DataFrame:
    """Null share and distinct count per weekly series, and whether a sparse-series threshold keeps it.

    ``weekly_all`` must still hold the series that are null in every week.
    A threshold of 0 or None keeps every series.
    """
    prof = null_profile(weekly_all, SERIES_KEYS)
    kept = F.lit(True) if not threshold else (F.col("null_share") <= F.lit(float(threshold)))
    return prof.withColumn("kept", kept)


def weekly_series_null_profile_job(spark: SparkSession, source_dir: str, threshold: float | None = 0.5) -> DataFrame:
    return weekly_series_null_profile(analysis_weekly_weather(spark, source_dir, drop_empty=False), threshold)


def drop_sparse_series(weekly_all: DataFrame, threshold: float | None) -> DataFrame:
    """Keeps the weekly series whose null share is at most ``threshold`` (0 or None keeps all)."""
    if not threshold:
        return weekly_all
    share = F.avg(F.col("value").isNull().cast("double")).over(Window.partitionBy(*SERIES_KEYS))
    return weekly_all.withColumn("_share", share).where(F.col("_share") <= F.lit(float(threshold))).drop("_share")


def weather_timeline(weekly: DataFrame) -> DataFrame:
    """Each weekly series in time order with its position and readable label."""
    return (positions(weekly, SERIES_KEYS, "timestamp").withColumn("label", measure_label("series"))
            .select("sourceId", "elementId", "series", "label", "timestamp", "position", "value"))


def weather_timeline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_timeline(analysis_weekly_weather(spark, source_dir))


def weather_value_counts(weekly: DataFrame, decimals: int = 6) -> DataFrame:
    """Sundays per exact weekly value (rounded half-even to ``decimals``) of each series."""
    return value_counts(weekly.withColumn("value", F.bround("value", decimals)), ["series"])


def weather_value_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_value_counts(analysis_weekly_weather(spark, source_dir))


def weather_density(weekly: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each weekly series at ``points`` even steps."""
    return kernel_density(weekly, ["series"], points=points)


def weather_density_job(spark: SparkSession, source_dir: str) -> DataFrame:
    # The density reads the weekly table twice (bandwidths and value counts);
    # materializing it computes the weekly alignment once.
    return weather_density(materialized(analysis_weekly_weather(spark, source_dir), "weekly_weather"))


def station_completeness(weekly_all: DataFrame) -> DataFrame:
    """Per series and year: Sundays on the grid, Sundays with a value, their share, and the longest
    run of consecutive Sundays without a value (0 when none), to judge a series before using it.

    ``weekly_all`` must still hold series that are null in every week.  Runs
    are found with the row-number difference of all Sundays and of the null
    ones, over windows of one series and year (at most 53 rows each).
    """
    year = F.year("timestamp").cast("int")
    rows = weekly_all.withColumns({"year": year, "_null": F.col("value").isNull()})
    per_year = Window.partitionBy(*SERIES_KEYS, "year").orderBy("timestamp")
    per_kind = Window.partitionBy(*SERIES_KEYS, "year", "_null").orderBy("timestamp")
    rows = rows.withColumn("_run", F.row_number().over(per_year) - F.row_number().over(per_kind))
    runs = rows.where("_null").groupBy(*SERIES_KEYS, "year", "_run").agg(F.count(F.lit(1)).alias("_len"))
    gaps = runs.groupBy(*SERIES_KEYS, "year").agg(F.max("_len").alias("longest_gap"))
    counts = rows.groupBy(*SERIES_KEYS, "year").agg(
        F.count(F.lit(1)).alias("sundays"), F.count("value").alias("valued"))
    return (counts.join(gaps, [*SERIES_KEYS, "year"], "left")
            .select(*SERIES_KEYS, "year", "sundays", "valued",
                    (F.col("valued") / F.col("sundays")).alias("share"),
                    F.coalesce("longest_gap", F.lit(0)).cast("long").alias("longest_gap")))


def station_completeness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return station_completeness(materialized(analysis_weekly_weather(spark, source_dir, drop_empty=False),
                                             "weekly_weather_all"))


SELECTED_SERIES = ("air_temperature_sn7000007", "wind_speed_sn7000007", "relative_humidity_sn7000007")


def widen_series(weekly: DataFrame, series: Sequence[str], start: str, end: str) -> DataFrame:
    """One row per Sunday of ``[start, end]`` with one column per named series.

    The pivot values are given, so no action is needed to learn the columns,
    and a series with no values (or dropped as wholly null) is still a column.
    """
    if len(set(series)) != len(series):
        raise ValueError("series names must be distinct")
    spark = weekly.sparkSession
    grid = spark.range(1).select(
        F.explode(sundays_between(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("timestamp"))
    wide = (weekly.where(F.col("series").isin(list(series)))
            .groupBy("timestamp").pivot("series", list(series)).agg(F.max("value")))
    return grid.join(wide, "timestamp", "left").select("timestamp", *[F.col(f"`{s}`").cast("double").alias(s) for s in series])


def weekly_weather_selected_job(spark: SparkSession, source_dir: str,
                                series: Sequence[str] = SELECTED_SERIES) -> DataFrame:
    """Wide weekly weather of 2019-2023 for named series: one row per Sunday, one column per series."""
    return widen_series(analysis_weekly_weather(spark, source_dir), list(series), "2019-01-01", "2023-12-31")


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

REFERENCE_SQL_QUERIES = (
    "ingest_stations", "offered_elements", "station_series", "series_names", "measure_labels",
    "series_sunday_grid", "parse_reference_times", "readings_quarantine", "ingest_readings",
    "mean_duplicate_readings", "weekly_mean_weather", "weekly_weather", "weekly_series_null_profile",
    "weather_timeline", "weather_value_counts", "weather_density", "weekly_weather_selected",
    "station_completeness",
)

INGEST_STATIONS_SQL = """
SELECT id AS station_id, name, geometry.coordinates[1] AS lon, geometry.coordinates[2] AS lat
FROM weather_stations
"""

OFFERED_ELEMENTS_SQL = f"SELECT DISTINCT elementId FROM series_catalog WHERE NOT {SQL_DENIED_ELEMENT}"

STATION_SERIES_SQL = """
SELECT split_part(sourceId, ':', 1) AS station_id, TRY_CAST(split_part(sourceId, ':', 2) AS INTEGER) AS sensor,
       elementId AS element, list_sort(list_distinct(list(timeResolution))) AS resolutions
FROM series_catalog GROUP BY ALL
"""

SERIES_NAMES_SQL = f"""
SELECT sourceId, elementId, series, count(*) OVER (PARTITION BY series) > 1 AS collides
FROM (SELECT DISTINCT sourceId, elementId, {sql_series_name('elementId', 'sourceId')} AS series FROM series_catalog)
"""

MEASURE_LABELS_SQL = f"""
SELECT series, {sql_measure_label('series')} AS label
FROM (SELECT DISTINCT {sql_series_name('elementId', 'sourceId')} AS series FROM series_catalog)
"""

SERIES_SUNDAY_GRID_SQL = """
SELECT s.sourceId, s.elementId, CAST(d.day AS DATE) AS timestamp
FROM (SELECT DISTINCT sourceId, elementId FROM series_catalog) s,
     (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2021-12-31', INTERVAL 1 DAY)) AS day) d
WHERE dayofweek(d.day) = 0
"""

PARSE_REFERENCE_TIMES_SQL = f"""
SELECT response_id, sourceId, referenceTime, {sql_parse_time('referenceTime')} AS time,
       CAST({sql_parse_time('referenceTime')} AS DATE) AS day
FROM weather_readings
"""

READINGS_QUARANTINE_SQL = f"""
SELECT response_id, sourceId, referenceTime,
       CASE WHEN coalesce(len(observations), 0) = 0 THEN 'no observations'
            WHEN {sql_parse_time('referenceTime')} IS NULL THEN 'bad time'
            WHEN split_part(sourceId, ':', 1) NOT IN (SELECT id FROM weather_stations WHERE id IS NOT NULL)
              THEN 'unknown station' END AS reason
FROM weather_readings
WHERE coalesce(len(observations), 0) = 0 OR {sql_parse_time('referenceTime')} IS NULL
   OR split_part(sourceId, ':', 1) NOT IN (SELECT id FROM weather_stations WHERE id IS NOT NULL)
"""

INGEST_READINGS_SQL = sql_readings(2021, 2021)

MEAN_DUPLICATE_READINGS_SQL = f"""
SELECT sourceId, elementId, referenceTime, avg(value) AS value, count(*) AS readings
FROM ({sql_readings(2019, 2023, deny=False)}) GROUP BY ALL
"""

WEEKLY_MEAN_WEATHER_SQL = f"""
SELECT sourceId, elementId,
       CAST(CAST(referenceTime AS DATE) + CAST((7 - dayofweek(CAST(referenceTime AS DATE))) % 7 AS INTEGER) AS DATE)
         AS timestamp,
       avg(value) AS value, count(*) AS readings
FROM ({MEAN_DUPLICATE_READINGS_SQL}) GROUP BY ALL
"""

WEEKLY_WEATHER_SQL = sql_weekly_weather(2021, 2021)
_ANALYSIS_WEEKLY_SQL = sql_weekly_weather(2019, 2023)

WEEKLY_SERIES_NULL_PROFILE_SQL = f"""
WITH w AS ({sql_weekly_weather(2019, 2023).replace('QUALIFY count(value) OVER (PARTITION BY sourceId, elementId) > 0', '')})
SELECT sourceId, elementId, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS null_share,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct,
       avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) <= 0.5 AS kept
FROM w GROUP BY ALL
"""

WEATHER_TIMELINE_SQL = f"""
SELECT sourceId, elementId, series, {sql_measure_label('series')} AS label, timestamp,
       CAST(row_number() OVER (PARTITION BY sourceId, elementId ORDER BY timestamp) - 1 AS INTEGER) AS position, value
FROM ({_ANALYSIS_WEEKLY_SQL})
"""

WEATHER_VALUE_COUNTS_SQL = f"""
SELECT series, round_even(value, 6) + 0.0 AS value, count(*) AS count
FROM ({_ANALYSIS_WEEKLY_SQL}) WHERE value IS NOT NULL GROUP BY ALL
"""

WEATHER_DENSITY_SQL = sql_kde(_ANALYSIS_WEEKLY_SQL, "series")

WEEKLY_WEATHER_SELECTED_SQL = f"""
WITH w AS ({_ANALYSIS_WEEKLY_SQL}),
g AS (SELECT CAST(day AS DATE) AS timestamp
      FROM (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS day)
      WHERE dayofweek(day) = 0)
SELECT g.timestamp,
       max(value) FILTER (WHERE series = 'air_temperature_sn7000007') AS air_temperature_sn7000007,
       max(value) FILTER (WHERE series = 'wind_speed_sn7000007') AS wind_speed_sn7000007,
       max(value) FILTER (WHERE series = 'relative_humidity_sn7000007') AS relative_humidity_sn7000007
FROM g LEFT JOIN w ON g.timestamp = w.timestamp GROUP BY g.timestamp
"""

STATION_COMPLETENESS_SQL = f"""
WITH w AS ({sql_weekly_weather(2019, 2023).replace('QUALIFY count(value) OVER (PARTITION BY sourceId, elementId) > 0', '')}),
r AS (SELECT sourceId, elementId, CAST(year(timestamp) AS INTEGER) AS year, timestamp, value IS NULL AS is_null,
             row_number() OVER (PARTITION BY sourceId, elementId, year(timestamp) ORDER BY timestamp)
             - row_number() OVER (PARTITION BY sourceId, elementId, year(timestamp), value IS NULL ORDER BY timestamp) AS run
      FROM w),
g AS (SELECT sourceId, elementId, year, max(len) AS longest_gap
      FROM (SELECT sourceId, elementId, year, run, count(*) AS len FROM r WHERE is_null GROUP BY ALL) GROUP BY ALL)
SELECT c.sourceId, c.elementId, c.year, c.sundays, c.valued, c.valued / c.sundays AS share,
       coalesce(g.longest_gap, 0) AS longest_gap
FROM (SELECT sourceId, elementId, year, count(*) AS sundays, count(*) FILTER (WHERE NOT is_null) AS valued
      FROM r GROUP BY ALL) c
LEFT JOIN g ON c.sourceId = g.sourceId AND c.elementId = g.elementId AND c.year = g.year
"""
