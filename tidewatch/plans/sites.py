"""Site weeks: the all-site weekly summary, from landed pages to analysis tables.

Covers ingest (current version per site-week, weeks 1-52, zero-filled,
Monday-stamped), merge of newly landed pages, the site directory, weekly
disease prevalence and the all-site weekly rollup with its distributions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.calendar import iso_week_start, week_start
from tidewatch.functions.times import parse_iso_instant
from tidewatch.operators.clean import fill_zero, lowercase_columns
from tidewatch.operators.latest import latest_by_key
from tidewatch.operators.periods import filter_weeks
from tidewatch.operators.profile import kernel_density, value_counts
from tidewatch.operators.series import positions
from tidewatch.plans.common import (
    DEFAULT_YEAR,
    SQL_CURRENT_SITE_WEEKS,
    scratch_path,
    sql_kde,
    sql_site_weeks,
    sql_week_start,
    table_path,
)
from tidewatch.sources import store
from tidewatch.sources.landed import read_landed, site_week_entries

ENTRY_FIELDS = [
    "localityWeekId", "localityNo", "name", "municipality", "lat", "lon",
    "hasPd", "hasIla", "isFallow", "hasReportedLice", "avgAdultFemaleLice",
]
SITE_WEEK_COLUMNS = [
    "localityweekid", "localityno", "name", "municipality", "lat", "lon", "haspd", "hasila",
    "isfallow", "hasreportedlice", "avgadultfemalelice", "year", "week", "timestamp",
]
PROVENANCE = ["source_fetched_at", "source_response_id"]
ORDER = ["source_fetched_at", "source_response_id"]
BOOLEAN_MEASURES = ["haspd", "hasila", "isfallow", "hasreportedlice"]
ROLLUP_MEASURES = [*BOOLEAN_MEASURES, "avgadultfemalelice"]


def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "farm_week_responses")


def current_entries(pages: DataFrame) -> DataFrame:
    """Every entry, one per ``localityWeekId``: the one from the latest page (ties: larger response_id).

    Columns: entry fields, page ``year``/``week``, ``entry_year``/``entry_week``,
    ``fetched_at``, ``response_id``.  Nulls are kept.
    """
    entries = site_week_entries(pages).select(
        "fetched_at", "response_id", *ENTRY_FIELDS, "year", "week", "entry_year", "entry_week")
    return latest_by_key(entries, ["localityWeekId"], ["fetched_at", "response_id"])


def site_week_table(pages: DataFrame, from_year: int | None = None, to_year: int | None = None,
                    sites: Sequence[int] | None = None) -> DataFrame:
    """Site-week rows with provenance: current version, weeks 1-52, zero-filled, Monday ``timestamp``.

    ``from_year=None`` keeps every year, ``sites=None`` every site.  The
    year/week filter is on the page envelope, so it reaches the Parquet scan.
    """
    current = current_entries(filter_weeks(pages, from_year, to_year))
    if sites is not None:
        current = current.where(F.col("localityNo").isin(list(sites)))
    rows = lowercase_columns(current.select(
        *ENTRY_FIELDS, "year", "week",
        F.col("fetched_at").alias("source_fetched_at"), F.col("response_id").alias("source_response_id")))
    rows = fill_zero(rows, skip=PROVENANCE)
    return rows.withColumn("timestamp", week_start("year", "week")).select(*SITE_WEEK_COLUMNS, *PROVENANCE)


def public(df: DataFrame) -> DataFrame:
    """A stored site-week table without its provenance columns."""
    return df.select(*SITE_WEEK_COLUMNS)


def ingest_site_weeks_job(spark: SparkSession, source_dir: str, from_year: int = DEFAULT_YEAR,
                          to_year: int | None = DEFAULT_YEAR, path: str | None = None) -> DataFrame:
    """Lands the summary pages as the site-week table (replacing it) and returns the stored table.

    An empty result leaves the previous table in place.
    """
    path = path or table_path(spark, "site_weeks")
    return public(store.write_table(site_week_table(_pages(spark, source_dir), from_year, to_year), path, keep_if_empty=True))


def latest_site_weeks(pages: DataFrame) -> DataFrame:
    """Current version of every landed site-week entry, all weeks including 53, nulls kept.

    ``versions`` counts the pages holding the id; ``revised`` is true when its
    entries are not all identical (min and max of the entry differ, which
    needs no collection of the versions).
    """
    entries = site_week_entries(pages)
    entry = F.struct(*ENTRY_FIELDS, "entry_year", "entry_week")
    best = F.max(F.struct("fetched_at", "response_id", *ENTRY_FIELDS, "year", "week", "entry_year", "entry_week"))
    agg = entries.groupBy("localityWeekId").agg(
        best.alias("b"),
        F.count_distinct("response_id").alias("versions"),
        (F.min(entry) != F.max(entry)).alias("revised"),
    )
    return agg.select(
        F.col("localityWeekId").alias("localityweekid"),
        F.col("b.localityNo").alias("localityno"), F.col("b.name").alias("name"),
        F.col("b.lat").alias("lat"), F.col("b.lon").alias("lon"),
        F.col("b.hasPd").alias("haspd"), F.col("b.avgAdultFemaleLice").alias("avgadultfemalelice"),
        F.col("b.year").alias("year"), F.col("b.week").alias("week"),
        F.col("b.entry_year").alias("entry_year"), F.col("b.entry_week").alias("entry_week"),
        F.col("b.fetched_at").alias("fetched_at"), "versions", "revised",
    )


def latest_site_weeks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_site_weeks(_pages(spark, source_dir))


def merge_site_weeks(batch_pages: DataFrame, path: str) -> list:
    """Upserts newly landed pages into the site-week table at ``path`` (all years).

    The table is kept per page year (see :func:`tidewatch.sources.store.upsert_partitioned`),
    so only the years the batch touches are rewritten.  A key takes the
    batch's version only when its page is newer than the stored one; keys
    absent from the batch keep their row.  Replaying the same batch leaves
    the content unchanged.  Returns the years touched.
    """
    return store.upsert_partitioned(site_week_table(batch_pages), path, ["localityweekid"], ORDER, "year")


def read_merged_site_weeks(spark: SparkSession, path: str) -> DataFrame:
    """The site-week table kept by :func:`merge_site_weeks`, one row per site-week id."""
    return public(latest_by_key(store.read_partitioned(spark, path, "year"), ["localityweekid"], ORDER))


def merge_site_weeks_job(spark: SparkSession, source_dir: str, cutoff: str = "2022-01-01T00:00:00Z",
                         path: str | None = None) -> DataFrame:
    """Builds the table from pages fetched before ``cutoff`` (UTC), then merges the later pages into it."""
    path = path or scratch_path(spark, "site_weeks")
    pages = _pages(spark, source_dir)
    cut = parse_iso_instant(F.lit(cutoff))
    merge_site_weeks(pages.where(F.col("fetched_at") < cut), path)
    merge_site_weeks(pages.where(F.col("fetched_at") >= cut), path)
    return read_merged_site_weeks(spark, path)


def week_start_dates(pages: DataFrame) -> DataFrame:
    """Monday of every landed (year, week), week 53 included, with the ISO-week Monday beside it."""
    weeks = pages.select("year", "week").distinct()
    return weeks.select("year", "week", week_start("year", "week").alias("timestamp"),
                        iso_week_start("year", "week").alias("iso_timestamp"))


def week_start_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return week_start_dates(_pages(spark, source_dir))


def site_directory(pages: DataFrame, by: str = "name") -> DataFrame:
    """One row per distinct non-null ``by`` value (``name`` or ``localityNo``) of the current site weeks.

    For each of localityNo, name, lat and lon: the first non-null value in
    order of (Monday of the page week, localityWeekId).  Sites sharing a name
    become one row.  ``min_by`` over an ordering that is null for null values
    skips them, so no group is collected.
    """
    current = current_entries(pages).withColumn("_order", F.struct(week_start("year", "week"), F.col("localityWeekId")))
    key = {"name": "name", "localityno": "localityNo"}[by.lower()]

    def first(c: str):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_order"))).alias(c.lower())

    return (current.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(first("localityNo"), first("name"), first("lat"), first("lon"))
            .select("key_value", "localityno", "name", "lat", "lon"))


def site_directory_job(spark: SparkSession, source_dir: str, by: str = "name") -> DataFrame:
    return site_directory(_pages(spark, source_dir), by)


def all_site_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current site weeks of every year, weeks 1-52, zero-filled (the analysis input)."""
    return public(site_week_table(_pages(spark, source_dir)))


def pd_prevalence(site_weeks: DataFrame, flag: str = "haspd", id_col: str = "localityweekid") -> DataFrame:
    """Per Monday: sites flagged, sites reporting, their share, and the week's 0-based position."""
    weekly = site_weeks.groupBy("timestamp").agg(
        F.count_if(F.col(flag)).alias("flagged"), F.count(id_col).alias("sites"))
    weekly = weekly.withColumn("share", F.try_divide(F.col("flagged").cast("double"), F.col("sites")))
    return positions(weekly, [], "timestamp").select("timestamp", "position", "flagged", "sites", "share")


def pd_prevalence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return pd_prevalence(all_site_weeks(spark, source_dir))


def weekly_rollup(site_weeks: DataFrame, booleans: Sequence[str] = BOOLEAN_MEASURES,
                  means: Sequence[str] = ("avgadultfemalelice",)) -> DataFrame:
    """Across sites per week: booleans count their true rows, other measures are averaged."""
    aggs = [F.count_if(F.col(c)).alias(c) for c in booleans] + [F.avg(c).alias(c) for c in means]
    return site_weeks.groupBy("timestamp").agg(*aggs)


def explore_timeline(site_weeks: DataFrame) -> DataFrame:
    """The all-site weekly rollup in time order with a 0-based position."""
    return positions(weekly_rollup(site_weeks), [], "timestamp").select("timestamp", "position", *ROLLUP_MEASURES)


def explore_timeline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore_timeline(all_site_weeks(spark, source_dir))


def _rollup_long(site_weeks: DataFrame, decimals: int | None = None) -> DataFrame:
    wide = weekly_rollup(site_weeks)
    if decimals is not None:
        wide = wide.withColumn("avgadultfemalelice", F.bround("avgadultfemalelice", decimals))
    return wide.select("timestamp", *[F.col(c).cast("double").alias(c) for c in ROLLUP_MEASURES]).unpivot(
        "timestamp", ROLLUP_MEASURES, "measure", "value")


def explore_value_counts(site_weeks: DataFrame) -> DataFrame:
    """Weeks per exact value of each rollup measure (lice mean rounded to 6 decimals first)."""
    return value_counts(_rollup_long(site_weeks, 6), ["measure"])


def explore_value_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore_value_counts(all_site_weeks(spark, source_dir))


def explore_density(site_weeks: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each rollup measure at ``points`` even steps from min to max."""
    return kernel_density(_rollup_long(site_weeks), ["measure"], points=points)


def explore_density_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore_density(all_site_weeks(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

INGEST_SITE_WEEKS_SQL = sql_site_weeks("year BETWEEN 2021 AND 2021")

MERGE_SITE_WEEKS_SQL = sql_site_weeks()

LATEST_SITE_WEEKS_SQL = f"""
WITH e AS (SELECT response_id, fetched_at, year, week, unnest(localities) AS l FROM farm_week_responses),
agg AS (SELECT l.localityWeekId AS id, count(DISTINCT response_id) AS versions, count(DISTINCT l) > 1 AS revised
        FROM e GROUP BY 1),
cur AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY l.localityWeekId
        ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT l.localityWeekId AS localityweekid, l.localityNo AS localityno, l.name AS name, l.lat AS lat, l.lon AS lon,
       l.hasPd AS haspd, l.avgAdultFemaleLice AS avgadultfemalelice, year, week,
       l.year AS entry_year, l.week AS entry_week, timezone('UTC', fetched_at) AS fetched_at, versions, revised
FROM cur JOIN agg ON cur.l.localityWeekId IS NOT DISTINCT FROM agg.id
"""

WEEK_START_DATES_SQL = f"""
SELECT year, week, {sql_week_start('year', 'week')} AS timestamp,
       CASE WHEN week BETWEEN 1 AND week(make_date(year, 12, 28))
            THEN CAST(make_date(year, 1, 4) - CAST(isodow(make_date(year, 1, 4)) - 1 AS INTEGER)
                      + CAST(7 * (week - 1) AS INTEGER) AS DATE) END AS iso_timestamp
FROM (SELECT DISTINCT year, week FROM farm_week_responses)
"""


def _directory_sql(key: str) -> str:
    order = f"({sql_week_start('year', 'week')}, localityWeekId)"
    return f"""
WITH c AS ({SQL_CURRENT_SITE_WEEKS})
SELECT CAST({key} AS VARCHAR) AS key_value,
       arg_min(localityNo, {order}) FILTER (WHERE localityNo IS NOT NULL) AS localityno,
       arg_min(name, {order}) FILTER (WHERE name IS NOT NULL) AS name,
       arg_min(lat, {order}) FILTER (WHERE lat IS NOT NULL) AS lat,
       arg_min(lon, {order}) FILTER (WHERE lon IS NOT NULL) AS lon
FROM c WHERE {key} IS NOT NULL GROUP BY {key}
"""


SITE_DIRECTORY_SQL = _directory_sql("name")
SITE_DIRECTORY_BY_SITE_SQL = _directory_sql("localityNo")

PD_PREVALENCE_SQL = f"""
SELECT timestamp, CAST(row_number() OVER (ORDER BY timestamp) - 1 AS INTEGER) AS position,
       count(*) FILTER (WHERE haspd) AS flagged, count(localityweekid) AS sites,
       CAST(count(*) FILTER (WHERE haspd) AS DOUBLE) / nullif(count(localityweekid), 0) AS share
FROM ({sql_site_weeks()}) GROUP BY timestamp
"""

_ROLLUP_SQL = f"""
SELECT timestamp, count(*) FILTER (WHERE haspd) AS haspd, count(*) FILTER (WHERE hasila) AS hasila,
       count(*) FILTER (WHERE isfallow) AS isfallow, count(*) FILTER (WHERE hasreportedlice) AS hasreportedlice,
       avg(avgadultfemalelice) AS avgadultfemalelice
FROM ({sql_site_weeks()}) GROUP BY timestamp
"""

EXPLORE_TIMELINE_SQL = f"""
SELECT timestamp, CAST(row_number() OVER (ORDER BY timestamp) - 1 AS INTEGER) AS position,
       haspd, hasila, isfallow, hasreportedlice, avgadultfemalelice
FROM ({_ROLLUP_SQL})
"""

_ROLLUP_LONG_SQL = f"""
SELECT timestamp, measure, value FROM (
  SELECT timestamp, CAST(haspd AS DOUBLE) AS haspd, CAST(hasila AS DOUBLE) AS hasila,
         CAST(isfallow AS DOUBLE) AS isfallow, CAST(hasreportedlice AS DOUBLE) AS hasreportedlice,
         avgadultfemalelice FROM ({_ROLLUP_SQL}))
UNPIVOT (value FOR measure IN (haspd, hasila, isfallow, hasreportedlice, avgadultfemalelice))
"""

EXPLORE_VALUE_COUNTS_SQL = f"""
SELECT measure, CASE WHEN measure = 'avgadultfemalelice' THEN round_even(value, 6) ELSE value END + 0.0 AS value,
       count(*) AS count
FROM ({_ROLLUP_LONG_SQL}) WHERE value IS NOT NULL GROUP BY ALL
"""

EXPLORE_DENSITY_SQL = sql_kde(_ROLLUP_LONG_SQL, "measure")
