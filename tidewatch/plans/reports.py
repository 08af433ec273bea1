"""Site reports: per-site weekly detail reports, from landed responses to analysis tables.

Covers ingest (current report per site and week, treatments as JSON text,
zero-filled, Monday-stamped), merge of newly landed responses, registered
coordinates, lice thresholds, per-site distributions and time lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.calendar import week_start
from tidewatch.functions.times import parse_iso_instant
from tidewatch.operators.clean import encode_nested, fill_zero, lowercase_columns, nan_to_null, narrow_numbers, replace_null_text
from tidewatch.operators.latest import latest_by_key
from tidewatch.operators.periods import filter_weeks
from tidewatch.operators.profile import breaches, kernel_density, value_counts
from tidewatch.operators.series import positions
from tidewatch.plans.common import (
    DEFAULT_YEAR,
    scratch_path,
    sql_kde,
    sql_site_reports,
    sql_week_start,
    table_path,
)
from tidewatch.plans.sites import SITE_DIRECTORY_BY_SITE_SQL, site_directory
from tidewatch.sources import store
from tidewatch.sources.landed import read_landed, report_rows

TREATMENTS = ["bathtreatments", "infeedtreatments", "cleanerfish", "mechanicalremoval"]
LICE = ["avgadultfemalelice", "avgstationarylice", "avgmobilelice"]
MEASURES = [*LICE, "seatemperature"]
REPORT_COLUMNS = [
    "localityno", "year", "week", "timestamp", *MEASURES, "hasreportedlice", "isfallow", *TREATMENTS,
]
MERGED_COLUMNS = ["localityno", "timestamp", "year", "week", *MEASURES, "hasreportedlice", "isfallow", *TREATMENTS]
PROVENANCE = ["source_fetched_at", "source_response_id"]
LICE_THRESHOLD = 3.0


def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "farm_reports")


def report_table(responses: DataFrame, from_year: int | None = None, to_year: int | None = None,
                 sites: Sequence[int] | None = None) -> DataFrame:
    """Report rows with provenance: one per (site, week) from the latest landing, weeks 1-52.

    ``from_year=None`` keeps every year; ``sites=None`` every site.
    Treatments become JSON text (a null record the text ``null``); other
    nulls become 0 or false.
    """
    rows = filter_weeks(report_rows(responses), from_year, to_year, sites)
    current = latest_by_key(rows, ["localityNo", "year", "week"], ["fetched_at", "response_id"])
    return _analysis_columns(current)


def _analysis_columns(rows: DataFrame) -> DataFrame:
    """Landed report rows with the columns and fillings of the report table."""
    table = lowercase_columns(rows.withColumnsRenamed(
        {"fetched_at": "source_fetched_at", "response_id": "source_response_id"}))
    table = fill_zero(encode_nested(table, TREATMENTS), skip=PROVENANCE)
    return table.withColumn("timestamp", week_start("year", "week")).select(*REPORT_COLUMNS, *PROVENANCE)


def public(df: DataFrame, columns: Sequence[str] = MERGED_COLUMNS) -> DataFrame:
    return df.select(*columns)


def ingest_site_reports_job(spark: SparkSession, source_dir: str, from_year: int = DEFAULT_YEAR,
                            to_year: int | None = DEFAULT_YEAR, sites: Sequence[int] | None = None,
                            path: str | None = None) -> DataFrame:
    """Lands detail reports as the report table (replacing it; kept when empty) and returns it."""
    path = path or table_path(spark, "site_reports")
    table = report_table(_responses(spark, source_dir), from_year, to_year, sites)
    return public(store.write_table(table, path, keep_if_empty=True), REPORT_COLUMNS)


def all_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current reports of every year and site, zero-filled (the analysis input)."""
    return public(report_table(_responses(spark, source_dir)))


def merge_site_reports(batch: DataFrame, path: str) -> list:
    """Upserts newly landed responses into the report table at ``path`` by (localityno, timestamp).

    The table is kept per year (the key's week fixes its year), so only the
    years the batch touches are rewritten.  Returns the years touched.
    """
    return store.upsert_partitioned(report_table(batch), path, ["localityno", "timestamp"], PROVENANCE, "year")


def read_merged_reports(spark: SparkSession, path: str) -> DataFrame:
    """The report table kept by :func:`merge_site_reports`."""
    return public(store.read_partitioned(spark, path, "year"))


def merge_site_reports_job(spark: SparkSession, source_dir: str, cutoff: str = "2022-01-01T00:00:00Z",
                           path: str | None = None) -> DataFrame:
    """Builds the table from responses fetched before ``cutoff``, then merges the later ones into it."""
    path = path or scratch_path(spark, "site_reports")
    responses = _responses(spark, source_dir)
    cut = parse_iso_instant(F.lit(cutoff))
    merge_site_reports(responses.where(F.col("fetched_at") < cut), path)
    merge_site_reports(responses.where(F.col("fetched_at") >= cut), path)
    return read_merged_reports(spark, path)


def site_report_history(responses: DataFrame) -> DataFrame:
    """Every version of each site's weekly report, with the period in which it was the current one.

    A response is current from its ``fetched_at`` until a later one of the
    same site and week; of several fetched at once the greatest response id
    counts.  Successive responses with the same content are one version.  The
    rows with ``valid_from <= T`` and ``valid_to`` null or later than ``T`` are
    the report table as it stood at time ``T``.
    """
    # Grouping first removes repeated landings before the windows see them.
    fetched = latest_by_key(filter_weeks(report_rows(responses), None, None), ["localityNo", "year", "week", "fetched_at"], ["response_id"])
    rows = _analysis_columns(fetched).withColumnRenamed("source_fetched_at", "valid_from")
    content = [c for c in MERGED_COLUMNS if c not in ("localityno", "timestamp")]
    week = Window.partitionBy("localityno", "timestamp").orderBy("valid_from", "source_response_id")
    rows = rows.withColumn("_content", F.struct(*content))
    changed = rows.withColumn("_before", F.lag("_content").over(week)).where(~F.col("_content").eqNullSafe(F.col("_before")))
    return changed.withColumn("valid_to", F.lead("valid_from").over(week)).select(
        "localityno", "timestamp", "valid_from", "valid_to", *content)


def site_report_history_job(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Writes the history of all site reports and returns it."""
    return store.write_table(site_report_history(_responses(spark, source_dir)), path or table_path(spark, "site_report_history"))


def site_register(responses: DataFrame) -> DataFrame:
    """Registered coordinates per site from its latest report week with a register.

    Latest means greatest (year, week), then fetched_at, then response_id.
    """
    order = F.struct("localityWeek.year", "localityWeek.week", "fetched_at", "response_id")
    best = F.max_by(F.col("aquaCultureRegister"), order)
    return (responses.where(F.col("aquaCultureRegister").isNotNull())
            .groupBy(F.col("localityWeek.localityNo").alias("localityno"))
            .agg(best.alias("r"))
            .select("localityno", F.col("r.lon").alias("lon"), F.col("r.lat").alias("lat")))


def site_register_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return site_register(_responses(spark, source_dir))


def attach_site(reports: DataFrame, directory: DataFrame) -> DataFrame:
    """Labels each report with its site's upper-cased name and coordinates rounded to 5 places.

    ``directory`` is the site directory keyed by site id; unknown sites get nulls.
    """
    d = directory.select("localityno", F.upper("name").alias("name_label"),
                         F.bround("lat", 5).alias("lat"), F.bround("lon", 5).alias("lon"))
    return (reports.select("localityno", "timestamp", "avgadultfemalelice")
            .join(d, "localityno", "left")
            .select("localityno", "timestamp", "avgadultfemalelice", "name_label", "lat", "lon"))


def attach_site_job(spark: SparkSession, source_dir: str) -> DataFrame:
    pages = read_landed(spark, source_dir, "farm_week_responses")
    return attach_site(all_reports(spark, source_dir), site_directory(pages, by="localityNo"))


def measures_long(reports: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """``(localityno, timestamp, measure, value)``, one row per report and measure."""
    return reports.select("localityno", "timestamp", *[F.col(m).cast("double") for m in measures]).unpivot(
        ["localityno", "timestamp"], list(measures), "measure", "value")


def lice_breaches(reports: DataFrame, threshold: float = LICE_THRESHOLD, measures: Sequence[str] = LICE) -> DataFrame:
    """Every (site, week, measure) whose value is at or above ``threshold``."""
    return breaches(measures_long(reports, measures), threshold)


def lice_breaches_job(spark: SparkSession, source_dir: str, threshold: float = LICE_THRESHOLD) -> DataFrame:
    return lice_breaches(all_reports(spark, source_dir), threshold)


def lice_alarm(reports: DataFrame, threshold: float = LICE_THRESHOLD, measures: Sequence[str] = LICE) -> DataFrame:
    """Per site: ``alarm`` when any measure is ever strictly above ``threshold``; ``breaches`` at or above.

    The two comparisons differ on purpose: exactly the threshold is a breach
    point on the chart but raises no alarm.  NaN and null never count.
    """
    v = nan_to_null(F.col("value"))
    return measures_long(reports, measures).groupBy("localityno").agg(
        F.coalesce(F.bool_or(v > F.lit(threshold)), F.lit(False)).alias("alarm"),
        F.count_if(v >= F.lit(threshold)).alias("breaches"))


def lice_alarm_job(spark: SparkSession, source_dir: str, threshold: float = LICE_THRESHOLD) -> DataFrame:
    return lice_alarm(all_reports(spark, source_dir), threshold)


def site_value_counts(reports: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per site and measure, the number of weeks holding each exact value."""
    return value_counts(measures_long(reports, measures), ["localityno", "measure"])


def site_value_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return site_value_counts(all_reports(spark, source_dir))


def site_density(reports: DataFrame, measures: Sequence[str] = MEASURES, points: int = 200) -> DataFrame:
    """Per site and measure, Gaussian kernel density at ``points`` even steps, all sites in one job."""
    return kernel_density(measures_long(reports, measures), ["localityno", "measure"], points=points)


def site_density_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return site_density(all_reports(spark, source_dir))


def site_timeline(reports: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Each site's measures in time order with the 0-based position of the week within the site."""
    ranked = positions(reports, ["localityno"], "timestamp")
    long = ranked.select("localityno", "timestamp", "position", *[F.col(m).cast("double") for m in measures]).unpivot(
        ["localityno", "timestamp", "position"], list(measures), "measure", "value")
    return long.select("localityno", "timestamp", "position", "measure", "value")


def site_timeline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return site_timeline(all_reports(spark, source_dir))


def lice_trace(reports: DataFrame, threshold: float = LICE_THRESHOLD, measures: Sequence[str] = LICE) -> DataFrame:
    """Lice points per site in time order, marked ``above`` when at or above ``threshold``."""
    t = site_timeline(reports, measures)
    above = F.coalesce(nan_to_null(F.col("value")) >= F.lit(threshold), F.lit(False))
    return t.select("localityno", "timestamp", "measure", "position", "value", above.alias("above"))


def lice_trace_job(spark: SparkSession, source_dir: str, threshold: float = LICE_THRESHOLD) -> DataFrame:
    return lice_trace(all_reports(spark, source_dir), threshold)


def any_treatment() -> Column:
    """Whether a report's treatment texts name any treatment."""
    return reduce(or_, [~F.col(c).isin("null", "0", "[]") for c in TREATMENTS])


def treatment_texts(reports: DataFrame) -> DataFrame:
    """Treatment JSON of every report with missing records shown as ``0``, and whether any is present."""
    shown = replace_null_text(reports.select("localityno", "timestamp", *TREATMENTS), TREATMENTS, "0")
    return shown.withColumn("has_treatment", any_treatment())


def treatment_texts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return treatment_texts(all_reports(spark, source_dir))


NARROW_COLUMNS = ["localityno", "timestamp", *MEASURES, "hasreportedlice", "isfallow"]


def narrow_site_reports(reports: DataFrame) -> DataFrame:
    """The report measures with 32-bit numbers: DOUBLE to FLOAT, the site id to INT (fails on overflow)."""
    return narrow_numbers(reports.select(*NARROW_COLUMNS), int_columns=["localityno"])


def narrow_site_reports_job(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Writes the narrowed report table and returns it."""
    path = path or table_path(spark, "site_reports_narrow")
    return store.write_table(narrow_site_reports(all_reports(spark, source_dir)), path)


def current_report_rows(responses: DataFrame) -> DataFrame:
    """The current landed report per (site, year, week), weeks 1-52, with nested treatments kept."""
    rows = filter_weeks(report_rows(responses))
    return latest_by_key(rows, ["localityNo", "year", "week"], ["fetched_at", "response_id"])


def site_treatment_weeks(responses: DataFrame) -> DataFrame:
    """Treatments of every current report, one row per treatment record.

    ``kind`` is bath, in-feed, cleaner fish or mechanical; ``item`` the
    substance, species or method; ``amount`` the bath hours, in-feed days or
    cleaner-fish count (null for mechanical removal).  Reports without
    treatments give no rows; repeated records stay repeated.
    """
    def records(given: Column, kind: str, item: str, amount: str | None = None) -> Column:
        return F.transform(given, lambda t: F.struct(
            F.lit(kind).alias("kind"), t[item].alias("item"),
            (t[amount] if amount else F.lit(None)).cast("double").alias("amount")))

    def one(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.array(column))

    treatments = F.array(records(F.col("bathTreatments"), "bath", "substance", "durationHours"),
                         records(F.col("inFeedTreatments"), "in-feed", "substance", "days"),
                         records(one("cleanerFish"), "cleaner fish", "species", "count"),
                         records(one("mechanicalRemoval"), "mechanical", "method"))
    return current_report_rows(responses).select(
        F.col("localityNo").alias("localityno"), week_start("year", "week").alias("timestamp"),
        F.inline(F.flatten(F.array_compact(treatments))))


def site_treatment_weeks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return site_treatment_weeks(_responses(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

REFERENCE_SQL_QUERIES = (
    "ingest_site_reports", "merge_site_reports", "site_register", "attach_site", "lice_breaches", "lice_alarm",
    "site_value_counts", "site_density", "site_timeline", "lice_trace", "treatment_texts", "narrow_site_reports",
    "site_treatment_weeks", "site_report_history",
)

INGEST_SITE_REPORTS_SQL = sql_site_reports("localityWeek.year BETWEEN 2021 AND 2021")
MERGE_SITE_REPORTS_SQL = sql_site_reports()
_ALL_REPORTS_SQL = sql_site_reports()

SITE_REPORT_HISTORY_SQL = f"""
WITH r AS (SELECT * EXCLUDE (localityno, timestamp, fetched_at), localityno, timestamp, timezone('UTC', fetched_at) AS valid_from
           FROM ({sql_site_reports(per_fetch=True)})),
c AS (SELECT *, CAST(row({', '.join(MERGED_COLUMNS[2:])}) AS VARCHAR) AS content FROM r),
v AS (SELECT * FROM c QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY localityno, timestamp ORDER BY valid_from))
SELECT * EXCLUDE (content), lead(valid_from) OVER (PARTITION BY localityno, timestamp ORDER BY valid_from) AS valid_to FROM v
"""

SITE_REGISTER_SQL = """
SELECT localityWeek.localityNo AS localityno,
       arg_max(aquaCultureRegister, (localityWeek.year, localityWeek.week, fetched_at, response_id)).lon AS lon,
       arg_max(aquaCultureRegister, (localityWeek.year, localityWeek.week, fetched_at, response_id)).lat AS lat
FROM farm_reports WHERE aquaCultureRegister IS NOT NULL GROUP BY 1
"""

ATTACH_SITE_SQL = f"""
SELECT r.localityno, r.timestamp, r.avgadultfemalelice, upper(d.name) AS name_label,
       round_even(d.lat, 5) AS lat, round_even(d.lon, 5) AS lon
FROM ({_ALL_REPORTS_SQL}) r LEFT JOIN ({SITE_DIRECTORY_BY_SITE_SQL}) d ON r.localityno = d.localityno
"""

_LONG_SQL = f"""
SELECT localityno, timestamp, measure, value FROM ({_ALL_REPORTS_SQL})
UNPIVOT (value FOR measure IN (avgadultfemalelice, avgstationarylice, avgmobilelice, seatemperature))
"""
_LICE_LONG_SQL = f"SELECT * FROM ({_LONG_SQL}) WHERE measure <> 'seatemperature'"

LICE_BREACHES_SQL = f"SELECT * FROM ({_LICE_LONG_SQL}) WHERE value >= 3.0 AND NOT isnan(value)"

LICE_ALARM_SQL = f"""
SELECT localityno, coalesce(bool_or(value > 3.0 AND NOT isnan(value)), false) AS alarm,
       count(*) FILTER (WHERE value >= 3.0 AND NOT isnan(value)) AS breaches
FROM ({_LICE_LONG_SQL}) GROUP BY localityno
"""

SITE_VALUE_COUNTS_SQL = f"""
SELECT localityno, measure, value + 0.0 AS value, count(*) AS count FROM ({_LONG_SQL})
WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY localityno, measure, value + 0.0
"""

SITE_DENSITY_SQL = sql_kde(_LONG_SQL, "localityno, measure")

SITE_TIMELINE_SQL = f"""
SELECT localityno, timestamp,
       CAST(dense_rank() OVER (PARTITION BY localityno ORDER BY timestamp) - 1 AS INTEGER) AS position,
       measure, value
FROM ({_LONG_SQL})
"""

LICE_TRACE_SQL = f"""
SELECT localityno, timestamp, measure, position, value, coalesce(value >= 3.0 AND NOT isnan(value), false) AS above
FROM ({SITE_TIMELINE_SQL}) WHERE measure <> 'seatemperature'
"""

TREATMENT_TEXTS_SQL = f"""
SELECT localityno, timestamp,
       CASE WHEN bathtreatments = 'null' THEN '0' ELSE bathtreatments END AS bathtreatments,
       CASE WHEN infeedtreatments = 'null' THEN '0' ELSE infeedtreatments END AS infeedtreatments,
       CASE WHEN cleanerfish = 'null' THEN '0' ELSE cleanerfish END AS cleanerfish,
       CASE WHEN mechanicalremoval = 'null' THEN '0' ELSE mechanicalremoval END AS mechanicalremoval,
       (bathtreatments NOT IN ('null', '[]') OR infeedtreatments NOT IN ('null', '[]')
        OR cleanerfish NOT IN ('null', '[]') OR mechanicalremoval NOT IN ('null', '[]')) AS has_treatment
FROM ({_ALL_REPORTS_SQL})
"""

NARROW_SITE_REPORTS_SQL = f"""
SELECT CAST(localityno AS INTEGER) AS localityno, timestamp,
       CAST(avgadultfemalelice AS FLOAT) AS avgadultfemalelice, CAST(avgstationarylice AS FLOAT) AS avgstationarylice,
       CAST(avgmobilelice AS FLOAT) AS avgmobilelice, CAST(seatemperature AS FLOAT) AS seatemperature,
       hasreportedlice, isfallow
FROM ({_ALL_REPORTS_SQL})
"""

SITE_TREATMENT_WEEKS_SQL = f"""
WITH c AS (
  SELECT localityWeek AS w FROM farm_reports WHERE localityWeek.week BETWEEN 1 AND 52
  QUALIFY row_number() OVER (PARTITION BY localityWeek.localityNo, localityWeek.year, localityWeek.week
                             ORDER BY fetched_at DESC, response_id DESC) = 1),
k AS (SELECT w.localityNo AS localityno, {sql_week_start('w.year', 'w.week')} AS timestamp, w FROM c)
SELECT localityno, timestamp, 'bath' AS kind, t.substance AS item, t.durationHours AS amount
FROM (SELECT localityno, timestamp, unnest(w.bathTreatments) AS t FROM k)
UNION ALL
SELECT localityno, timestamp, 'in-feed', t.substance, CAST(t.days AS DOUBLE)
FROM (SELECT localityno, timestamp, unnest(w.inFeedTreatments) AS t FROM k)
UNION ALL
SELECT localityno, timestamp, 'cleaner fish', w.cleanerFish.species, CAST(w.cleanerFish.count AS DOUBLE)
FROM k WHERE w.cleanerFish IS NOT NULL
UNION ALL
SELECT localityno, timestamp, 'mechanical', w.mechanicalRemoval.method, NULL
FROM k WHERE w.mechanicalRemoval IS NOT NULL
"""
