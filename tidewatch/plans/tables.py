"""Reloading the stored tables, where a missing table counts as empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.plans import reports as report_plans
from tidewatch.plans import sites as site_plans
from tidewatch.plans import weather as weather_plans
from tidewatch.plans.common import ALL_YEARS, scratch_path, sql_site_reports, sql_site_weeks, sql_weekly_weather
from tidewatch.sources import store

STORED_TABLES = ("site_weeks", "site_reports", "weekly_weather")


def reload_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per table: its row count, 0 and ``missing`` when the table does not exist.

    Only absence is forgiven; any other read error fails the job.  Counts
    come from one aggregate per table, run by Spark.
    """
    parts = []
    for name, path in paths.items():
        table = store.read_table(spark, path, missing_ok=True)
        if table is None:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("rows"),
                                               F.lit(True).alias("missing")))
        else:
            parts.append(table.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows", F.lit(False).alias("missing")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def reload_tables_job(spark: SparkSession, source_dir: str, skip: tuple[str, ...] = ()) -> DataFrame:
    """Stores the site-week, report and weekly weather tables of every year (except ``skip``), then reloads them."""
    paths = {name: scratch_path(spark, name) for name in STORED_TABLES}
    lo, hi = ALL_YEARS
    if "site_weeks" not in skip:
        site_plans.ingest_site_weeks_job(spark, source_dir, None, None, path=paths["site_weeks"])
    if "site_reports" not in skip:
        report_plans.ingest_site_reports_job(spark, source_dir, None, None, path=paths["site_reports"])
    if "weekly_weather" not in skip:
        weather_plans.weekly_weather_job(spark, source_dir, lo, hi, path=paths["weekly_weather"])
    return reload_tables(spark, paths)


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

REFERENCE_SQL_QUERIES = ("reload_tables",)

RELOAD_TABLES_SQL = f"""
SELECT 'site_weeks' AS table_name, count(*) AS rows, false AS missing FROM ({sql_site_weeks()})
UNION ALL SELECT 'site_reports', count(*), false FROM ({sql_site_reports()})
UNION ALL SELECT 'weekly_weather', count(*), false FROM ({sql_weekly_weather(ALL_YEARS[0], ALL_YEARS[1])})
"""
