"""Structured Streaming jobs over landed files.

Landed responses arrive as Parquet files in a landing folder, named
``{table}*.parquet``.  Each job reads them as a file stream with the
declared schema, keeps its progress in a checkpoint under the cluster's
shared folder, and can be stopped and restarted at any point:

* append-only outputs (flattened readings, quarantined entries) use Spark's
  file sink, whose commit log makes them exactly-once;
* current-state outputs (site weeks, reports, weekly weather, prevalence,
  alarms) are upserted per micro-batch with ``foreachBatch`` into versioned
  tables (site-week and report state is kept per year, so a batch rewrites
  only the years it touches).  Upserts keep the newest landing per key, so replaying a batch
  after a failure writes the same content again; state that accumulates
  (per-week reading summaries) records the last batch applied and skips replays.

With ``trigger="available"`` a job processes everything landed so far and
stops (the mode used for scheduled runs and tests); ``trigger="continuous"``
with a processing interval keeps running: the job then returns the query handle
and its tables are read separately.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.calendar import sunday_sample_week
from tidewatch.operators.weekly import sample_buckets
from tidewatch.plans import reports as report_plans
from tidewatch.plans import sites as site_plans
from tidewatch.functions.text import series_name
from tidewatch.operators.series import positions
from tidewatch.operators.latest import latest_by_key
from tidewatch.plans.common import ALL_YEARS, materialized, sql_readings, sql_weekly_weather
from tidewatch.plans.weather import (
    READING_COLUMNS,
    READINGS_QUARANTINE_SQL,
    SERIES_KEYS,
    WEEKLY_COLUMNS,
    quarantine_reasons,
    readings,
    weekly_weather,
)
from tidewatch.sources import store
from tidewatch.sources.landed import read_landed
from tidewatch.sources.schemas import ENTRY_VALUES, LANDED
from tidewatch.session import work_root

APPLIED = "applied_batch"
# Files are read however old they are when they land; by default a stream skips those a week older than the newest.
MAX_FILE_AGE = "36500d"
# Part of every stream's folder name: bump it when the layout of stream state changes,
# so a new release starts fresh state instead of resuming an incompatible one.
STATE_LAYOUT = "6"


def stream_root(spark: SparkSession, name: str, source_dir: str) -> str:
    """Where a stream keeps its checkpoint and outputs: one folder per job and landing folder."""
    tag = hashlib.sha1(f"{STATE_LAYOUT}:{source_dir.rstrip('/')}".encode()).hexdigest()[:12]
    return f"{work_root(spark)}/tidewatch/streams/{name}-{tag}"


def landed_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None,
                  schema=None) -> DataFrame:
    """The landed files of ``table`` under ``source_dir`` as a stream, with the declared schema.

    ``schema`` may name a subset of the declared fields, so only those are read.
    """
    reader = spark.readStream.schema(schema or LANDED[table]).option("pathGlobFilter", f"{table}*.parquet")
    reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(writer, trigger: str, interval: str):
    if trigger == "available":
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.trigger(processingTime=interval).start()


def _foreach(stream: DataFrame, root: str, handler, trigger: str, interval: str):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{root}/checkpoint")
    return _run(writer, trigger, interval)


def _last_applied(spark: SparkSession, path: str) -> int:
    table = store.read_table(spark, path, missing_ok=True)
    if table is None:
        return -1
    value = table.agg(F.max(APPLIED)).first()[0]
    return -1 if value is None else int(value)


# ---------------------------------------------------------------- site weeks and reports

def _current_site_weeks(spark: SparkSession, table: str) -> DataFrame | None:
    """The stored site weeks: one row per site-week id across the yearly parts."""
    stored = store.read_partitioned(spark, table, "year", missing_ok=True)
    return None if stored is None else latest_by_key(stored, ["localityweekid"], site_plans.ORDER)


def stream_site_weeks_ingest(spark: SparkSession, source_dir: str, root: str | None = None,
                             trigger: str = "available", interval: str = "1 minute",
                             files_per_batch: int | None = None) -> DataFrame:
    """Keeps the site-week table current as summary pages land; returns the stored table.

    The table is kept per page year, so a batch rewrites only the years it
    touches; reading resolves each site-week id across the years, which keeps
    the result exact even if an id were ever listed under two years.
    """
    root = root or stream_root(spark, "site_weeks", source_dir)
    table = f"{root}/site_weeks"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        site_plans.merge_site_weeks(batch, table)

    running = _foreach(landed_stream(spark, source_dir, "farm_week_responses", files_per_batch), root, upsert, trigger, interval)
    if running is not None:
        return running
    current = _current_site_weeks(spark, table)
    return site_plans.public(current if current is not None else site_plans.site_week_table(
        _no_rows(spark, "farm_week_responses")))


def stream_site_reports_ingest(spark: SparkSession, source_dir: str, root: str | None = None,
                               trigger: str = "available", interval: str = "1 minute",
                               files_per_batch: int | None = None) -> DataFrame:
    """Keeps the report table current as detail responses land; returns the stored table."""
    root = root or stream_root(spark, "site_reports", source_dir)
    table = f"{root}/site_reports"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The key holds the week, so each report belongs to one year: only the
        # years a batch touches are rewritten.
        report_plans.merge_site_reports(batch, table)

    running = _foreach(landed_stream(spark, source_dir, "farm_reports", files_per_batch), root, upsert, trigger, interval)
    if running is not None:
        return running
    stored = store.read_partitioned(spark, table, "year", missing_ok=True)
    return report_plans.public(stored if stored is not None else report_plans.report_table(
        _no_rows(spark, "farm_reports")))


def _no_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], LANDED[table])


def stream_pd_prevalence(spark: SparkSession, source_dir: str, root: str | None = None,
                         trigger: str = "available", interval: str = "1 minute",
                         files_per_batch: int | None = None) -> DataFrame:
    """Keeps weekly disease prevalence current as summary pages land.

    Each batch upserts the site-week state (kept per year), then recounts
    only the weeks it can have changed (the weeks of its rows and of the
    rows it replaces) from the current state, so a revised flag replaces its
    old value instead of adding to it.  Those weeks are stored under the
    batch's number before the state changes: a batch replayed after a failure
    no longer finds the rows it replaced, but still knows their weeks.
    """
    root = root or stream_root(spark, "pd_prevalence", source_dir)
    state, output = f"{root}/site_weeks", f"{root}/weekly_counts"

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = site_plans.site_week_table(batch)
        touched = store.read_table(spark, f"{root}/touched_weeks/{batch_id}", missing_ok=True)
        if touched is None:
            ids = rows.select("localityweekid").distinct()
            before = store.read_partitioned(spark, state, "year", missing_ok=True)
            weeks = rows.select("timestamp")
            if before is not None:
                weeks = weeks.unionByName(before.join(ids, "localityweekid", "left_semi").select("timestamp"))
            touched = store.write_table(weeks.distinct(), f"{root}/touched_weeks/{batch_id}")
        store.upsert_partitioned(rows, state, ["localityweekid"], site_plans.ORDER, "year")
        current = _current_site_weeks(spark, state)
        if current is None:
            return  # no batch so far had a usable row
        counts = (current.join(touched, "timestamp", "left_semi").groupBy("timestamp")
                  .agg(F.count_if(F.col("haspd")).alias("flagged"), F.count("localityweekid").alias("sites")))
        old = store.read_table(spark, output, missing_ok=True)
        merged = counts if old is None else old.join(touched, "timestamp", "left_anti").unionByName(counts)
        store.write_table(merged, output)

    running = _foreach(landed_stream(spark, source_dir, "farm_week_responses", files_per_batch), root, update, trigger, interval)
    if running is not None:
        return running
    counts = store.read_table(spark, output, missing_ok=True)
    if counts is None:
        counts = spark.createDataFrame([], "timestamp date, flagged long, sites long")
    counts = counts.withColumn("share", F.try_divide(F.col("flagged").cast("double"), F.col("sites")))
    return positions(counts, [], "timestamp").select("timestamp", "position", "flagged", "sites", "share")


def stream_lice_alarm(spark: SparkSession, source_dir: str, root: str | None = None,
                      trigger: str = "available", interval: str = "1 minute",
                      threshold: float = report_plans.LICE_THRESHOLD,
                      files_per_batch: int | None = None) -> DataFrame:
    """Keeps per-site lice alarms and breach counts current as detail reports land.

    A revision replaces the earlier values of its week, so an alarm can be
    withdrawn: each batch re-evaluates the sites it touched from the current
    report state.
    """
    root = root or stream_root(spark, "lice_alarm", source_dir)
    state, output = f"{root}/site_reports", f"{root}/alarms"

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = report_plans.report_table(batch)
        store.upsert_partitioned(rows, state, ["localityno", "timestamp"], report_plans.PROVENANCE, "year")
        touched = rows.select("localityno").distinct()
        current = store.read_partitioned(spark, state, "year", missing_ok=True)
        if current is None:
            return  # no batch so far had a usable row
        current = current.join(touched, "localityno", "left_semi")
        alarms = report_plans.lice_alarm(current, threshold)
        old = store.read_table(spark, output, missing_ok=True)
        merged = alarms if old is None else old.join(touched, "localityno", "left_anti").unionByName(alarms)
        store.write_table(merged, output)

    running = _foreach(landed_stream(spark, source_dir, "farm_reports", files_per_batch), root, update, trigger, interval)
    if running is not None:
        return running
    alarms = store.read_table(spark, output, missing_ok=True)
    return report_plans.lice_alarm(report_plans.report_table(_no_rows(spark, "farm_reports")), threshold) if alarms is None else alarms


# ---------------------------------------------------------------- weather

def _analysis_readings(entries: DataFrame) -> DataFrame:
    return readings(entries, None, None, ALL_YEARS[0], ALL_YEARS[1])


def stream_readings_ingest(spark: SparkSession, source_dir: str, root: str | None = None,
                           trigger: str = "available", interval: str = "1 minute",
                           files_per_batch: int | None = None) -> DataFrame:
    """Appends flattened readings (2019-2023, default elements) exactly once; returns the readings table."""
    root = root or stream_root(spark, "readings", source_dir)
    path = f"{root}/readings"
    flat = _analysis_readings(landed_stream(spark, source_dir, "weather_readings", files_per_batch, ENTRY_VALUES))
    writer = (flat.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", f"{root}/checkpoint").outputMode("append"))
    running = _run(writer, trigger, interval)
    if running is not None:
        return running
    return spark.read.schema(flat.schema).parquet(path).select(*READING_COLUMNS)


def stream_readings_quarantine(spark: SparkSession, source_dir: str, root: str | None = None,
                               trigger: str = "available", interval: str = "1 minute",
                               files_per_batch: int | None = None) -> DataFrame:
    """Diverts unusable weather entries to a quarantine folder and passes the rest on as readings.

    Each entry is classified once: one file sink writes both folders, so
    every entry lands in exactly one of them and a restart writes none twice.
    The station lookup is a stream-static join against the station catalogue.
    """
    root = root or stream_root(spark, "readings_quarantine", source_dir)
    checked = quarantine_reasons(landed_stream(spark, source_dir, "weather_readings", files_per_batch, ENTRY_VALUES),
                                 read_landed(spark, source_dir, "weather_stations"))
    sorted_out = checked.withColumn("entries", F.when(F.col("reason").isNull(), "usable").otherwise("quarantined"))
    writer = (sorted_out.writeStream.format("parquet").option("path", f"{root}/entries").partitionBy("entries")
              .option("checkpointLocation", f"{root}/checkpoint").outputMode("append"))
    running = _run(writer, trigger, interval)
    if running is not None:
        return running
    written = spark.read.schema(sorted_out.schema).parquet(f"{root}/entries")
    return written.where("entries = 'quarantined'").select("response_id", "sourceId", "referenceTime", "reason")


def usable_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings of the entries that :func:`stream_readings_quarantine` passed on below ``root``."""
    return _analysis_readings(spark.read.parquet(f"{root}/entries").where("entries = 'usable'").select(ENTRY_VALUES.names))


def bucket_partials(rows: DataFrame) -> DataFrame:
    """Mergeable per-week summaries of long readings.

    Per series and Sunday-week bucket: the last time with its sum and count
    of non-null values, and the first time holding a non-null value with its
    sum and count.  Two summaries of the same bucket merge exactly (see
    :func:`merge_bucket_state`), which is what lets late corrections update a
    week without keeping every reading.
    """
    per_time = rows.groupBy(*SERIES_KEYS, "referenceTime").agg(
        F.sum("value").alias("s"), F.count("value").alias("c"))
    return per_time.groupBy(*SERIES_KEYS, sunday_sample_week(F.col("referenceTime")).alias("week")).agg(
        F.max("referenceTime").alias("t_last"),
        F.max_by(F.struct("s", "c"), F.col("referenceTime")).alias("last"),
        F.min(F.when(F.col("c") > 0, F.col("referenceTime"))).alias("t_first"),
        F.min_by(F.struct("s", "c"), F.when(F.col("c") > 0, F.col("referenceTime"))).alias("first"),
    ).select(*SERIES_KEYS, "week", "t_last", F.coalesce("last.s", F.lit(0.0)).alias("s_last"),
             F.col("last.c").alias("c_last"), "t_first",
             F.coalesce("first.s", F.lit(0.0)).alias("s_first"), F.coalesce("first.c", F.lit(0)).alias("c_first"))


def merge_bucket_state(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merges two bucket summaries: the later last time wins (sums add on a tie), likewise the earlier first."""
    a, b = old.alias("a"), new.alias("b")
    joined = a.join(b, [*SERIES_KEYS, "week"], "full_outer")
    t_last = F.greatest("a.t_last", "b.t_last")
    t_first = F.least("a.t_first", "b.t_first")

    def part(side: str, t: str, col: str, target):
        return F.when(F.col(f"{side}.{t}") == target, F.col(f"{side}.{col}")).otherwise(F.lit(0))

    return joined.select(
        *SERIES_KEYS, "week", t_last.alias("t_last"),
        (part("a", "t_last", "s_last", t_last) + part("b", "t_last", "s_last", t_last)).cast("double").alias("s_last"),
        (part("a", "t_last", "c_last", t_last) + part("b", "t_last", "c_last", t_last)).cast("long").alias("c_last"),
        t_first.alias("t_first"),
        (part("a", "t_first", "s_first", t_first) + part("b", "t_first", "s_first", t_first)).cast("double").alias("s_first"),
        (part("a", "t_first", "c_first", t_first) + part("b", "t_first", "c_first", t_first)).cast("long").alias("c_first"),
    )


def stream_weekly_weather(spark: SparkSession, source_dir: str, root: str | None = None,
                          trigger: str = "available", interval: str = "1 minute",
                          files_per_batch: int | None = None) -> DataFrame:
    """Keeps the weekly weather table current as readings land, late corrections included.

    State is one summary row per series and week bucket (see
    :func:`bucket_partials`), so its size follows series x weeks, not the
    number of readings, and it is kept per year: each batch folds its
    summaries into the years it touches (all in one write, skipped on replay), then re-samples only the series the batch touched.
    """
    root = root or stream_root(spark, "weekly_weather", source_dir)
    state_path, weekly_path = f"{root}/week_buckets", f"{root}/weekly"
    lo, hi = ALL_YEARS
    start, end = dt.date(lo, 1, 1).isoformat(), dt.date(hi, 12, 31).isoformat()

    def merge_parts(current: DataFrame | None, rows: DataFrame, batch_id: int) -> DataFrame | None:
        if current is not None and current.agg(F.max(APPLIED)).first()[0] >= batch_id:
            return None  # all years were written at once, so they hold the batch already (a replay after a failure)
        rows = rows.drop("year")
        merged = rows if current is None else merge_bucket_state(current.drop(APPLIED, "year"), rows)
        return merged.withColumns({"year": F.year("week").cast("int"), APPLIED: F.lit(batch_id)})

    def update(batch: DataFrame, batch_id: int) -> None:
        partials = materialized(bucket_partials(_analysis_readings(batch))
                                .withColumn("year", F.year("week").cast("int")), "week_partials")
        touched = partials.select(*SERIES_KEYS).distinct()
        store.rewrite_parts(partials, state_path, "year", lambda current, rows: merge_parts(current, rows, batch_id))
        if _last_applied(spark, weekly_path) < batch_id:
            state = store.read_partitioned(spark, state_path, "year", missing_ok=True)
            if state is None:
                return  # no batch so far had a usable reading
            state = state.join(touched, SERIES_KEYS, "left_semi")
            buckets = state.select(
                *SERIES_KEYS, "week",
                F.when(F.col("c_last") > 0, F.col("s_last") / F.col("c_last")).alias("last_value"),
                F.when(F.col("c_first") > 0, F.col("s_first") / F.col("c_first")).alias("first_value"))
            fresh = (sample_buckets(buckets, SERIES_KEYS, start, end)
                     .withColumn("series", series_name("elementId", "sourceId")).select(*WEEKLY_COLUMNS))
            old = store.read_table(spark, weekly_path, missing_ok=True)
            kept = None if old is None else old.drop(APPLIED).join(touched, SERIES_KEYS, "left_anti")
            merged = fresh if kept is None else kept.unionByName(fresh)
            store.write_table(merged.withColumn(APPLIED, F.lit(batch_id)), weekly_path)

    running = _foreach(landed_stream(spark, source_dir, "weather_readings", files_per_batch, ENTRY_VALUES),
             root, update, trigger, interval)
    if running is not None:
        return running
    weekly = store.read_table(spark, weekly_path, missing_ok=True)
    return (weekly_weather(_no_rows(spark, "weather_readings")) if weekly is None else weekly).select(*WEEKLY_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests
# After every landed file is processed, each stream equals its batch counterpart.

STREAM_SITE_WEEKS_INGEST_SQL = site_plans.MERGE_SITE_WEEKS_SQL
STREAM_SITE_REPORTS_INGEST_SQL = report_plans.MERGE_SITE_REPORTS_SQL
STREAM_PD_PREVALENCE_SQL = site_plans.PD_PREVALENCE_SQL
STREAM_LICE_ALARM_SQL = report_plans.LICE_ALARM_SQL
STREAM_READINGS_INGEST_SQL = sql_readings(ALL_YEARS[0], ALL_YEARS[1])
STREAM_READINGS_QUARANTINE_SQL = READINGS_QUARANTINE_SQL
STREAM_WEEKLY_WEATHER_SQL = sql_weekly_weather(ALL_YEARS[0], ALL_YEARS[1])

REFERENCE_SQL_QUERIES = (
    "stream_site_weeks_ingest", "stream_site_reports_ingest", "stream_pd_prevalence", "stream_lice_alarm",
    "stream_readings_ingest", "stream_readings_quarantine", "stream_weekly_weather",
)
