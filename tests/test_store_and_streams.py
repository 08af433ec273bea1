"""Versioned tables, and streams that are fed in several batches and restarted half-way."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidewatch.plans import reports, sites
from tidewatch.sources import store
from tidewatch.sources.schemas import LANDED
from tidewatch.streaming import jobs


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="tidewatch-test-"), name)


def test_missing_table_and_empty_write(spark):
    path = fresh("t")
    assert store.read_table(spark, path, missing_ok=True) is None
    with pytest.raises(store.TableMissing):
        store.read_table(spark, path)
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    assert store.write_table(df, path).count() == 1
    assert store.write_table(df.limit(0), path, keep_if_empty=True).count() == 1
    assert [tuple(r) for r in store.read_table(spark, path).collect()] == [(1, "a")]


def test_upsert_keeps_the_newest_landing_and_is_idempotent(spark):
    path = fresh("t")
    schema = "k long, v string, fetched long, rid long"
    store.write_table(spark.createDataFrame([(1, "new", 20, 1), (2, "keep", 5, 1)], schema), path)
    batch = spark.createDataFrame([(1, "older", 10, 9), (3, "added", 1, 1)], schema)
    for _ in range(2):
        store.upsert_table(batch, path, ["k"], ["fetched", "rid"])
        got = sorted(tuple(r) for r in store.read_table(spark, path).select("k", "v").collect())
        assert got == [(1, "new"), (2, "keep"), (3, "added")]


def split_landing(source_dir: str, table: str, parts: int) -> list[str]:
    """Copies a landed table into ``parts`` files of a new landing folder, in landing order."""
    data = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    folder = tempfile.mkdtemp(prefix="tidewatch-landing-")
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{table}-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged(paths: list[str], upto: int) -> str:
    """A landing folder holding the first ``upto`` files (hard links, no copy)."""
    folder = tempfile.mkdtemp(prefix="tidewatch-stage-")
    for p in paths[:upto]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    return folder


def test_site_week_stream_in_batches_with_a_restart_equals_the_batch_job(spark, sf_dir):
    paths = split_landing(sf_dir, "farm_week_responses", 5)
    root = fresh("stream")
    folder = staged(paths, 2)
    jobs.stream_site_weeks_ingest(spark, folder, root=root, files_per_batch=1)
    for p in paths[2:]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    got = jobs.stream_site_weeks_ingest(spark, folder, root=root, files_per_batch=1)
    expected = sites.public(sites.site_week_table(sites._pages(spark, sf_dir)))
    assert_same(got, expected.toPandas())


def test_alarm_stream_withdraws_alarms_on_revision(spark, sf_dir):
    paths = split_landing(sf_dir, "farm_reports", 4)
    root = fresh("stream")
    folder = staged(paths, 1)
    jobs.stream_lice_alarm(spark, folder, root=root, files_per_batch=1)
    for p in paths[1:]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    got = jobs.stream_lice_alarm(spark, folder, root=root, files_per_batch=1)
    expected = reports.lice_alarm(reports.all_reports(spark, sf_dir))
    assert_same(got, expected.toPandas())


def test_weekly_weather_stream_takes_late_corrections(spark, sf_dir):
    paths = split_landing(sf_dir, "weather_readings", 4)
    root = fresh("stream")
    folder = staged(paths, 2)
    jobs.stream_weekly_weather(spark, folder, root=root, files_per_batch=1)
    for p in paths[2:]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    got = jobs.stream_weekly_weather(spark, folder, root=root, files_per_batch=1)
    from tidewatch.plans.weather import analysis_weekly_weather
    assert_same(got, analysis_weekly_weather(spark, sf_dir).toPandas())


def test_readings_stream_never_duplicates_on_restart(spark, sf_dir):
    paths = split_landing(sf_dir, "weather_readings", 3)
    root = fresh("stream")
    folder = staged(paths, 3)
    first = jobs.stream_readings_ingest(spark, folder, root=root, files_per_batch=1).count()
    again = jobs.stream_readings_ingest(spark, folder, root=root, files_per_batch=1).count()
    from tidewatch.plans.weather import readings
    from tidewatch.sources.landed import read_landed
    expected = readings(read_landed(spark, sf_dir, "weather_readings"), None, None, 2019, 2023).count()
    assert first == again == expected


def test_keyed_write_in_another_format(spark):
    path = fresh("t")
    schema = "k long, v string, fetched long"
    df = spark.createDataFrame([(1, "old", 1), (1, "new", 2), (2, "only", 1)], schema)
    store.write_table(df, path, key=["k"], order_by=["fetched"], format="json")
    got = sorted((r.k, r.v) for r in store.read_table(spark, path, format="json").collect())
    assert got == [(1, "new"), (2, "only")]


def test_partitioned_upsert_rewrites_only_touched_parts(spark):
    path = fresh("t")
    schema = "k long, year int, v string, fetched long"
    store.upsert_partitioned(spark.createDataFrame([(1, 2020, "a", 1), (2, 2021, "b", 1)], schema),
                             path, ["k"], ["fetched"], "year")
    files = lambda year: sorted(store.read_partitioned(spark, path, "year", values=[year]).inputFiles())
    before = files(2020), files(2021)
    touched = store.upsert_partitioned(spark.createDataFrame([(2, 2021, "c", 2), (3, 2021, "d", 1)], schema),
                                       path, ["k"], ["fetched"], "year")
    assert touched == [2021] and files(2020) == before[0] and files(2021) != before[1]
    got = sorted((r.k, r.v) for r in store.read_partitioned(spark, path, "year").collect())
    assert got == [(1, "a"), (2, "c"), (3, "d")]
    assert store.read_partitioned(spark, fresh("none"), "year", missing_ok=True) is None


def test_prevalence_stream_in_batches_equals_the_batch_job(spark, sf_dir):
    paths = split_landing(sf_dir, "farm_week_responses", 4)
    root = fresh("stream")
    folder = staged(paths, 2)
    jobs.stream_pd_prevalence(spark, folder, root=root, files_per_batch=1)
    for p in paths[2:]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    got = jobs.stream_pd_prevalence(spark, folder, root=root, files_per_batch=1)
    assert_same(got, sites.pd_prevalence(sites.all_site_weeks(spark, sf_dir)).toPandas())


def test_merges_are_idempotent_and_equal_a_full_reload(spark, small_dir):
    pages = sites._pages(spark, small_dir)
    path = fresh("site_weeks")
    early, late = pages.where("fetched_at < '2021-06-01'"), pages.where("fetched_at >= '2021-06-01'")
    sites.merge_site_weeks(late, path)
    sites.merge_site_weeks(early, path)
    sites.merge_site_weeks(late, path)
    assert_same(sites.read_merged_site_weeks(spark, path), sites.all_site_weeks(spark, small_dir).toPandas())
    responses = reports._responses(spark, small_dir)
    rpath = fresh("site_reports")
    for part in (responses, responses.where("fetched_at >= '2021-06-01'")):
        reports.merge_site_reports(part, rpath)
    assert_same(reports.read_merged_reports(spark, rpath), reports.all_reports(spark, small_dir).toPandas(),
                json_cols=("bathtreatments", "infeedtreatments", "cleanerfish", "mechanicalremoval"))


def test_a_merge_reads_its_batch_once_and_a_failed_one_changes_nothing(spark):
    path, schema = fresh("t"), "k long, year int, v string, fetched long"
    store.upsert_partitioned(spark.createDataFrame([(y, y, "old", 1) for y in range(2019, 2024)], schema), path, ["k"], ["fetched"], "year")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    batch = spark.createDataFrame([(y, y, "new", 2) for y in range(2019, 2024)], schema).mapInPandas(counted, schema)
    broken = batch.withColumn("v", F.when(F.col("k") == 2021, F.raise_error(F.lit("broken on purpose"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="broken on purpose"):
        store.upsert_partitioned(broken, path, ["k"], ["fetched"], "year")
    content = lambda: sorted((r.k, r.v) for r in store.read_partitioned(spark, path, "year").collect())
    assert content() == [(y, "old") for y in range(2019, 2024)]
    read.value = 0
    assert sorted(store.upsert_partitioned(batch, path, ["k"], ["fetched"], "year")) == list(range(2019, 2024))
    assert read.value == 5 and content() == [(y, "new") for y in range(2019, 2024)]


def test_prevalence_survives_a_crash_between_state_and_counts(spark, monkeypatch):
    """A site-week moves to another week; the run dies after the state is written and before the counts are."""
    def page(response, week, flag):
        entry = (11, 7, "Made-up farm", "M", 60.0, 5.0, flag, False, False, True, 0.1, 2021, week)
        return (response, dt.datetime(2021, 6, response), 2021, week, [entry])

    folder, root = tempfile.mkdtemp(prefix="tidewatch-landing-"), fresh("stream")
    land = lambda n, *pages: spark.createDataFrame(list(pages), LANDED["farm_week_responses"]).coalesce(1).write.parquet(f"{folder}/raw-{n}")
    for n, rows in enumerate(([page(1, 3, True)], [page(2, 5, False)])):
        land(n, *rows)
        part = next(f for f in os.listdir(f"{folder}/raw-{n}") if f.endswith(".parquet"))
        os.link(f"{folder}/raw-{n}/{part}", f"{folder}/farm_week_responses-{n}.parquet")
        if n == 0:
            assert [(r.flagged, r.sites) for r in jobs.stream_pd_prevalence(spark, folder, root=root).collect()] == [(1, 1)]
    write = store.write_table

    def dies(df, path, *args, **settings):
        if path.endswith("weekly_counts"):
            raise RuntimeError("lost on purpose")
        return write(df, path, *args, **settings)

    monkeypatch.setattr(store, "write_table", dies)
    with pytest.raises(Exception, match="lost on purpose"):
        jobs.stream_pd_prevalence(spark, folder, root=root)
    monkeypatch.setattr(store, "write_table", write)
    found = jobs.stream_pd_prevalence(spark, folder, root=root).collect()
    assert [(r.timestamp, r.flagged, r.sites) for r in found] == [(dt.date(2021, 2, 1), 0, 1)]


def test_every_entry_is_either_quarantined_or_passed_on(spark, small_dir):
    root = fresh("stream")
    bad = jobs.stream_readings_quarantine(spark, small_dir, root=root).count()
    assert jobs.stream_readings_quarantine(spark, small_dir, root=root).count() == bad > 0
    entries = spark.read.parquet(f"{small_dir}/weather_readings.parquet")
    assert spark.read.parquet(f"{root}/entries").count() == entries.count()
    assert jobs.usable_readings(spark, root).count() > 0
