"""Streams fed with unusual landings: old files, a first file without usable rows, and files that land during a run."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same
from tests.test_store_and_streams import fresh, split_landing, staged
from tidewatch.plans import reports, sites
from tidewatch.plans.weather import analysis_weekly_weather
from tidewatch.sources import store
from tidewatch.streaming import jobs


def test_a_file_much_older_than_the_newest_is_read(spark, small_dir):
    first, second = split_landing(small_dir, "farm_week_responses", 2)
    folder, root = staged([first], 1), fresh("stream")
    jobs.stream_site_weeks_ingest(spark, folder, root=root)
    month_ago = time.time() - 30 * 86400
    os.utime(second, (month_ago, month_ago))
    os.link(second, os.path.join(folder, os.path.basename(second)))
    got = jobs.stream_site_weeks_ingest(spark, folder, root=root)
    assert_same(got, sites.all_site_weeks(spark, small_dir).toPandas())


@pytest.mark.parametrize("table, stream, expected", [
    ("farm_week_responses", jobs.stream_site_weeks_ingest, sites.all_site_weeks),
    ("farm_week_responses", jobs.stream_pd_prevalence, sites.pd_prevalence_job),
    ("farm_reports", jobs.stream_lice_alarm, reports.lice_alarm_job),
    ("weather_readings", jobs.stream_weekly_weather, analysis_weekly_weather),
])
def test_a_first_file_without_usable_rows_does_not_stop_a_stream(spark, small_dir, table, stream, expected):
    (landed,) = split_landing(small_dir, table, 1)
    rows = pq.read_table(landed)
    unusable = rows.slice(0, 0)
    if "week" in rows.column_names:  # pages of week 53 are left out of the analysis
        at = rows.column_names.index("week")
        unusable = rows.slice(0, 3).set_column(at, rows.schema.field(at), pa.array([53] * 3, rows.schema.types[at]))
    folder, root = fresh("landing"), fresh("stream")
    os.mkdir(folder)
    pq.write_table(unusable, os.path.join(folder, f"{table}-000.parquet"))
    assert stream(spark, folder, root=root).count() == 0
    os.link(landed, os.path.join(folder, f"{table}-001.parquet"))
    assert_same(stream(spark, folder, root=root), expected(spark, small_dir).toPandas())


def test_a_running_stream_picks_up_files_that_land_later(spark, small_dir):
    first, second = split_landing(small_dir, "farm_reports", 2)
    folder, root = staged([first], 1), fresh("stream")
    running = jobs.stream_site_reports_ingest(spark, folder, root=root, trigger="continuous", interval="1 second")
    try:
        running.processAllAvailable()
        before = store.read_partitioned(spark, f"{root}/site_reports", "year").count()
        os.link(second, os.path.join(folder, os.path.basename(second)))
        running.processAllAvailable()
    finally:
        running.stop()
    after = store.read_partitioned(spark, f"{root}/site_reports", "year")
    assert after.count() > before
    assert_same(reports.public(after), reports.all_reports(spark, small_dir).toPandas(),
                json_cols=("bathtreatments", "infeedtreatments", "cleanerfish", "mechanicalremoval"))
