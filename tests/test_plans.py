"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from tidewatch.plans import geo, sites, weather
from tidewatch.sources.landed import read_landed
from tidewatch.sources.schemas import ENTRY_VALUES


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_weekly_samples_limit_rows_before_the_shuffle(spark, small_dir):
    plan = plan_of(weather.weekly_weather(read_landed(spark, small_dir, "weather_readings", ENTRY_VALUES)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reading_scans_skip_observation_metadata(spark, small_dir):
    plan = plan_of(weather.readings(read_landed(spark, small_dir, "weather_readings", ENTRY_VALUES)))
    assert "qualityCode" not in plan and "timeSeriesId" not in plan
    assert "PushedFilters: [IsNotNull(referenceTime), GreaterThanOrEqual(referenceTime" in plan


def test_year_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(sites.site_week_table(sites._pages(spark, small_dir), 2021, 2021))
    assert "GreaterThanOrEqual(year,2021)" in plan and "LessThanOrEqual(week,52)" in plan


def test_no_cross_products(spark, small_dir):
    for df in (geo.nearest_stations_job(spark, small_dir), geo.site_weather_panel_job(spark, small_dir)):
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_latest_versions_aggregate_before_the_shuffle(spark, small_dir):
    plan = plan_of(sites.site_week_table(sites._pages(spark, small_dir)))
    assert "partial_max" in plan


def test_fits_run_on_an_explicit_repartition_by_site(spark, small_dir):
    from tidewatch.plans import forecast, reports
    fits = forecast.fit_all_sites(forecast.backtest_frame(reports.all_reports(spark, small_dir)), (), (0, 1, 0))
    plan = plan_of(fits)
    assert "REPARTITION_BY_NUM" in plan and "FlatMapGroupsInPandas" in plan
