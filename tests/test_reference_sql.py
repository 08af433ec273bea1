"""Every job that SQL can state exactly is compared with a DuckDB reference query on the same files."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import duck_over
from tidewatch.plans import forecast, geo, health, regressors, reports, sensors, sites, tables, weather
from tidewatch.streaming import jobs as streams

JSON_COLUMNS = ("bathtreatments", "infeedtreatments", "cleanerfish", "mechanicalremoval")

# name -> (job, reference SQL)
CASES = {
    "ingest_site_weeks": (sites.ingest_site_weeks_job, sites.INGEST_SITE_WEEKS_SQL),
    "latest_site_weeks": (sites.latest_site_weeks_job, sites.LATEST_SITE_WEEKS_SQL),
    "merge_site_weeks": (sites.merge_site_weeks_job, sites.MERGE_SITE_WEEKS_SQL),
    "week_start_dates": (sites.week_start_dates_job, sites.WEEK_START_DATES_SQL),
    "site_directory": (sites.site_directory_job, sites.SITE_DIRECTORY_SQL),
    "pd_prevalence": (sites.pd_prevalence_job, sites.PD_PREVALENCE_SQL),
    "explore_timeline": (sites.explore_timeline_job, sites.EXPLORE_TIMELINE_SQL),
    "explore_value_counts": (sites.explore_value_counts_job, sites.EXPLORE_VALUE_COUNTS_SQL),
    "explore_density": (sites.explore_density_job, sites.EXPLORE_DENSITY_SQL),
}
CASES.update({name: (getattr(mod, f"{name}_job"), getattr(mod, f"{name.upper()}_SQL"))
              for mod in (reports, weather, geo, health, forecast, regressors, sensors, tables)
              for name in mod.REFERENCE_SQL_QUERIES})
CASES.update({name: (getattr(streams, name), getattr(streams, f"{name.upper()}_SQL"))
              for name in streams.REFERENCE_SQL_QUERIES})


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duck_over(sf_dir)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, sf_dir, duck, name):
    job, sql = CASES[name]
    expected = duck.execute(sql).df()
    assert_same(job(spark, sf_dir), expected, json_cols=JSON_COLUMNS)
