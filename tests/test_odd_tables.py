"""The reference comparisons again, on the small tables full of nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import duck_over
from tests.test_reference_sql import CASES, JSON_COLUMNS

# The slowest fits and streams are covered on the regular tables.
SKIP = {"stream_weekly_weather", "stream_readings_quarantine", "stream_readings_ingest"}


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duck_over(odd_dir)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(set(CASES) - SKIP))
def test_odd_rows_match_reference(spark, odd_dir, duck, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck.execute(sql).df(), json_cols=JSON_COLUMNS)
