"""Properties: results ignore row order and partitioning, sites do not affect each other,
as-of matches never come from a later row, and weekly samples agree with a direct computation."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewatch.operators.align import asof_join
from tidewatch.operators.weekly import mean_duplicates, sample_buckets, sample_weekly, week_buckets_from_readings
from tidewatch.plans import reports

BASE = dt.datetime(2021, 1, 1)
readings_strategy = st.lists(
    st.tuples(st.sampled_from(["A:0", "B:0"]), st.integers(0, 60 * 24 * 40),
              st.one_of(st.none(), st.integers(-5, 5).map(float))),
    min_size=1, max_size=40)


def direct_weekly(rows, start: dt.date, end: dt.date):
    """Weekly samples computed row by row in Python, straight from the definition."""
    out = {}
    for source in sorted({r[0] for r in rows}):
        by_time = {}
        for s, minutes, v in rows:
            if s == source:
                by_time.setdefault(BASE + dt.timedelta(minutes=minutes), []).append(v)
        times = sorted(by_time)
        means = [None if all(v is None for v in by_time[t]) else
                 sum(v for v in by_time[t] if v is not None) / sum(v is not None for v in by_time[t]) for t in times]
        filled = list(means)
        for i in range(len(filled) - 2, -1, -1):
            if filled[i] is None:
                filled[i] = filled[i + 1]
        series = {}
        day = start + dt.timedelta(days=(6 - start.weekday()) % 7)
        while day <= end:
            instant = dt.datetime(day.year, day.month, day.day)
            before = [i for i, t in enumerate(times) if t <= instant]
            series[day] = filled[before[-1]] if before else None
            day += dt.timedelta(days=7)
        if any(v is not None for v in series.values()):
            out.update({(source, d): v for d, v in series.items()})
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings_strategy, parts=st.integers(1, 5))
def test_weekly_sample_matches_the_definition_under_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(s, "x", BASE + dt.timedelta(minutes=m), v) for s, m, v in rows],
                               "sourceId string, elementId string, referenceTime timestamp, value double")
    df = df.repartition(parts)
    weekly = sample_weekly(mean_duplicates(df, ["sourceId", "elementId"]), ["sourceId", "elementId"],
                           "2021-01-01", "2021-02-14")
    from_raw = sample_buckets(week_buckets_from_readings(df, ["sourceId", "elementId"]), ["sourceId", "elementId"],
                              "2021-01-01", "2021-02-14")
    want = direct_weekly(rows, dt.date(2021, 1, 1), dt.date(2021, 2, 14))
    for result in (weekly, from_raw):
        got = {(r.sourceId, r.timestamp): r.value for r in result.collect()}
        assert got.keys() == want.keys()
        for key, value in want.items():
            assert (got[key] is None and value is None) or abs(got[key] - value) < 1e-9


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=st.lists(st.integers(0, 50), min_size=1, max_size=15),
       right=st.lists(st.integers(0, 50), min_size=0, max_size=15, unique=True))
def test_asof_never_matches_a_later_row(spark, left, right):
    base = dt.date(2021, 1, 1)
    lt = spark.createDataFrame([(1, base + dt.timedelta(days=d)) for d in left], "k long, t date")
    rt = spark.createDataFrame([(1, base + dt.timedelta(days=d), float(d)) for d in right] or [(2, base, 0.0)],
                               "k long, rt date, v double")
    for r in asof_join(lt, rt, ["k"], "t", "rt").collect():
        earlier = [d for d in right if base + dt.timedelta(days=d) <= r.t]
        assert (r.rt is None) == (not earlier)
        if earlier:
            assert r.rt == base + dt.timedelta(days=max(earlier))


def test_adding_a_site_leaves_other_sites_unchanged(spark, sf_dir):
    full = reports.all_reports(spark, sf_dir)
    sites = [r.localityno for r in full.select("localityno").distinct().orderBy("localityno").limit(3).collect()]
    subset = full.where(F.col("localityno").isin(sites[:2]))
    a = {tuple(r) for r in reports.lice_alarm(subset).collect()}
    b = {tuple(r) for r in reports.lice_alarm(full).where(F.col("localityno").isin(sites[:2])).collect()}
    assert a == b
    da = {(r.localityno, r.measure, r.point): r.density for r in reports.site_density(subset).collect()}
    db = {(r.localityno, r.measure, r.point): r.density
          for r in reports.site_density(full).where(F.col("localityno").isin(sites[:2])).collect()}
    assert da.keys() == db.keys() and all(abs(da[k] - db[k]) < 1e-12 for k in da)
