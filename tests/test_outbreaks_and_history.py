"""Outbreaks against a plain search, and report versions against the report table at past times."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same
from tidewatch.operators.components import smallest_reachable
from tidewatch.plans import reports
from tidewatch.plans.outbreaks import pd_outbreaks
from tidewatch.sources.landed import read_landed


def work() -> str:
    return tempfile.mkdtemp(prefix="tidewatch-outbreaks-") + "/work"


def kilometres(a, b):
    (la1, lo1), (la2, lo2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def plain_outbreaks(cases, places):
    """Every case is compared with every other one."""
    left, groups = set(cases), []
    while left:
        group, new = set(), {left.pop()}
        while new:
            group |= new
            new = {c for c in left for g in new if abs((c[0] - g[0]).days) <= 28 and kilometres(places[c[1]], places[g[1]]) <= 50}
            left -= new
        groups.append(group)
    rows = []
    for group in groups:
        start, sites = min(group), {s for _, s in group}
        for site in sites:
            weeks = [w for w, s in group if s == site]
            rows.append((*start, site, len(sites), min(weeks), max(weeks), len(weeks)))
    return sorted(rows)


def test_outbreaks_equal_a_search_over_all_cases(spark):
    """Made-up sites along a coast; the last one has cases but no position."""
    rng = random.Random(11)
    places = {i: (59 + i * 0.2 + rng.random() * 0.3, 5 + rng.random() * 0.5) for i in range(30)}
    weeks = [dt.date(2020, 1, 6) + dt.timedelta(weeks=i) for i in range(120)]
    rows = [(s, w, rng.random() < 0.035) for s in [*places, 99] for w in weeks]
    rows += [(s, w, False) for s, w, sick in rows[:500]] + [(3, weeks[0], None)]
    found = pd_outbreaks(spark.createDataFrame(rows, "localityno long, timestamp date, haspd boolean"),
                         spark.createDataFrame([(s, *p) for s, p in places.items()], "localityno long, lat double, lon double"), work())
    want = plain_outbreaks({(w, s) for s, w, sick in rows if sick and s in places}, places)
    assert len({r[:2] for r in want}) > 5 and max(r[3] for r in want) > 3
    assert sorted(map(tuple, found.collect())) == want


def test_no_cases_give_no_outbreaks(spark):
    found = pd_outbreaks(spark.createDataFrame([(1, dt.date(2020, 1, 6), False)], "localityno long, timestamp date, haspd boolean"),
                         spark.createDataFrame([(1, 60.0, 5.0)], "localityno long, lat double, lon double"), work())
    assert found.collect() == []


def test_a_long_chain_of_links_has_one_root(spark):
    order = list(range(200))
    random.Random(2).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501)], "a long, b long")
    assert dict(map(tuple, smallest_reachable(links, work()).collect())) == {**{i: 0 for i in order}, 500: 500, 501: 500}


def test_history_holds_the_report_table_of_any_time(spark, odd_dir):
    responses = read_landed(spark, odd_dir, "farm_reports")
    history = reports.site_report_history(responses).cache()
    first, last = responses.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    assert history.where("valid_to IS NOT NULL").count() > 0
    for time in (first, first + (last - first) / 2, last):
        then = history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
        table = reports.public(reports.report_table(responses.where(F.col("fetched_at") <= time)))
        assert_same(then.select(*table.columns), table.toPandas())


def test_a_state_that_returns_is_a_new_version(spark, small_dir):
    """One landed report, fetched again with made-up lice counts 1, 1, 2, NaN, NaN, 1."""
    responses = read_landed(spark, small_dir, "farm_reports").where("localityWeek.week = 10").limit(1)
    counts = [1.0, 1.0, 2.0, math.nan, math.nan, 1.0]
    start = dt.datetime(2024, 1, 1)
    fetches = spark.createDataFrame([(i, start + dt.timedelta(days=i), c) for i, c in enumerate(counts)], "i long, at timestamp, lice double")
    landed = responses.crossJoin(fetches).withColumns({
        "response_id": F.col("i"), "fetched_at": F.col("at"), "localityWeek": F.col("localityWeek").withField("avgAdultFemaleLice", F.col("lice"))})
    found = reports.site_report_history(landed.select(*responses.columns)).orderBy("valid_from").collect()
    days = [(r.valid_from - start).days for r in found]
    assert days == [0, 2, 3, 5]
    assert [r.valid_to and (r.valid_to - start).days for r in found] == [2, 3, 5, None]
