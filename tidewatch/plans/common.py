"""Parameter handling shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewatch.session import work_root

DEFAULT_YEAR = 2021
ALL_YEARS = (2019, 2023)


def table_path(spark: SparkSession, name: str) -> str:
    """Default location of a stored table, under the cluster's shared folder."""
    return f"{work_root(spark)}/tidewatch/tables/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh location for a table built only for one run (e.g. a merge's starting state)."""
    return f"{work_root(spark)}/tidewatch/runs/{uuid.uuid4().hex}/{name}"


def materialized(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder under the shared work root, read back."""
    from tidewatch.sources.store import materialize
    return materialize(df, scratch_path(df.sparkSession, name))


# ---------------------------------------------------------------- reference SQL fragments (DuckDB)
# Used by the reference queries that tests compare the jobs with.

def sql_week_start(year: str, week: str) -> str:
    """DuckDB: Monday DATE of Sunday-numbered ``week`` of ``year``."""
    jan1 = f"make_date({year}, 1, 1)"
    return f"CAST({jan1} + CAST((7 - dayofweek({jan1})) % 7 + 7 * ({week} - 1) + 1 AS INTEGER) AS DATE)"


def sql_parse_time(text: str) -> str:
    """DuckDB: UTC TIMESTAMP of an ISO-8601 string; zone-less text is UTC, bad text is NULL."""
    zoned = f"CASE WHEN regexp_matches({text}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$') THEN {text} ELSE {text} || 'Z' END"
    return f"timezone('UTC', TRY_CAST({zoned} AS TIMESTAMPTZ))"


SQL_CURRENT_SITE_WEEKS = """
  SELECT p.response_id, p.fetched_at, p.year, p.week, l.*
  FROM (SELECT response_id, fetched_at, year, week, unnest(localities) AS l FROM farm_week_responses) p
  QUALIFY row_number() OVER (PARTITION BY l.localityWeekId ORDER BY p.fetched_at DESC, p.response_id DESC) = 1
"""


def sql_site_weeks(where: str = "TRUE") -> str:
    """DuckDB: the zero-filled site-week table over pages matching ``where``."""
    return f"""
  SELECT coalesce(l.localityWeekId, 0) AS localityweekid, coalesce(l.localityNo, 0) AS localityno,
         coalesce(l.name, '0') AS name, coalesce(l.municipality, '0') AS municipality,
         coalesce(l.lat, 0) AS lat, coalesce(l.lon, 0) AS lon, coalesce(l.hasPd, false) AS haspd,
         coalesce(l.hasIla, false) AS hasila, coalesce(l.isFallow, false) AS isfallow,
         coalesce(l.hasReportedLice, false) AS hasreportedlice,
         coalesce(l.avgAdultFemaleLice, 0) AS avgadultfemalelice, year, week,
         {sql_week_start('year', 'week')} AS timestamp
  FROM (SELECT response_id, fetched_at, year, week, unnest(localities) AS l FROM farm_week_responses
        WHERE week BETWEEN 1 AND 52 AND ({where}))
  QUALIFY row_number() OVER (PARTITION BY l.localityWeekId ORDER BY fetched_at DESC, response_id DESC) = 1
"""


def sql_site_reports(where: str = "TRUE", per_fetch: bool = False) -> str:
    """DuckDB: the zero-filled report table over responses matching ``where``, or such a row ``per_fetch`` with its time."""
    fetch = ", fetched_at" if per_fetch else ""
    def js(c: str) -> str:
        return f"coalesce(CAST(to_json(w.{c}) AS VARCHAR), 'null')"
    return f"""
  SELECT coalesce(w.localityNo, 0) AS localityno, w.year, w.week,
         {sql_week_start('w.year', 'w.week')} AS timestamp,
         coalesce(w.avgAdultFemaleLice, 0) AS avgadultfemalelice,
         coalesce(w.avgStationaryLice, 0) AS avgstationarylice,
         coalesce(w.avgMobileLice, 0) AS avgmobilelice,
         coalesce(w.seaTemperature, 0) AS seatemperature,
         coalesce(w.hasReportedLice, false) AS hasreportedlice, coalesce(w.isFallow, false) AS isfallow,
         {js('bathTreatments')} AS bathtreatments, {js('inFeedTreatments')} AS infeedtreatments,
         {js('cleanerFish')} AS cleanerfish, {js('mechanicalRemoval')} AS mechanicalremoval{fetch}
  FROM (SELECT response_id, fetched_at, localityWeek AS w FROM farm_reports
        WHERE localityWeek.week BETWEEN 1 AND 52 AND ({where}))
  QUALIFY row_number() OVER (PARTITION BY w.localityNo, w.year, w.week{fetch} ORDER BY fetched_at DESC, response_id DESC) = 1
"""


SQL_DENIED_ELEMENT = ("(" + " OR ".join(
    f"contains(elementId, '{t}')" for t in
    ("P1M", "P1Y", "PT2M", "P3M", "P6M", "PT1M", "PT10M", "PT12H", "PT30D", "P30D", "over_time", "PT6H")) + ")")


def sql_readings(lo: int, hi: int, deny: bool = True) -> str:
    """DuckDB: long readings of years ``lo..hi`` (all stations; denied elements left out when ``deny``)."""
    deny_clause = f"AND NOT {SQL_DENIED_ELEMENT}" if deny else ""
    return f"""
  SELECT sourceId, elementId, referenceTime, value FROM (
    SELECT sourceId, o.elementId AS elementId, {sql_parse_time('referenceTime')} AS referenceTime, o.value AS value
    FROM (SELECT sourceId, referenceTime, unnest(observations) AS o FROM weather_readings))
  WHERE referenceTime >= TIMESTAMP '{lo:04d}-01-01 00:00:00' AND referenceTime < TIMESTAMP '{hi + 1:04d}-01-01 00:00:00'
  {deny_clause}
"""


def sql_series_name(element: str, source: str) -> str:
    name = f"concat_ws('_', {element}, {source})"
    for search, repl in ((":0", ""), ("(", "_"), (")P", "_P"), (")p", "_p"), (")", ""), (" ", "_")):
        name = f"replace({name}, '{search}', '{repl}')"
    return f"lower({name})"


def sql_measure_label(series: str) -> str:
    label = f"regexp_replace({series}, '_[^_]*$', '')"
    for token in ("sum_", "_amount", "_p1d"):
        label = f"replace({label}, '{token}', '')"
    return f"replace({label}, '_', ' ')"


def sql_weekly_weather(lo: int, hi: int) -> str:
    """DuckDB: weekly point samples with ASOF JOIN, series null in every week dropped."""
    return f"""
  WITH r AS ({sql_readings(lo, hi)}),
  d AS (SELECT sourceId, elementId, referenceTime AS t, avg(value) AS v FROM r GROUP BY ALL),
  b AS (SELECT sourceId, elementId, t,
               coalesce(v, first(v IGNORE NULLS) OVER (PARTITION BY sourceId, elementId ORDER BY t
                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS v FROM d),
  g AS (SELECT s.sourceId, s.elementId, CAST(x.sunday AS TIMESTAMP) AS sunday
        FROM (SELECT DISTINCT sourceId, elementId FROM d) s,
             (SELECT unnest(generate_series(TIMESTAMP '{lo:04d}-01-01', TIMESTAMP '{hi:04d}-12-31', INTERVAL 1 DAY)) AS sunday) x
        WHERE dayofweek(x.sunday) = 0),
  a AS (SELECT g.sourceId, g.elementId, CAST(g.sunday AS DATE) AS timestamp, b.v AS value
        FROM g ASOF LEFT JOIN b ON g.sourceId = b.sourceId AND g.elementId = b.elementId AND b.t <= g.sunday)
  SELECT {sql_series_name('elementId', 'sourceId')} AS series, sourceId, elementId, timestamp, value
  FROM a QUALIFY count(value) OVER (PARTITION BY sourceId, elementId) > 0
"""


def sql_kde(source: str, keys: str, points: int = 200) -> str:
    """DuckDB: Gaussian kernel density of ``value`` per ``keys`` over relation ``source`` (brute force)."""
    return f"""
  WITH v AS (SELECT {keys}, value FROM ({source}) WHERE value IS NOT NULL AND NOT isnan(value)),
  s AS (SELECT {keys}, count(*) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi
        FROM v GROUP BY ALL HAVING count(*) >= 2 AND min(value) < max(value)),
  g AS (SELECT {keys}, n, sd * pow(n, -0.2) AS h, CAST(point AS INTEGER) AS point,
               lo + point * (hi - lo) / {points - 1} AS x
        FROM s, (SELECT unnest(range(0, {points})) AS point))
  SELECT {keys}, point, x, k / (h * sqrt(2 * pi())) AS density FROM (
    SELECT {', '.join('g.' + k.strip() for k in keys.split(','))}, g.point, g.x, g.h,
           avg(exp(-0.5 * pow((g.x - v.value) / g.h, 2))) AS k
    FROM g JOIN v USING ({keys}) GROUP BY ALL)
"""
