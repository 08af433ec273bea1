"""Site health: spells of high lice, what treatments achieved, disease nearby, and gaps between the two landings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.calendar import week_start
from tidewatch.functions.geo import EARTH_RADIUS_KM, haversine_km
from tidewatch.operators.clean import nan_to_null
from tidewatch.operators.latest import latest_by_key
from tidewatch.plans import reports as report_plans
from tidewatch.plans import sites as site_plans
from tidewatch.plans.common import materialized, sql_site_reports, sql_site_weeks
from tidewatch.plans.geo import located_sites
from tidewatch.plans.reports import LICE_THRESHOLD, SITE_TREATMENT_WEEKS_SQL, TREATMENT_TEXTS_SQL
from tidewatch.plans.sites import SITE_DIRECTORY_BY_SITE_SQL
from tidewatch.sources.landed import read_landed

RADIUS_KM = 50.0


def lice_episodes(reports: DataFrame, threshold: float = LICE_THRESHOLD) -> DataFrame:
    """Unbroken runs of weeks with adult female lice at or above ``threshold``, per site.

    A week that is missing, below the threshold or NaN ends a run.  ``peak_week``
    is the first week with the run's largest value, ``treated`` whether any of
    its reports lists a treatment.
    """
    high = reports.where(nan_to_null(F.col("avgadultfemalelice")) >= threshold).select(
        "localityno", "timestamp", "avgadultfemalelice", report_plans.any_treatment().alias("treated"))
    place = F.dense_rank().over(Window.partitionBy("localityno").orderBy("timestamp"))
    # Successive Mondays minus a week for each place before them all give the same day.
    return (high.withColumn("_run", F.date_sub("timestamp", place * 7))
            .groupBy("localityno", "_run")
            .agg(F.min("timestamp").alias("first_week"), F.max("timestamp").alias("last_week"),
                 F.count(F.lit(1)).alias("weeks"), F.max("avgadultfemalelice").alias("peak"),
                 F.min(F.struct(-F.col("avgadultfemalelice"), "timestamp"))["timestamp"].alias("peak_week"),
                 F.bool_or("treated").alias("treated"))
            .drop("_run"))


def lice_episodes_job(spark: SparkSession, source_dir: str, threshold: float = LICE_THRESHOLD) -> DataFrame:
    return lice_episodes(report_plans.all_reports(spark, source_dir), threshold)


def _agents() -> Column:
    """The different (kind, agent) treatments of a landed report."""
    def listed(column: str, kind: str) -> Column:
        given = F.filter(F.col(column), lambda t: t.isNotNull())
        return F.transform(given, lambda t: F.struct(F.lit(kind).alias("kind"), t["substance"].alias("agent")))

    def single(column: str, kind: str, field: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.array(F.struct(F.lit(kind).alias("kind"), F.col(column)[field].alias("agent"))))

    lists = [listed("bathTreatments", "bath"), listed("inFeedTreatments", "infeed"),
             single("cleanerFish", "cleanerfish", "species"), single("mechanicalRemoval", "mechanical", "method")]
    return F.array_distinct(F.flatten(F.array_compact(F.array(*lists))))


def treatment_effect(responses: DataFrame) -> DataFrame:
    """Adult female lice in the week of a treatment and over the four weeks after it, by kind and agent.

    Only weeks in which lice were reported count on either side.  A report
    counts once per kind and agent; the means are over the ``measured``
    treatments, those with both sides.
    """
    lice = F.when(F.col("hasReportedLice"), F.coalesce("avgAdultFemaleLice", F.lit(0.0)))
    weeks = report_plans.current_report_rows(responses).select(
        F.coalesce("localityNo", F.lit(0)).alias("localityno"), F.unix_date(week_start("year", "week")).alias("day"),
        lice.alias("before"), _agents().alias("agents"))
    later = Window.partitionBy("localityno").orderBy("day").rangeBetween(7, 28)
    treated = weeks.withColumn("after", F.avg("before").over(later)).select("before", "after", F.inline("agents"))
    measured = F.col("before").isNotNull() & F.col("after").isNotNull()
    return treated.groupBy("kind", "agent").agg(
        F.count(F.lit(1)).alias("treatments"), F.count_if(measured).alias("measured"),
        F.avg(F.when(measured, F.col("before"))).alias("mean_before"),
        F.avg(F.when(measured, F.col("after"))).alias("mean_after"))


def treatment_effect_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return treatment_effect(read_landed(spark, source_dir, "farm_reports"))


def site_week_mismatches(site_weeks: DataFrame, reports: DataFrame) -> DataFrame:
    """Site-weeks that only the summary or only the detail reports hold, or whose values differ."""
    keys = ["localityno", "timestamp"]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.col("avgadultfemalelice").alias(f"{name}_lice"),
                         F.col("hasreportedlice").alias(f"{name}_reported"), F.col("isfallow").alias(f"{name}_fallow"))

    summary = side(latest_by_key(site_weeks, keys, ["localityweekid"]), "summary")
    both = summary.join(side(reports, "report"), keys, "full_outer")
    same = [F.col(f"summary_{c}").eqNullSafe(F.col(f"report_{c}")) for c in ("lice", "reported", "fallow")]
    problem = (F.when(F.col("report_fallow").isNull(), "no report").when(F.col("summary_fallow").isNull(), "no summary")
               .when(~(same[0] & same[1] & same[2]), "values differ"))
    return both.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        *keys, "problem", *[f"{side}_{c}" for c in ("lice", "reported", "fallow") for side in ("summary", "report")])


def site_week_mismatches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return site_week_mismatches(site_plans.all_site_weeks(spark, source_dir), report_plans.all_reports(spark, source_dir))


def sites_within(sites: DataFrame, radius_km: float) -> DataFrame:
    """``(localityno, neighbour, distance_km)`` for different sites at most ``radius_km`` apart.

    Sites are dealt into cubes of space whose edge is the straight line that
    spans the radius, so neighbours lie in the same or an adjoining cube,
    also at the poles and the date line.
    """
    edge = max(2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) * 1.000001, 0.001)
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"cx": F.cos(lat) * F.cos(lon), "cy": F.cos(lat) * F.sin(lon), "cz": F.sin(lat)}
    dealt = sites.select("localityno", "lat", "lon", *[F.floor(a * EARTH_RADIUS_KM / edge).alias(c) for c, a in axes.items()])
    around = dealt
    for c in axes:
        around = around.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
    other = dealt.select(F.col("localityno").alias("neighbour"), F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon"), *axes)
    near = around.join(other, list(axes)).where(F.col("localityno") != F.col("neighbour"))
    return near.select("localityno", "neighbour", haversine_km("lat", "lon", "n_lat", "n_lon").alias("distance_km")).where(
        F.col("distance_km") <= radius_km)


def pd_exposure(site_weeks: DataFrame, sites: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Per located site and week: other sites within ``radius_km`` that had pancreas disease, and the nearest one.

    Only sites with the disease are sent to their neighbours, so what is
    joined follows the outbreaks and not all pairs of sites.
    """
    weeks = site_weeks.groupBy("localityno", "timestamp").agg(F.bool_or("haspd").alias("haspd"))
    weeks = weeks.join(sites.select("localityno"), "localityno", "left_semi")
    sick = weeks.where("haspd").select(F.col("localityno").alias("neighbour"), "timestamp")
    exposed = (sick.join(sites_within(sites, radius_km), "neighbour").groupBy("localityno", "timestamp")
               .agg(F.count(F.lit(1)).alias("infected"), F.min("distance_km").alias("nearest_km")))
    return weeks.join(exposed, ["localityno", "timestamp"], "left").select(
        "localityno", "timestamp", "haspd", F.coalesce("infected", F.lit(0)).alias("infected"), "nearest_km")


def pd_exposure_job(spark: SparkSession, source_dir: str, radius_km: float = RADIUS_KM) -> DataFrame:
    sites = materialized(located_sites(read_landed(spark, source_dir, "farm_week_responses")), "located_sites")
    return pd_exposure(site_plans.all_site_weeks(spark, source_dir), sites, radius_km)


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

REFERENCE_SQL_QUERIES = ("lice_episodes", "treatment_effect", "site_week_mismatches", "pd_exposure")

LICE_EPISODES_SQL = f"""
WITH h AS (SELECT localityno, timestamp, avgadultfemalelice AS v, has_treatment
           FROM ({sql_site_reports()}) JOIN (SELECT localityno, timestamp, has_treatment FROM ({TREATMENT_TEXTS_SQL}))
           USING (localityno, timestamp) WHERE avgadultfemalelice >= 3.0 AND NOT isnan(avgadultfemalelice)),
s AS (SELECT *, coalesce(timestamp - lag(timestamp) OVER w <> 7, true) AS starts FROM h
      WINDOW w AS (PARTITION BY localityno ORDER BY timestamp)),
e AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY localityno ORDER BY timestamp) AS run FROM s)
SELECT localityno, min(timestamp) AS first_week, max(timestamp) AS last_week, count(*) AS weeks, max(v) AS peak,
       arg_min(timestamp, (-v, timestamp)) AS peak_week, bool_or(has_treatment) AS treated
FROM e GROUP BY localityno, run
"""

TREATMENT_EFFECT_SQL = f"""
WITH r AS (SELECT localityno, timestamp, CASE WHEN hasreportedlice THEN avgadultfemalelice END AS v
           FROM ({sql_site_reports()})),
t AS (SELECT DISTINCT localityno, timestamp, replace(replace(kind, '-', ''), ' ', '') AS kind, item AS agent
      FROM ({SITE_TREATMENT_WEEKS_SQL})),
b AS (SELECT t.kind, t.agent, r.v AS before,
             (SELECT avg(l.v) FROM r l WHERE l.localityno = t.localityno
              AND l.timestamp BETWEEN t.timestamp + 7 AND t.timestamp + 28) AS after
      FROM t JOIN r USING (localityno, timestamp))
SELECT kind, agent, count(*) AS treatments, count(before + after) AS measured,
       avg(before) FILTER (WHERE after IS NOT NULL) AS mean_before,
       avg(after) FILTER (WHERE before IS NOT NULL) AS mean_after
FROM b GROUP BY kind, agent
"""

SITE_WEEK_MISMATCHES_SQL = f"""
WITH s AS (SELECT * FROM ({sql_site_weeks()})
           QUALIFY row_number() OVER (PARTITION BY localityno, timestamp ORDER BY localityweekid DESC) = 1),
r AS ({sql_site_reports()})
SELECT localityno, timestamp,
       CASE WHEN r.isfallow IS NULL THEN 'no report' WHEN s.isfallow IS NULL THEN 'no summary' ELSE 'values differ' END AS problem,
       s.avgadultfemalelice AS summary_lice, r.avgadultfemalelice AS report_lice,
       s.hasreportedlice AS summary_reported, r.hasreportedlice AS report_reported,
       s.isfallow AS summary_fallow, r.isfallow AS report_fallow
FROM s FULL JOIN r USING (localityno, timestamp)
WHERE (s.avgadultfemalelice, s.hasreportedlice, s.isfallow)
      IS DISTINCT FROM (r.avgadultfemalelice, r.hasreportedlice, r.isfallow)
"""

PD_EXPOSURE_SQL = f"""
WITH p AS (SELECT localityno, lat, lon FROM ({SITE_DIRECTORY_BY_SITE_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL),
w AS (SELECT localityno, timestamp, bool_or(haspd) AS haspd, any_value(p.lat) AS lat, any_value(p.lon) AS lon
      FROM ({sql_site_weeks()}) x JOIN p USING (localityno) GROUP BY localityno, timestamp),
d AS (SELECT a.localityno, a.timestamp,
             2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
      FROM w a JOIN w b ON a.timestamp = b.timestamp AND a.localityno <> b.localityno AND b.haspd)
SELECT w.localityno, w.timestamp, w.haspd, count(d.km) AS infected, min(d.km) AS nearest_km
FROM w LEFT JOIN d ON d.localityno = w.localityno AND d.timestamp = w.timestamp AND d.km <= 50
GROUP BY ALL
"""
