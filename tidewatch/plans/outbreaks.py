"""Outbreaks of pancreas disease: cases near each other in place and time, traced to where each began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.operators.components import smallest_reachable
from tidewatch.plans import sites as site_plans
from tidewatch.plans.common import materialized, scratch_path
from tidewatch.plans.geo import located_sites
from tidewatch.plans.health import RADIUS_KM, sites_within
from tidewatch.sources.landed import read_landed

MAX_DAYS = 28


def disease_spells(site_weeks: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """(localityno, first_week, last_week, cases): a site's weeks with the disease, each at most ``max_days`` after the one before."""
    cases = site_weeks.where("haspd").select("localityno", "timestamp").distinct()
    weeks = Window.partitionBy("localityno").orderBy("timestamp")
    gap = F.datediff("timestamp", F.lag("timestamp").over(weeks))
    starts = cases.withColumn("_starts", F.when(gap <= max_days, 0).otherwise(1))
    return (starts.withColumn("_spell", F.sum("_starts").over(weeks)).groupBy("localityno", "_spell")
            .agg(F.min("timestamp").alias("first_week"), F.max("timestamp").alias("last_week"), F.count(F.lit(1)).alias("cases"))
            .drop("_spell"))


def pd_outbreaks(site_weeks: DataFrame, sites: DataFrame, work: str, radius_km: float = RADIUS_KM, max_days: int = MAX_DAYS) -> DataFrame:
    """One row per outbreak and site in it, named by the week and the site where the outbreak began.

    Two cases belong together if they are at most ``max_days`` and
    ``radius_km`` apart, directly or through other cases.  A site's spell of
    such cases always belongs together, and two spells touch exactly if no
    more than ``max_days`` lie between them; so spells are linked instead of
    cases, which are many more.  ``sites`` is read twice; ``work`` is a fresh
    folder on shared storage.
    """
    spells = disease_spells(site_weeks.join(sites.select("localityno"), "localityno", "left_semi"), max_days)
    # Ordered by week, then site, the smallest spell of an outbreak is its beginning.
    spells = materialized(spells.withColumn("node", F.struct("first_week", "localityno")), "disease_spells")
    one = spells.select("localityno", F.col("node").alias("a"), F.col("first_week").alias("a_first"), F.col("last_week").alias("a_last"))
    other = spells.select(F.col("localityno").alias("neighbour"), F.col("node").alias("b"), F.col("first_week").alias("b_first"), F.col("last_week").alias("b_last"))
    near = sites_within(sites, radius_km).where("localityno < neighbour").select("localityno", "neighbour")
    touching = (F.datediff("b_first", "a_last") <= max_days) & (F.datediff("a_first", "b_last") <= max_days)
    links = one.join(near, "localityno").join(other, "neighbour").where(touching).select("a", "b")
    members = spells.join(smallest_reachable(links, work), "node", "left").withColumn("root", F.coalesce("root", "node"))
    per_site = members.groupBy(F.col("root.first_week").alias("outbreak_week"), F.col("root.localityno").alias("outbreak_site"), "localityno").agg(
        F.min("first_week").alias("first_week"), F.max("last_week").alias("last_week"), F.sum("cases").alias("cases"))
    size = F.count(F.lit(1)).over(Window.partitionBy("outbreak_week", "outbreak_site"))
    return per_site.select("outbreak_week", "outbreak_site", "localityno", size.alias("sites"), "first_week", "last_week", "cases")


def pd_outbreaks_job(spark: SparkSession, source_dir: str, radius_km: float = RADIUS_KM, max_days: int = MAX_DAYS) -> DataFrame:
    sites = materialized(located_sites(read_landed(spark, source_dir, "farm_week_responses")), "located_sites")
    return pd_outbreaks(site_plans.all_site_weeks(spark, source_dir), sites, scratch_path(spark, "outbreaks"), radius_km, max_days)
