"""Readers of the landed responses, each with its declared schema, and their flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.sources.schemas import LANDED


def read_landed(spark: SparkSession, source_dir: str, table: str, schema: StructType | None = None) -> DataFrame:
    """Scans landed table ``table`` (``{source_dir}/{table}.parquet``) with its declared schema.

    ``schema`` may name a subset of the declared fields (nested ones too), so
    the scan reads only those columns.
    """
    return spark.read.schema(schema or LANDED[table]).parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def site_week_entries(pages: DataFrame) -> DataFrame:
    """One row per ``localities`` entry of every summary page.

    ``year``/``week`` are the page's (the request the page answered), which
    override the entry's own; those are kept as ``entry_year``/``entry_week``.
    """
    return pages.select(
        "response_id", "fetched_at",
        F.col("year").alias("page_year"), F.col("week").alias("page_week"),
        F.inline("localities"),
    ).withColumnRenamed("year", "entry_year").withColumnRenamed("week", "entry_week") \
     .withColumnRenamed("page_year", "year").withColumnRenamed("page_week", "week")


def report_rows(responses: DataFrame) -> DataFrame:
    """One row per detail response: its ``localityWeek`` fields plus landing provenance."""
    return responses.select("response_id", "fetched_at", "localityWeek.*")


def observation_rows(entries: DataFrame) -> DataFrame:
    """One row per observation of every entry, carrying the entry's source and time text.

    An entry with a null or empty ``observations`` list adds no rows.
    """
    return entries.select("sourceId", "referenceTime", "response_id", "fetched_at", F.inline("observations"))
