"""Declared schemas of the landed responses.

Reading with a declared schema (instead of inferring one) keeps every run on
the same types, lets Parquet prune nested fields the job does not touch, and
turns an unexpected change in the landed data into a visible error.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SITE_WEEK_ENTRY = _struct(
    ("localityWeekId", LongType()),
    ("localityNo", LongType()),
    ("name", StringType()),
    ("municipality", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("hasPd", BooleanType()),
    ("hasIla", BooleanType()),
    ("isFallow", BooleanType()),
    ("hasReportedLice", BooleanType()),
    ("avgAdultFemaleLice", DoubleType()),
    ("year", IntegerType()),
    ("week", IntegerType()),
)

# One landed page of the all-site weekly summary.
WEEK_PAGES = _struct(
    ("response_id", LongType()),
    ("fetched_at", TimestampType()),
    ("year", IntegerType()),
    ("week", IntegerType()),
    ("localities", ArrayType(SITE_WEEK_ENTRY)),
)

LOCALITY_WEEK = _struct(
    ("localityNo", LongType()),
    ("year", IntegerType()),
    ("week", IntegerType()),
    ("avgAdultFemaleLice", DoubleType()),
    ("avgStationaryLice", DoubleType()),
    ("avgMobileLice", DoubleType()),
    ("seaTemperature", DoubleType()),
    ("hasReportedLice", BooleanType()),
    ("isFallow", BooleanType()),
    ("bathTreatments", ArrayType(_struct(("substance", StringType()), ("durationHours", DoubleType())))),
    ("inFeedTreatments", ArrayType(_struct(("substance", StringType()), ("days", IntegerType())))),
    ("cleanerFish", _struct(("species", StringType()), ("count", LongType()))),
    ("mechanicalRemoval", _struct(("method", StringType()), ("isCombination", BooleanType()))),
)

# One landed detail response for one site and week.
REPORT_RESPONSES = _struct(
    ("response_id", LongType()),
    ("fetched_at", TimestampType()),
    ("requested_locality", LongType()),
    ("aquaCultureRegister", _struct(("lon", DoubleType()), ("lat", DoubleType()))),
    ("localityWeek", LOCALITY_WEEK),
)

STATIONS = _struct(
    ("id", StringType()),
    ("name", StringType()),
    ("geometry", _struct(("type", StringType()), ("coordinates", ArrayType(DoubleType())))),
    ("masl", DoubleType()),
    ("validFrom", TimestampType()),
    ("validTo", TimestampType()),
)

LEVEL = _struct(("levelType", StringType()), ("unit", StringType()), ("value", DoubleType()))

SERIES_CATALOG = _struct(
    ("sourceId", StringType()),
    ("elementId", StringType()),
    ("level", LEVEL),
    ("timeResolution", StringType()),
    ("performanceCategory", StringType()),
    ("validFrom", TimestampType()),
)

OBSERVATION = _struct(
    ("elementId", StringType()),
    ("value", DoubleType()),
    ("unit", StringType()),
    ("codeTable", StringType()),
    ("level", LEVEL),
    ("timeOffset", StringType()),
    ("timeResolution", StringType()),
    ("timeSeriesId", LongType()),
    ("performanceCategory", StringType()),
    ("exposureCategory", StringType()),
    ("qualityCode", LongType()),
)

# One landed observation entry: a source, a time and the readings taken then.
WEATHER_ENTRIES = _struct(
    ("sourceId", StringType()),
    ("referenceTime", StringType()),
    ("observations", ArrayType(OBSERVATION)),
    ("response_id", LongType()),
    ("fetched_at", TimestampType()),
)

# The part of an observation entry the reading jobs use.  Asking Parquet for
# this narrower schema reads only these leaf columns of the nested list
# (Spark does not prune fields of a list of structs on its own).
ENTRY_VALUES = _struct(
    ("sourceId", StringType()),
    ("referenceTime", StringType()),
    ("observations", ArrayType(_struct(("elementId", StringType()), ("value", DoubleType())))),
    ("response_id", LongType()),
    ("fetched_at", TimestampType()),
)

# One landed outlook: the values expected at a station on the coming Sundays.
OUTLOOKS = _struct(
    ("response_id", LongType()),
    ("sourceId", StringType()),
    ("issuedAt", TimestampType()),
    ("fetched_at", TimestampType()),
    ("weeks", ArrayType(_struct(("sunday", DateType()), ("elementId", StringType()), ("value", DoubleType()), ("unit", StringType())))),
)

# Landed table name -> declared schema.
LANDED = {
    "farm_week_responses": WEEK_PAGES,
    "farm_reports": REPORT_RESPONSES,
    "weather_stations": STATIONS,
    "series_catalog": SERIES_CATALOG,
    "weather_readings": WEATHER_ENTRIES,
    "weather_outlooks": OUTLOOKS,
}
