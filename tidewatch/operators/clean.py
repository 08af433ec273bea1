"""Column-level cleaning: names, zero-filling, JSON encoding, narrowing, element filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Element ids holding any of these substrings are aggregates the weekly
# analysis cannot use: monthly, yearly, sub-hourly, 6/12-hour and 30-day
# aggregates, and "over_time" series.  Case-sensitive.
DENIED_ELEMENT_TOKENS = (
    "P1M", "P1Y", "PT2M", "P3M", "P6M", "PT1M", "PT10M",
    "PT12H", "PT30D", "P30D", "over_time", "PT6H",
)

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-cases every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def fill_zero(df: DataFrame, skip: Iterable[str] = ()) -> DataFrame:
    """Replaces nulls with 0 in numbers, false in booleans and the text ``0`` in strings.

    This is how unreported site values are stored: an unreported count reads
    as a real zero afterwards, which lowers means; callers who need to tell
    the two apart should read the landed entries instead.
    """
    skip = set(skip)
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in skip:
            cols.append(c)
        elif isinstance(field.dataType, _NUMERIC):
            cols.append(F.coalesce(c, F.lit(0).cast(field.dataType)).alias(field.name))
        elif isinstance(field.dataType, T.BooleanType):
            cols.append(F.coalesce(c, F.lit(False)).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit("0")).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


def json_text(c: Column) -> Column:
    """JSON text of a nested value, keeping null fields; a null value gives the text ``null``."""
    return F.coalesce(F.to_json(c, {"ignoreNullFields": "false"}), F.lit("null"))


def encode_nested(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Serialises the nested ``columns`` (where present) as JSON text; a null becomes ``null``."""
    wanted = set(columns)
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name not in wanted:
            cols.append(c)
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit("null")).alias(field.name))
        else:
            cols.append(json_text(c).alias(field.name))
    return df.select(*cols)


def replace_null_text(df: DataFrame, columns: Sequence[str], replacement: str = "0") -> DataFrame:
    """Turns cells equal to the text ``null`` into ``replacement``."""
    return df.select(
        *[F.when(F.col(c) == "null", F.lit(replacement)).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
          for c in df.columns]
    )


def narrow_numbers(df: DataFrame, int_columns: Sequence[str] = ()) -> DataFrame:
    """Stores DOUBLE columns as FLOAT and ``int_columns`` as INT, as 32-bit storage did.

    A value that does not fit fails the job instead of wrapping.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in int_columns:
            cols.append(_checked_int(c).alias(field.name))
        elif isinstance(field.dataType, T.DoubleType):
            cols.append(_checked_float(c).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


def _checked_int(c: Column) -> Column:
    # Fail instead of wrapping, whatever the session's ANSI setting.
    fits = c.isNull() | c.between(F.lit(-(2 ** 31)), F.lit(2 ** 31 - 1))
    return F.when(fits, c).otherwise(F.raise_error(F.lit("value does not fit a 32-bit integer"))).cast("int")


def _checked_float(c: Column) -> Column:
    # A finite double beyond the FLOAT range would become infinity; fail instead.
    too_big = c.isNotNull() & ~F.isnan(c) & (F.abs(c) > F.lit(3.4028234663852886e38)) & (F.abs(c) != F.lit(float("inf")))
    return F.when(too_big, F.raise_error(F.lit("value does not fit a 32-bit float"))).otherwise(c).cast("float")


def element_allowed(element: Column, denied: Sequence[str] = DENIED_ELEMENT_TOKENS) -> Column:
    """True when the element id contains none of the denied substrings (case-sensitive)."""
    if not denied:
        return F.lit(True)
    hit = None
    for token in denied:
        cond = element.contains(token)
        hit = cond if hit is None else (hit | cond)
    return ~hit


def nan_to_null(c: Column) -> Column:
    """NaN sorts above every number in Spark (so ``NaN >= 3`` is true); make it null first."""
    return F.when(~F.isnan(c), c)


_STORAGE = {
    T.ByteType: T.LongType(), T.ShortType: T.LongType(), T.IntegerType: T.LongType(), T.LongType: T.LongType(),
    T.FloatType: T.DoubleType(), T.DoubleType: T.DoubleType(), T.DecimalType: T.DoubleType(),
}
_NARROW = {T.LongType: T.IntegerType(), T.DoubleType: T.FloatType()}


def conform_types(df: DataFrame, narrow: bool = False) -> DataFrame:
    """Casts every column to one of the storage types: 64-bit integer, double, text, date or
    timestamp, boolean; anything else (lists, records, maps) becomes JSON text.

    With ``narrow`` numbers are stored in 32 bits, as the original storage did;
    a value that does not fit fails the job.
    """
    cols = []
    for field in df.schema.fields:
        c, dtype = F.col(field.name), field.dataType
        if isinstance(dtype, tuple(_STORAGE)):
            target = _STORAGE[type(dtype)]
            if narrow:
                target = _NARROW[type(target)]
            if isinstance(target, T.FloatType):
                cols.append(_checked_float(c.cast("double")).alias(field.name))
            else:
                cols.append(c.cast(target).alias(field.name))
        elif isinstance(dtype, (T.StringType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)):
            cols.append(c)
        else:
            cols.append(F.to_json(c, {"ignoreNullFields": "false"}).alias(field.name))
    return df.select(*cols)


def measures(df: DataFrame, time_col: str = "timestamp") -> list[str]:
    """The analysable columns of a table: everything except the time key and text."""
    return [f.name for f in df.schema.fields
            if f.name != time_col and not isinstance(f.dataType, (T.StringType, T.DateType, T.TimestampType))]


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Appends batches by column name, keeping duplicates and null-filling absent columns."""
    result = dfs[0]
    for df in dfs[1:]:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
