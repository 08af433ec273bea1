"""Weekly alignment of irregular readings: duplicate means, point samples on Sundays, weekly means.

The weekly sample of a series at Sunday ``s`` is the latest reading at or
before ``s`` 00:00 UTC (however old), after duplicate readings of one time
are averaged and a null reading takes the next later non-null value.

A series' readings are never gathered in one task.  Readings are first
reduced (with map-side partial aggregation) to one row per series and
Sunday-week bucket ``(s - 7 days, s]``: the bucket's last reading and its
first non-null reading.  A Sunday's answer depends only on those summaries:
the last reading of the latest non-empty bucket at or before ``s``, and, if
that reading is null, the first non-null reading of any later bucket.  The
window that combines them runs over weekly rows, so a series that reports by
the minute costs no more there than one that reports daily.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.calendar import sunday_on_or_after, sunday_sample_week, sundays_between, utc_day


def mean_duplicates(readings: DataFrame, keys: Sequence[str], time_col: str = "referenceTime",
                    value: str = "value") -> DataFrame:
    """One row per series and time: the mean of its non-null values (null if none) and the row count."""
    return readings.groupBy(*keys, time_col).agg(
        F.avg(value).alias(value), F.count(F.lit(1)).alias("readings"))


def sunday_grid(series: DataFrame, keys: Sequence[str], start, end) -> DataFrame:
    """Every Sunday ``start <= d <= end`` for every distinct series key."""
    start, end = F.lit(start).cast("date"), F.lit(end).cast("date")
    return series.select(*keys).distinct().select(*keys, F.explode(sundays_between(start, end)).alias("timestamp"))


def sample_weekly(deduped: DataFrame, keys: Sequence[str], start, end, time_col: str = "referenceTime",
                  value: str = "value", drop_empty: bool = True) -> DataFrame:
    """Point-samples each series on every Sunday from ``start`` to ``end`` (DATEs, inclusive).

    ``deduped`` holds one row per series and time (see :func:`mean_duplicates`).
    Returns ``keys + [timestamp, value]``, one row per series and Sunday;
    with ``drop_empty`` series that are null in every week are left out.

    Per series, the non-empty week buckets ``b_0 < b_1 < ...`` are summarised
    by their last reading and their first non-null reading.  Every Sunday
    ``s`` with ``b_i <= s < b_(i+1)`` sees ``b_i``'s last reading, or, when
    that is null, the first non-null reading of the buckets after ``b_i``.
    Sundays before ``b_0`` see nothing.  Both quantities are running windows
    over the bucket rows, and the Sundays are generated from each bucket's
    span, so the grid needs no second pass over the readings.
    """
    return sample_buckets(week_buckets(deduped, keys, time_col, value), keys, start, end, value, drop_empty)


def week_buckets(deduped: DataFrame, keys: Sequence[str], time_col: str = "referenceTime",
                 value: str = "value") -> DataFrame:
    """Per series and Sunday-week bucket ``(s - 7 days, s]``: its last reading and first non-null reading."""
    return deduped.groupBy(*keys, sunday_sample_week(F.col(time_col)).alias("week")).agg(
        F.max_by(F.col(value), F.col(time_col)).alias("last_value"),
        F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(time_col))).alias("first_value"),
    )


def week_buckets_from_readings(readings: DataFrame, keys: Sequence[str], time_col: str = "referenceTime",
                               value: str = "value") -> DataFrame:
    """Per series and week bucket, straight from raw readings (duplicates allowed): the mean of
    the non-null readings at the bucket's last time, and at its first time holding a non-null value.

    Gives the same buckets as :func:`mean_duplicates` followed by
    :func:`week_buckets`, without shuffling every reading: the rows at the
    last (and first non-null) time are picked with ``rank() == 1`` windows,
    which Spark evaluates with a map-side group limit, so each task ships only
    the rows at its own latest (or earliest non-null) time of each series
    and week.  All duplicates at that time survive the limit (ties share a
    rank), so they are still averaged together.
    """
    keys = list(keys)
    rows = readings.withColumn("week", sunday_sample_week(F.col(time_col)))
    bucket = Window.partitionBy(*keys, "week")
    last = (rows.withColumn("_rank", F.rank().over(bucket.orderBy(F.col(time_col).desc())))
            .where(F.col("_rank") == 1)
            .groupBy(*keys, "week").agg(F.avg(value).alias("last_value")))
    first = (rows.where(F.col(value).isNotNull())
             .withColumn("_rank", F.rank().over(bucket.orderBy(F.col(time_col).asc())))
             .where(F.col("_rank") == 1)
             .groupBy(*keys, "week").agg(F.avg(value).alias("first_value")))
    return last.join(first, [*keys, "week"], "left")


def sample_buckets(buckets: DataFrame, keys: Sequence[str], start, end, value: str = "value",
                   drop_empty: bool = True) -> DataFrame:
    """Sunday samples from week buckets (``keys, week, last_value, first_value``); see :func:`sample_weekly`."""
    keys = list(keys)
    first_sunday = sunday_on_or_after(F.lit(start).cast("date"))
    last_sunday = F.date_sub(sunday_on_or_after(F.date_add(F.lit(end).cast("date"), 1)), 7)
    series = Window.partitionBy(*keys)
    ascending = series.orderBy("week")
    later = series.orderBy(F.col("week").desc()).rowsBetween(Window.unboundedPreceding, -1)
    spans = buckets.withColumns({
        "_prev": F.lag("week").over(ascending),
        "_next": F.lead("week").over(ascending),
        "_later": F.last("first_value", ignorenulls=True).over(later),
    }).withColumn("_sample", F.coalesce(F.col("last_value"), F.col("_later")))
    # Sundays this bucket answers: from it to the day before the next bucket, clipped to the grid.
    lo = F.greatest(F.col("week"), first_sunday)
    hi = F.least(F.coalesce(F.date_sub(F.col("_next"), 7), last_sunday), last_sunday)
    answered = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS")))
    # The first bucket also stands for the empty Sundays before it.
    lead_hi = F.least(F.date_sub(F.col("week"), 7), last_sunday)
    leading = F.when(F.col("_prev").isNull() & (first_sunday <= lead_hi),
                     F.sequence(first_sunday, lead_hi, F.expr("INTERVAL 7 DAYS")))
    if drop_empty:
        useful = F.max(F.when(F.col("_sample").isNotNull() & (lo <= hi), 1)).over(series)
        spans = spans.withColumn("_useful", useful).where(F.col("_useful").isNotNull())
    empty = F.lit(None).cast("double")
    pairs = F.concat(
        F.transform(F.coalesce(leading, F.array().cast("array<date>")),
                    lambda d: F.struct(d.alias("timestamp"), empty.alias(value))),
        F.transform(F.coalesce(answered, F.array().cast("array<date>")),
                    lambda d: F.struct(d.alias("timestamp"), F.col("_sample").alias(value))),
    )
    return spans.select(*keys, F.inline(pairs))


def week_ending(time_col: str) -> Column:
    """The Sunday (a DATE) that ends the Monday-to-Sunday UTC week of an instant."""
    return sunday_on_or_after(utc_day(F.col(time_col)))


def weekly_mean(deduped: DataFrame, keys: Sequence[str], time_col: str = "referenceTime",
                value: str = "value", week: str | None = None) -> DataFrame:
    """True mean per Monday-to-Sunday UTC week, labelled by the Sunday's DATE.

    ``readings`` counts the distinct times (rows of ``deduped``) in the week.
    ``week`` names a column that already holds :func:`week_ending`; rows
    partitioned by it are not shuffled again.
    """
    label = F.col(week) if week else week_ending(time_col)
    return deduped.groupBy(*keys, label.alias("timestamp")).agg(
        F.avg(value).alias(value), F.count(F.lit(1)).alias("readings"))
