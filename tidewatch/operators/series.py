"""Per-series window operators: positions, back-fill, lags, hold-out split, recent rows.

Series here are weekly (one row per key and week after de-duplication), so a
window partition holds at most one row per week of the period however much
raw data a key has: a hot site or station does not make a large partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import comb
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _window(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def positions(df: DataFrame, keys: Sequence[str], order_col: str, name: str = "position") -> DataFrame:
    """Adds the 0-based rank of ``order_col`` within each key (ties share no rank)."""
    w = _window(keys).orderBy(F.col(order_col))
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def backfill(df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]) -> DataFrame:
    """A null takes the next later non-null value of its series; trailing nulls stay.

    Uses a running frame over descending time, which Spark evaluates in one
    pass (a frame ending at ``unboundedFollowing`` would be recomputed per row).
    """
    w = _window(keys).orderBy(F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in columns})


def lag_features(df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str],
                 lags: int = 6) -> DataFrame:
    """Adds ``{c}_lag1`` ... ``{c}_lag{lags}`` by row offset, keeping the original column."""
    w = _window(keys).orderBy(F.col(order_col))
    return df.withColumns({f"{c}_lag{n}": F.lag(F.col(c), n).over(w) for c in columns for n in range(1, lags + 1)})


def difference_weights(times: int) -> list[int]:
    """Weights of a value and the ``times`` before it in their difference taken ``times`` times."""
    return [(-1) ** i * comb(times, i) for i in range(times + 1)]


def differences(df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str], times: int) -> DataFrame:
    """Adds ``{c}_diff``, the difference of ``c`` taken ``times`` times; null in the first ``times`` rows of a series."""
    w = _window(keys).orderBy(F.col(order_col))
    parts = {c: [F.lit(weight) * F.lag(F.col(c), i).over(w) for i, weight in enumerate(difference_weights(times))] for c in columns}
    return df.withColumns({f"{c}_diff": reduce(add, terms) for c, terms in parts.items()})


def holdout_split(df: DataFrame, keys: Sequence[str], order_col: str, horizon: int = 8,
                  name: str = "split") -> DataFrame:
    """Marks the last ``horizon`` rows of each key ``test`` and the rest ``train``."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    w = _window(keys).orderBy(F.col(order_col).desc())
    return df.withColumn(name, F.when(F.row_number().over(w) <= horizon, "test").otherwise("train"))


def recent_rows(df: DataFrame, keys: Sequence[str], order_col: str, n: int) -> DataFrame:
    """The last ``n`` rows of each key by ``order_col`` (all rows when it has fewer)."""
    w = _window(keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")
