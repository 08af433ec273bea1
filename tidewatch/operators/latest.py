"""Resolving re-landed and revised records to their current version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    Written as a grouped ``max`` over a struct whose leading fields are the
    ordering columns (the remaining fields break exact ties, so the result is
    deterministic).  Unlike a ``row_number`` window this aggregates partially
    before the shuffle, so repeated landings of a hot key collapse on the map
    side instead of travelling to one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order_by, *rest]]).select(*df.columns)
