"""Names of weather series and their chart labels, as native string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _replace(c: Column, search: str, replacement: str = "") -> Column:
    return F.replace(c, F.lit(search), F.lit(replacement))


def station_of(source_id) -> Column:
    """Station id of a source: the part of ``sourceId`` before the first colon."""
    return F.substring_index(_col(source_id), ":", 1)


def sensor_of(source_id) -> Column:
    """Sensor number of a source: the integer after the first colon (null if absent)."""
    return F.get(F.split(_col(source_id), ":", 2), F.lit(1)).try_cast("int")


def series_name(element_id, source_id) -> Column:
    """Column name of a weather series.

    Joins element and source with ``_``, then in this order removes ``:0``,
    maps ``(`` to ``_``, ``)P`` to ``_P``, ``)p`` to ``_p``, removes ``)``,
    maps spaces to ``_`` and lower-cases.  Only the ``:0`` sensor suffix is
    removed; ``:1`` stays in the name.
    """
    name = F.concat_ws("_", _col(element_id), _col(source_id))
    name = _replace(name, ":0")
    name = _replace(name, "(", "_")
    name = _replace(name, ")P", "_P")
    name = _replace(name, ")p", "_p")
    name = _replace(name, ")")
    name = _replace(name, " ", "_")
    return F.lower(name)


def measure_label(series) -> Column:
    """Readable chart label of a weather series name.

    Cuts the last ``_`` part (the station), removes ``sum_``, ``_amount`` and
    ``_p1d`` (unit tokens), then turns ``_`` into spaces:
    ``sum_precipitation_amount_p1d_sn1`` gives ``precipitation``.
    """
    label = F.regexp_replace(_col(series), "_[^_]*$", "")
    for token in ("sum_", "_amount", "_p1d"):
        label = _replace(label, token)
    return _replace(label, "_", " ")


def report_measure_label(name) -> Column:
    """Readable label of a site measure: removes ``sum``, ``amount`` and ``p1d``, ``_`` to space."""
    label = _col(name)
    for token in ("sum", "amount", "p1d"):
        label = _replace(label, token)
    return _replace(label, "_", " ")
