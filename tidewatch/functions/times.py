"""Parsing of landed ISO-8601 times into UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed times look like 2021-03-04T06:00:00.000Z, without milliseconds,
# without a zone (meaning UTC) or with an offset such as +01:00.


def parse_iso_instant(text) -> Column:
    """TIMESTAMP instant of an ISO-8601 string; a zone-less time is UTC, bad text gives null.

    The zone is made explicit before parsing, so the result does not depend
    on the session time zone.  Spark's own string-to-timestamp cast parses
    ISO-8601 (fractions and offsets included) several times faster than a
    pattern-driven parse.
    """
    text = F.col(text) if isinstance(text, str) else text
    zoned = F.when(has_zone(text), text).otherwise(F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def has_zone(text) -> Column:
    """True when an ISO-8601 time ends in ``Z`` or has an offset (``+hh:mm``, ``+hhmm`` or ``+hh``) after its date."""
    text = F.col(text) if isinstance(text, str) else text
    clock = F.substring(text, 11, 100)
    return text.endswith("Z") | clock.contains("+") | clock.contains("-")


def in_period(instant, start_micros: int, stop_micros: int) -> Column:
    """True when ``start <= instant < stop`` (epoch microseconds), null for a null instant.

    Written with a single reference to ``instant`` so that an expensive
    expression behind it (such as a parse) is evaluated once per row.
    """
    instant = F.col(instant) if isinstance(instant, str) else instant
    span = stop_micros - start_micros
    return F.floor((F.unix_micros(instant) - F.lit(start_micros)) / F.lit(span)) == 0
