"""Zone-less time arithmetic that never consults the session time zone.

Spark's ``timestampdiff`` and ``unix_micros`` convert a TIMESTAMP_NTZ to an
instant in the session time zone first, so a difference across a daylight
saving change is off by an hour outside UTC. Stored times here are UTC wall
clock, so differences are computed from calendar fields instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp (or date)."""
    c = _c(ts).cast("timestamp_ntz")
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    clock = (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * F.lit(MICROS_PER_SECOND)
    seconds = (F.date_part(F.lit("SECOND"), c) * F.lit(MICROS_PER_SECOND)).cast("long")
    return days * F.lit(MICROS_PER_DAY) + clock + seconds


def micros_between(start: str | Column, end: str | Column) -> Column:
    """end - start in microseconds."""
    return epoch_micros(end) - epoch_micros(start)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """end - start in (fractional) seconds."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_SECOND))
