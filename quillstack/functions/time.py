"""Timestamp conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# An ISO-8601 string that names its own offset ends in Z, +HH[:]MM or, after a time, +HH.
_HAS_ZONE = r"(?i)(z|[+-]\d{2}:?\d{2}|:\d{2}(?:\.\d+)?[+-]\d{2})$"


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall-clock time (TIMESTAMP_NTZ) of an instant (TIMESTAMP)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def iso_to_utc_wall_clock(text: Column) -> Column:
    """Read an ISO-8601 string as an instant and give its UTC wall-clock time.

    Strings that carry an offset (``Z`` or ``+HH:MM``) are converted to UTC;
    strings without one are taken as UTC already. Unreadable text gives NULL.
    """
    trimmed = F.trim(text)
    return (F.when(trimmed.rlike(_HAS_ZONE), utc_wall_clock(trimmed.try_cast("timestamp")))
             .otherwise(trimmed.try_cast("timestamp_ntz")))


def utc_instant(year: int, month: int = 1, day: int = 1) -> Column:
    """The instant of 00:00 UTC on the given date."""
    return F.make_timestamp(F.lit(year), F.lit(month), F.lit(day),
                            F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
