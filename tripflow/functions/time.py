"""Date-time parsing for pickup times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.text import java_trim

# yyyy-MM-dd HH:mm:ss with a 4-digit year and two digits everywhere else.
DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_wall_clock(text: Column) -> Column:
    """Trimmed text with '/' read as '-', parsed as a wall-clock TIMESTAMP_NTZ.

    The shape guard rejects bare years and month-first dates; the cast rejects
    impossible dates such as 30 February or hour 25.  No time zone is applied.
    """
    cleaned = F.translate(java_trim(text), "/", "-")
    # Most text is clean already.
    return F.when(text.rlike(DATETIME_SHAPE), text.try_cast("timestamp_ntz")).when(cleaned.rlike(DATETIME_SHAPE), cleaned.try_cast("timestamp_ntz"))


def wall_clock_hour(ts: Column) -> Column:
    """Start of the hour of a TIMESTAMP_NTZ, the same in every session time zone."""
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.date_part(F.lit("SECOND"), ts))


def wall_clock_instant(ts: Column) -> Column:
    """A TIMESTAMP_NTZ as if its clock showed UTC, for event-time columns, which must be TIMESTAMP."""
    days = F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return F.timestamp_seconds(((days * 24 + F.hour(ts)) * 60 + F.minute(ts)) * 60 + F.second(ts))


def instant_wall_clock(instant: Column) -> Column:
    """The TIMESTAMP_NTZ that ``wall_clock_instant`` was made of, for whole hours."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=(F.unix_seconds(instant) / 3600).cast("int"))


def hour12(hour24: Column) -> Column:
    """Hour on a 12-hour clock, 0-11: noon and midnight are both 0."""
    return hour24 % 12
