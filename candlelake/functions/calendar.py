"""UTC calendar fields from epoch milliseconds, independent of any time zone.

Dates come from integer arithmetic on the epoch value rather than from a
timestamp conversion, so neither the session nor the machine time zone can
shift a candle into another day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_DAY = 86_400_000

# Epoch days of 0001-01-01 and 9999-12-31, the range of a DATE.
MIN_EPOCH_DAY = -719_162
MAX_EPOCH_DAY = 2_932_896


def epoch_day(millis: Column) -> Column:
    """Whole UTC days since 1970-01-01 (floor division, exact for negatives)."""
    return (millis - F.pmod(millis, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)


def in_date_range(millis: Column) -> Column:
    day = epoch_day(millis)
    return (day >= MIN_EPOCH_DAY) & (day <= MAX_EPOCH_DAY)


def utc_date(millis: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant (null outside years 1..9999)."""
    day = epoch_day(millis)
    return F.when(in_date_range(millis), F.date_from_unix_date(day.cast("int")))


def day_start_ms(date: Column) -> Column:
    """Epoch milliseconds of midnight UTC at the start of a DATE."""
    return F.unix_date(date).cast("bigint") * F.lit(MS_PER_DAY)


def utc_instant(millis: Column) -> Column:
    return F.timestamp_millis(millis)


def iso_day(date: Column) -> Column:
    """A DATE as YYYY-MM-DD text."""
    return F.date_format(date, "yyyy-MM-dd")


def following_day(date: Column) -> Column:
    """The next calendar day (not Spark's ``next_day``, which seeks a weekday)."""
    return F.date_add(date, 1)


def parse_iso_day(text: Column) -> Column:
    """A real calendar date written exactly as YYYY-MM-DD, else null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
