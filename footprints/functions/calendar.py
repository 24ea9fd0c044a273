"""Calendar columns computed from epoch seconds, independent of the session zone.

All arithmetic is on epoch seconds and dates, so a result never depends on
``spark.sql.session.timeZone`` or the machine's zone. A shift to a named zone uses
``from_utc_timestamp``, which follows that zone's daylight-saving rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Full English weekday names, Sunday first, matching day numbers 1 to 7.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Seconds from 0001-01-01 to 9999-12-31 23:59:59 UTC: the range with a calendar year.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def in_calendar_range(epoch_seconds: Column) -> Column:
    """True for epoch seconds within years 1 to 9999."""
    return epoch_seconds.between(_MIN_EPOCH, _MAX_EPOCH)


def epoch_day(epoch_seconds: Column) -> Column:
    """Whole days since 1970-01-01 (floor division, so pre-1970 times work)."""
    return ((epoch_seconds - F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int")


def epoch_date(epoch_seconds: Column) -> Column:
    """The calendar date of an epoch second count, NULL outside years 1 to 9999."""
    return F.when(in_calendar_range(epoch_seconds), F.date_from_unix_date(epoch_day(epoch_seconds)))


def utc_year(epoch_seconds: Column) -> Column:
    """UTC calendar year of epoch seconds."""
    return F.year(epoch_date(epoch_seconds))


def hour_of_day(epoch_seconds: Column) -> Column:
    """Hour 0 to 23 of epoch seconds, in the zone the seconds are counted in."""
    return (F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def day_number(date: Column) -> Column:
    """1 for Sunday up to 7 for Saturday."""
    return F.dayofweek(date)


def day_name(day_no: Column) -> Column:
    """Full English weekday name of a day number (1 = Sunday)."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), day_no)


def hour_label(hour_no: Column) -> Column:
    """12-hour clock label: '12 AM', '1 AM', ... '11 AM', '12 PM', '1 PM', ... '11 PM'."""
    twelve = F.when(F.pmod(hour_no, F.lit(12)) == 0, F.lit(12)).otherwise(F.pmod(hour_no, F.lit(12)))
    return F.concat(twelve.cast("string"), F.when(hour_no < 12, F.lit(" AM")).otherwise(F.lit(" PM")))


def local_epoch_seconds(epoch_seconds: Column, zone: str) -> Column:
    """Wall-clock seconds in ``zone`` for a UTC epoch (daylight saving included)."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone))
