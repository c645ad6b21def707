"""Calendar helpers built from native Spark expressions.

Every helper returns a Column, so it stays inside whole-stage codegen. Dates
derived from timestamps are UTC calendar dates computed from epoch
microseconds, which makes them independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Day/month/year text with or without zero padding and a four-digit year.
DMY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
# ISO calendar date, optionally followed by a time of day.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def date_start_timestamp(d: Column | str) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def saturday_week(d: Column | str) -> Column:
    """Latest Saturday on or before a date (weeks that start on Saturday)."""
    return F.date_sub(F.next_day(_col(d), "Sat"), 7)


def month_start(d: Column | str) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(_col(d), "month")


def parse_yyyymmdd(s: Column | str) -> Column:
    """Strict `yyyyMMdd` text to date; anything else gives NULL."""
    s = _col(s)
    return F.when(s.rlike(r"^\d{8}$"), F.try_to_date(s, "yyyyMMdd"))


def parse_dmy(s: Column | str) -> Column:
    """Day/month/year text (zero padding optional) to date; NULL otherwise."""
    s = _col(s)
    return F.when(s.rlike(DMY_PATTERN), F.try_to_date(s, "d/M/yyyy"))


def parse_iso_leading_date(s: Column | str) -> Column:
    """Calendar date of `YYYY-MM-DD` or `YYYY-MM-DDTHH:MM:SS` text; NULL otherwise.

    The time of day is validated but dropped, so no time zone is involved.
    """
    s = _col(s)
    day = F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")
    valid_time = F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull()
    return (
        F.when(s.rlike(ISO_DATE_PATTERN), day)
        .when(s.rlike(ISO_DATETIME_PATTERN) & valid_time, day)
    )


def parse_iso_utc_timestamp(s: Column | str) -> Column:
    """`YYYY-MM-DDTHH:MM:SS.mmmZ` text to a timestamp instant; NULL when unreadable."""
    return F.try_to_timestamp(_col(s), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed calendar days `later - earlier` between two dates."""
    return F.datediff(_col(later), _col(earlier))


def months_crossed(later: Column | str, earlier: Column | str) -> Column:
    """Month boundaries crossed from `earlier` to `later` (calendar months)."""
    a, b = _col(later), _col(earlier)
    return (F.year(a) * 12 + F.month(a)) - (F.year(b) * 12 + F.month(b))


def whole_elapsed_days(later: Column | str, earlier: Column | str) -> Column:
    """Whole 24-hour periods between two timestamps (floor)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("long")


def months_later(ts: Column | str, months: Column | str | int) -> Column:
    """The same day and time of day `months` calendar months later, or on that month's last day if it lacks the day."""
    ts = _col(ts)
    micros_of_day = F.unix_micros(ts) - F.unix_date(utc_date(ts)).cast("long") * F.lit(MICROS_PER_DAY)
    day = F.add_months(utc_date(ts), months)
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY) + micros_of_day)


def whole_months(later: Column | str, earlier: Column | str) -> Column:
    """Completed calendar months between two timestamps (floor, so negative when `later` comes first)."""
    a, b = _col(later), _col(earlier)
    months = months_crossed(utc_date(a), utc_date(b))
    return (months - F.when(a >= months_later(b, months), 0).otherwise(1)).cast("int")


def whole_years(later: Column | str, earlier: Column | str) -> Column:
    """Completed years between two timestamps.

    A year is complete once the same month, day and time of day is reached;
    an anniversary of 29 February falls on 28 February in common years.
    """
    a, b = _col(later), _col(earlier)
    years = F.year(utc_date(a)) - F.year(utc_date(b))
    # Anniversary of `earlier` in the year of `later`, as an instant.
    anniversary_day = F.add_months(utc_date(b), years * 12)
    micros_of_day = F.unix_micros(b) - F.unix_date(utc_date(b)).cast("long") * F.lit(MICROS_PER_DAY)
    anniversary = F.unix_date(anniversary_day).cast("long") * F.lit(MICROS_PER_DAY) + micros_of_day
    reached = F.unix_micros(a) >= anniversary
    return (years - F.when(reached, 0).otherwise(1)).cast("int")


def add_years(d: Column | str, years: int = 1) -> Column:
    """Same calendar date `years` later; 29 February becomes 28 February."""
    return F.add_months(_col(d), 12 * years)
