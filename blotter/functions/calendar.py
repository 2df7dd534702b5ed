"""Calendar parts and names of zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names in display order, Monday first; 'Unknown' marks a missing date.
WEEKDAY_ORDER = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday", "Unknown"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, 'Unknown' when the time is NULL."""
    return F.coalesce(F.date_format(_col(ts), "EEEE"), F.lit("Unknown"))


def month_name(ts: Column | str) -> Column:
    """Three-letter English month name ('Jan' .. 'Dec')."""
    return F.date_format(_col(ts), "MMM")


def month_name_of_number(month: Column | str) -> Column:
    """Three-letter month name of a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), _col(month), F.lit(1)), "MMM")


def year_month_key(ts: Column | str) -> Column:
    """'yyyy-MM' text of a time."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_start(ts: Column | str) -> Column:
    """First day of the month of a time, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month, weekday (1 = Sunday .. 7 = Saturday), day of month, names and keys."""
    t = _col(ts)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day_of_week": F.dayofweek(t),
        "day_of_month": F.dayofmonth(t),
        "day_name": weekday_name(t),
        "month_name": month_name(t),
        "year_month": year_month_key(t),
        "month_start": month_start(t),
    }


def is_weekend(day: Column | str, weekend_days=(6, 7, 1)) -> Column:
    """True for the weekend days, by default Friday, Saturday and Sunday."""
    return F.dayofweek(_col(day)).isin(*weekend_days)


def wall_micros(ts: Column | str) -> Column:
    """Microseconds from the start of 1970 to a zone-less time, for distances between times."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))
