"""Date keys, calendar attributes and elapsed time, computed without time zone conversion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    hour,
    lit,
    make_date,
    month,
    pmod,
    quarter,
    trunc,
    try_element_at,
    year,
)

from tillmart.functions.arithmetic import integer_divide

# English month and weekday names.
MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def date_literal(day: date | None) -> Column:
    """Create a date literal via an ISO string, because direct conversion shifts dates before the Gregorian cutover."""
    return lit(day and day.isoformat()).cast("date")


def date_key(date_col: Column | str) -> Column:
    """Convert a date or timestamp to an integer YYYYMMDD date key."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key: Column) -> Column:
    """Convert a YYYYMMDD key from :func:`date_key` back to a date."""
    return make_date(
        integer_divide(key, 10000), integer_divide(key, 100) % 100, key % 100
    )


def month_start_from_key(key: Column) -> Column:
    """Return the first day of the month for a date key."""
    return trunc(date_from_key(key), "month")


def calendar_parts(day: Column | str, week_start: str = "Monday") -> dict[str, Column]:
    """Return the calendar attributes used in reports; ``week_start`` names the weekday numbered 1."""
    weekday = F.weekday(day)
    return {
        "year": year(day).cast("smallint"),
        "quarter": quarter(day).cast("smallint"),
        "month": month(day).cast("smallint"),
        "month_name": try_element_at(lit(MONTH_NAMES), month(day)),
        "day": dayofmonth(day).cast("smallint"),
        "day_of_week": (pmod(weekday - DAY_NAMES.index(week_start), lit(7)) + 1).cast(
            "smallint"
        ),
        "day_name": try_element_at(lit(DAY_NAMES), weekday + 1),
        "is_weekend": weekday >= DAY_NAMES.index("Saturday"),
    }


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end``; the result is negative if ``end`` is an earlier day."""
    return datediff(end, start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries crossed, so 10:59:59 to 11:00:00 counts as one hour."""
    return days_between(start, end) * 24 + hour(end) - hour(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Count whole seconds between two date or ``timestamp_ntz`` values."""
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("bigint")
