"""Calendar features of a date column, all JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(date: Column | str) -> Column:
    """Monday 0 to Sunday 6.  ``F.dayofweek`` would give Sunday 1 instead."""
    return F.weekday(date)


def month_of(date: Column | str) -> Column:
    """Calendar month, 1 to 12."""
    return F.month(date)


def iso_week(date: Column | str) -> Column:
    """ISO-8601 week: weeks start on Monday, week 1 holds the first Thursday."""
    return F.weekofyear(date)


def sunday_flag(date: Column | str) -> Column:
    """1 on Sundays, 0 on other days: the holiday flag of the demand feed."""
    return (F.weekday(date) == 6).cast("int")
