"""Date and time keys, calendar attributes and day lags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def time_key(c: Column | str) -> Column:
    """Minute of a timestamp as 'HH:mm:00' text."""
    return F.date_format(_col(c), "HH:mm:'00'")


def date_time_keys(c: Column | str, role: str) -> list[Column]:
    """``<role>_date_key`` (calendar date) and ``<role>_time_key`` ('HH:mm:00') of a timestamp."""
    return [date_key(c).alias(f"{role}_date_key"), time_key(c).alias(f"{role}_time_key")]


def week_mode1(d: Column | str) -> Column:
    """Week of the year 0-53, weeks starting on Monday, counted within the date's own year;
    week 1 is the first week with four or more days in the year (MySQL's WEEK(d, 1))."""
    d = _col(d)
    jan1_weekday = F.weekday(F.trunc(d, "year"))  # 0 = Monday
    return (
        F.floor((F.dayofyear(d) - 1 + jan1_weekday) / 7)
        + F.when(jan1_weekday <= 3, 1).otherwise(0)
    ).cast("int")


def calendar_attributes(d: Column | str) -> list[Column]:
    """Day, month, month name, year, weekday (Monday = 0), day name, week and quarter."""
    d = _col(d)
    return [
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.year(d).alias("year"),
        F.weekday(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        week_mode1(d).alias("week"),
        F.quarter(d).alias("quarter"),
    ]


def period_of_day(hour: Column | str) -> Column:
    """5-11 morning, 12-17 afternoon, 18-21 evening, otherwise night."""
    h = _col(hour)
    return (
        F.when(h.between(5, 11), "morning")
        .when(h.between(12, 17), "afternoon")
        .when(h.between(18, 21), "evening")
        .otherwise("night")
    )


def time_attributes(minute_of_day: Column | str) -> list[Column]:
    """Hour, minute and period of day of a minute number 0-1439."""
    m = _col(minute_of_day)
    hour = (m / 60).cast("int")
    return [hour.alias("hour"), (m % 60).cast("int").alias("minute"),
            period_of_day(hour).alias("period_of_day")]


def milestone_lags(milestones: dict[str, Column],
                   overrides: dict[str, tuple[str, str]] | None = None) -> list[Column]:
    """Signed calendar-day differences for every ordered pair of milestones.

    ``milestones`` maps names to timestamp columns in chronological order; the lag of (a, b) is
    named ``<a>_<b>_lag`` and counts midnights crossed from a to b.  ``overrides`` maps a lag name
    to the pair of milestones it is computed from instead.
    """
    names = list(milestones)
    overrides = overrides or {}
    out = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            name = f"{a}_{b}_lag"
            x, y = overrides.get(name, (a, b))
            out.append(F.datediff(F.to_date(milestones[y]), F.to_date(milestones[x])).alias(name))
    return out
