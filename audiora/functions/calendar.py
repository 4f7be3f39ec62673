"""Calendar slices of research dates: weeks, months, weekdays, day types."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_weekday(date: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    date = F.col(date) if isinstance(date, str) else date
    return (F.weekday(date) + 1).cast("int")


def week_monday(date: Column | str) -> Column:
    """The Monday of the Monday-to-Sunday week holding the date."""
    date = F.col(date) if isinstance(date, str) else date
    return F.date_trunc("week", date).cast("date")


def month_start(date: Column | str) -> Column:
    date = F.col(date) if isinstance(date, str) else date
    return F.trunc(date, "month")


def day_type(date: Column | str) -> Column:
    """'weekday' for Monday to Friday, 'weekend' for Saturday and Sunday."""
    return F.when(iso_weekday(date) <= 5, F.lit("weekday")).otherwise(F.lit("weekend"))


def ddmmyyyy(date: Column | str) -> Column:
    date = F.col(date) if isinstance(date, str) else date
    return F.date_format(date, "dd.MM.yyyy")


def date_range(first: dt.date, last: dt.date) -> list[dt.date]:
    """Inclusive list of calendar dates; request parameters, not data."""
    days = (last - first).days
    return [first + dt.timedelta(days=i) for i in range(days + 1)]


def middle_date(dates: Iterable[dt.date]) -> dt.date:
    """The middle date of a set of dates; for an even count, the earlier of the two."""
    ordered = sorted(set(dates))
    return ordered[(len(ordered) - 1) // 2]


def united(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges [start, stop) merged where they overlap or touch, in order; request parameters, not data."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], stop))
        elif start < stop:
            out.append((start, stop))
    return out


def united_dates(ranges: Iterable[tuple[dt.date, dt.date]]) -> list[tuple[dt.date, dt.date]]:
    """Inclusive date ranges merged where they overlap or touch."""
    merged = united((first.toordinal(), last.toordinal() + 1) for first, last in ranges)
    return [(dt.date.fromordinal(start), dt.date.fromordinal(stop - 1)) for start, stop in merged]


def months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of the months from ``first`` to ``last`` inclusive."""
    out = []
    year, month = first.year, first.month
    while (year, month) <= (last.year, last.month):
        out.append(dt.date(year, month, 1))
        month += 1
        if month == 13:
            year, month = year + 1, 1
    return out


def add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)
