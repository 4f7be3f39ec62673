"""Research-day clock.

Audience research days run from 05:00 to 05:00 the next calendar day, and
clock times are written on that day from 05:00:00 to 28:59:59. Instants are
handled as whole epoch seconds (``long``) so interval arithmetic stays exact
and independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
# The research day starts at 05:00 on its calendar date.
DAY_START_SECONDS = 5 * 3600


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; built from text so no time zone of the session or process enters."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _epoch_ntz() -> Column:
    return ntz_literal(dt.datetime(1970, 1, 1))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a timestamp without zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", _epoch_ntz(), ts.cast("timestamp_ntz"))


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Inverse of :func:`epoch_seconds`, as ``timestamp_ntz``."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def research_date_of(seconds: Column | str) -> Column:
    """Research date of an epoch-second instant: its date 5 hours earlier."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor((seconds - DAY_START_SECONDS) / DAY_SECONDS).cast("int"))


def research_date_of_ts(ts: Column | str) -> Column:
    return research_date_of(epoch_seconds(ts))


def day_origin(date: Column | str) -> Column:
    """Epoch seconds of 00:00 on a date; clock ``c`` of research date ``d`` is ``day_origin(d) + c``."""
    date = F.col(date) if isinstance(date, str) else date
    return F.unix_date(date).cast("long") * DAY_SECONDS


def research_day_start(date: Column | str) -> Column:
    """Epoch seconds of 05:00 on a research date."""
    return day_origin(date) + DAY_START_SECONDS


def clock_seconds(seconds: Column | str) -> Column:
    """Seconds on the research-day clock, 18000 (05:00:00) to 104399 (28:59:59)."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return seconds - day_origin(research_date_of(seconds))


def clock_hhmmss(clock: Column | str) -> Column:
    """Clock seconds as the integer HHMMSS, e.g. 28:30:00 gives 283000."""
    clock = F.col(clock) if isinstance(clock, str) else clock
    hours = F.floor(clock / 3600)
    minutes = F.floor((clock % 3600) / 60)
    secs = clock % 60
    return (hours * 10000 + minutes * 100 + secs).cast("int")


def clock_label(clock: Column | str) -> Column:
    """Clock seconds as 'HH:MM:SS' on the research-day clock."""
    clock = F.col(clock) if isinstance(clock, str) else clock
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(clock / 3600).cast("int"),
        F.floor((clock % 3600) / 60).cast("int"),
        (clock % 60).cast("int"),
    )


def hhmmss_to_seconds(value: int) -> int:
    """An HHMMSS clock such as 190000 or 283000 as seconds after midnight of the research date."""
    hours, rest = divmod(int(value), 10000)
    minutes, secs = divmod(rest, 100)
    return hours * 3600 + minutes * 60 + secs


def clock(hours: int, minutes: int = 0, secs: int = 0) -> int:
    """Clock time as seconds after midnight of the research date (05:00 to 29:00)."""
    return hours * 3600 + minutes * 60 + secs
