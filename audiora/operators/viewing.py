"""Counted viewing: the interval kernel under every TV and web statistic.

A session counts when it ends after it starts and names a medium of the
catalogue. It is cut at 05:00 into research dates; a person's viewing of a
medium on a date is the union of their session pieces, so overlaps and
repeated rows count once. Viewing counts only on dates where the person has a
panel row, with that row's weight and demography.

Instants are whole epoch seconds (``start_s``, ``end_s``). Every window here
is partitioned by person (and medium and date), so a channel holding a large
share of all rows is still spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiora.functions.timecodes import (
    DAY_SECONDS,
    DAY_START_SECONDS,
    day_origin,
    epoch_seconds,
    ntz_literal,
    research_date_of,
)


def period_bounds(first: dt.date, last: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """First and last instants (as datetimes) of a range of research dates."""
    start = dt.datetime.combine(first, dt.time(5, 0))
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(5, 0))
    return start, end


def media_of_kind(catalog: DataFrame, kind: str | None) -> DataFrame:
    """Media ids of one kind; the catalogue holds each media_id once."""
    media = catalog if kind is None else catalog.where(F.col("kind") == kind)
    return media.select("media_id")


def valid_sessions(
    sessions: DataFrame,
    catalog: DataFrame,
    kind: str | None = "tv",
    first: dt.date | None = None,
    last: dt.date | None = None,
    extra: list[str] | None = None,
) -> DataFrame:
    """Non-void sessions of media of ``kind`` as ``resp_id, media_id, start_s, end_s, *extra``.

    With a period, sessions that cannot overlap it are dropped by filters the
    Parquet scan applies itself. The catalogue is a small dimension; Spark
    broadcasts it when its size is under the broadcast threshold.
    """
    rows = sessions.where(F.col("end_ts").isNotNull() & (F.col("end_ts") > F.col("start_ts")))
    if first is not None and last is not None:
        lo, hi = period_bounds(first, last)
        rows = rows.where((F.col("end_ts") > ntz_literal(lo)) & (F.col("start_ts") < ntz_literal(hi)))
    rows = rows.join(media_of_kind(catalog, kind), on="media_id", how="left_semi")
    return rows.select(
        "resp_id",
        "media_id",
        epoch_seconds("start_ts").alias("start_s"),
        epoch_seconds("end_ts").alias("end_s"),
        *(extra or []),
    )


def split_research_days(rows: DataFrame, start: str = "start_s", end: str = "end_s") -> DataFrame:
    """Cut intervals at 05:00 into one piece per research date (column ``date``)."""
    first_day = F.unix_date(research_date_of(F.col(start)))
    last_day = F.unix_date(research_date_of(F.col(end) - 1))
    exploded = rows.withColumn("_day", F.explode(F.sequence(first_day, last_day)))
    day_start = F.col("_day").cast("long") * DAY_SECONDS + DAY_START_SECONDS
    others = [c for c in rows.columns if c not in (start, end)]
    return exploded.select(
        *others,
        F.greatest(F.col(start), day_start).alias(start),
        F.least(F.col(end), day_start + DAY_SECONDS).alias(end),
        F.date_from_unix_date(F.col("_day")).alias("date"),
    )


def in_dates(rows: DataFrame, first: dt.date, last: dt.date, column: str = "date") -> DataFrame:
    return rows.where(F.col(column).between(F.lit(first), F.lit(last)))


def union_runs(
    pieces: DataFrame, keys: list[str], start: str = "start_s", end: str = "end_s", parts: int | None = None
) -> DataFrame:
    """Merge overlapping or touching intervals of each key into maximal runs.

    Gaps and islands: a piece opens a new run when it starts after every
    earlier piece of its key has ended, so a run ends with the latest end
    before the next opening. One sort per key does all of it. Keys with a
    person are dealt out by person once, into ``parts`` (if not given, as many
    as the session sets for shuffles); the caller's sums per person use that
    partitioning.
    """
    pieces = pieces.select(*keys, start, end)
    if "resp_id" in keys:
        # With a number of its own this shuffle keeps its parts, so a task holds few people however much they viewed.
        pieces = pieces.repartition(parts or int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")), "resp_id")
    of_key = Window.partitionBy(*keys)
    order = of_key.orderBy(start, end)
    ended = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    last_end = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    pieces = pieces.select(*keys, start, ended.alias("_ended"), last_end.alias("_last_end"))
    openings = pieces.where(F.col("_ended").isNull() | (F.col(start) > F.col("_ended")))
    run_end = F.coalesce(F.lead("_ended").over(of_key.orderBy(start)), "_last_end")
    return openings.select(*keys, start, run_end.alias(end))


def clipped_seconds(start: Column, end: Column, lo: Column, hi: Column) -> Column:
    """Length of [start, end) inside [lo, hi), never negative."""
    return F.greatest(F.lit(0).cast("long"), F.least(end, hi) - F.greatest(start, lo))


def band_window(date: str | Column, lo_clock: int | Column, hi_clock: int | Column) -> tuple[Column, Column]:
    """Epoch seconds of a clock band [lo, hi) on a research date."""
    origin = day_origin(date)
    lo = lo_clock if isinstance(lo_clock, Column) else F.lit(int(lo_clock))
    hi = hi_clock if isinstance(hi_clock, Column) else F.lit(int(hi_clock))
    return origin + lo.cast("long"), origin + hi.cast("long")


def band_seconds(
    runs: DataFrame, keys: list[str], lo_clock: int | Column, hi_clock: int | Column, keep_zero: bool = False
) -> DataFrame:
    """Seconds of each key's runs inside the band of its date, summed per key (``secs``).

    Runs of one key are disjoint, so the clipped lengths add up to the
    clipped union. ``keys`` must include ``date``.
    """
    lo, hi = band_window(F.col("date"), lo_clock, hi_clock)
    clipped = runs.withColumn("_s", clipped_seconds(F.col("start_s"), F.col("end_s"), lo, hi))
    if not keep_zero:
        clipped = clipped.where(F.col("_s") > 0)
    return clipped.groupBy(*keys).agg(F.sum("_s").alias("secs"))


def clip_runs(runs: DataFrame, lo_clock: int | Column, hi_clock: int | Column) -> DataFrame:
    """Runs cut to the band of their date; empty pieces dropped."""
    lo, hi = band_window(F.col("date"), lo_clock, hi_clock)
    return (
        runs.withColumn("start_s", F.greatest(F.col("start_s"), lo))
        .withColumn("end_s", F.least(F.col("end_s"), hi))
        .where(F.col("end_s") > F.col("start_s"))
    )


def hour_pieces(runs: DataFrame, first_hour: int = 5, last_hour: int = 28) -> DataFrame:
    """Cut runs into clock hours of the research day (``hour`` 5 to 28) with ``secs`` in each."""
    origin = day_origin(F.col("date"))
    h0 = F.floor((F.col("start_s") - origin) / 3600).cast("int")
    h1 = F.floor((F.col("end_s") - 1 - origin) / 3600).cast("int")
    exploded = runs.withColumn("hour", F.explode(F.sequence(h0, h1)))
    lo = origin + F.col("hour").cast("long") * 3600
    return exploded.withColumn(
        "secs", clipped_seconds(F.col("start_s"), F.col("end_s"), lo, lo + 3600)
    ).where(F.col("hour").between(first_hour, last_hour) & (F.col("secs") > 0))


def counted_runs(
    sessions: DataFrame,
    catalog: DataFrame,
    first: dt.date,
    last: dt.date,
    kind: str | None = "tv",
    by_media: bool = True,
    band: tuple[int | Column, int | Column] | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Union runs per person, medium (unless ``by_media`` is off) and research date of the period.

    With a band, viewing is cut to it before it is dealt out and sorted.
    """
    pieces = in_dates(split_research_days(valid_sessions(sessions, catalog, kind, first, last)), first, last)
    if band is not None:
        pieces = clip_runs(pieces, *band)
    keys = ["resp_id", "media_id", "date"] if by_media else ["resp_id", "date"]
    if not by_media:
        pieces = pieces.drop("media_id")
    return union_runs(pieces, keys, parts=parts)


def viewing_places() -> dict[str, Column]:
    """Places of viewing, the last of which is the total."""
    return {"home": F.col("location") == 1, "out_of_home": F.col("location") == 2, "any": F.lit(True)}
