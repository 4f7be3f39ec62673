"""Airing kernels: who viewed each programme, break and spot, and for how long.

The interval join between viewing runs and airings is an equi-join on
``(media_id, hour bucket)`` followed by an overlap test. Both sides are cut
into the clock hours they touch, and a pair is kept only in the bucket where
its overlap starts, so it is counted once without any nested-loop join.

The total TV audience during an airing (for share) is computed from the
audience step function of each research date instead of joining every
viewer with every airing of every channel: viewing runs become +weight and
-weight events, the events are summed per second, and a running integral
over the seconds of a date gives the weighted seconds between any two
instants. A date has at most 86,400 distinct seconds, so the per-date window
stays small however many people are measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiora.functions.timecodes import epoch_seconds, research_date_of

BUCKET_SECONDS = 3600


def airing_intervals(airings: DataFrame) -> DataFrame:
    """Airings with epoch-second bounds, duration and research date (``adate``)."""
    start_s = epoch_seconds("start_ts")
    end_s = epoch_seconds("end_ts")
    return airings.select(
        "*",
        start_s.alias("a_start"),
        end_s.alias("a_end"),
        (end_s - start_s).cast("long").alias("duration"),
        research_date_of(start_s).alias("adate"),
    )


def _buckets(start: str, end: str) -> F.Column:
    return F.explode(
        F.sequence(F.floor(F.col(start) / BUCKET_SECONDS), F.floor((F.col(end) - 1) / BUCKET_SECONDS))
    )


def intersections(
    runs: DataFrame,
    spans: DataFrame,
    span_key: str,
    by: str = "media_id",
    keep: tuple[str, ...] = (),
    keep_of_span: tuple[str, ...] = (),
) -> DataFrame:
    """The part of each run inside each span: ``<span_key>, resp_id, *keep, *keep_of_span, start_s, end_s``.

    ``runs``: ``resp_id, <by>, start_s, end_s`` and the ``keep`` columns.
    ``spans``: ``<span_key>, <by>, a_start, a_end`` and the ``keep_of_span`` columns. The
    broadcast log grows with channels and dates, not with people, so it goes to
    the runs, which stay where they are.
    """
    r = runs.select("resp_id", by, "start_s", "end_s", *keep).withColumn("bucket", _buckets("start_s", "end_s"))
    a = spans.select(span_key, by, "a_start", "a_end", *keep_of_span).withColumn("bucket", _buckets("a_start", "a_end"))
    j = r.join(F.broadcast(a), on=[by, "bucket"], how="inner")
    lo = F.greatest(F.col("start_s"), F.col("a_start"))
    hi = F.least(F.col("end_s"), F.col("a_end"))
    inside = (hi > lo) & (F.floor(lo / BUCKET_SECONDS) == F.col("bucket"))
    return j.where(inside).select(span_key, "resp_id", *keep, *keep_of_span, lo.alias("start_s"), hi.alias("end_s"))


def weighted_seconds_between(weighted_runs: DataFrame, spans: DataFrame, span_key: str) -> DataFrame:
    """For each span, the sum over people of weight times seconds of their runs inside it (``total``).

    ``weighted_runs``: ``date, start_s, end_s, weight`` with runs disjoint per
    person; ``spans``: ``<span_key>, adate, a_start, a_end``, each span inside
    the research date ``adate``.
    """
    # Each run gives +weight at its start and -weight at its end; each span marks its two ends.
    deltas = weighted_runs.select(
        "date",
        F.explode(F.array(
            F.struct(F.col("start_s").alias("t"), F.col("weight").alias("delta")),
            F.struct(F.col("end_s").alias("t"), (-F.col("weight")).alias("delta")),
        )).alias("ev"),
    ).select("date", "ev.t", "ev.delta")
    ends = spans.select(
        span_key,
        F.col("adate").alias("date"),
        F.explode(F.array(
            F.struct(F.col("a_start").alias("t"), F.lit(-1.0).alias("sign")),
            F.struct(F.col("a_end").alias("t"), F.lit(1.0).alias("sign")),
        )).alias("ev"),
    ).select(span_key, "date", "ev.t", "ev.sign")
    marks = ends.select("date", "t").withColumn("delta", F.lit(0.0))
    events = deltas.unionByName(marks).groupBy("date", "t").agg(F.sum("delta").alias("delta"))
    order = Window.partitionBy("date").orderBy("t")
    level = F.sum("delta").over(order.rowsBetween(Window.unboundedPreceding, 0))
    stepped = events.withColumn("level", level)
    area = F.lag("level").over(order) * (F.col("t") - F.lag("t").over(order))
    integral = stepped.withColumn("_area", F.coalesce(area, F.lit(0.0))).withColumn(
        "cum", F.sum("_area").over(order.rowsBetween(Window.unboundedPreceding, 0))
    ).select("date", "t", "cum")
    # The integral is read once: each span takes cum(end) - cum(start).
    return ends.join(integral, on=["date", "t"], how="left").groupBy(span_key).agg(
        F.sum(F.col("sign") * F.col("cum")).alias("total")
    )


def product_rows(spots: DataFrame) -> DataFrame:
    """One row per advertised product of each spot, element i of the four lists at ``position`` i + 1.

    A missing list leaves its values null at every position; a spot whose
    lists are all null or empty gives no rows.
    """
    empty = F.array().cast("array<string>")
    zipped = F.arrays_zip(
        *[F.coalesce(F.col(c), empty).alias(c) for c in ("advertisers", "brands", "products", "categories")]
    )
    return spots.select("airing_id", "media_id", "start_ts", F.posexplode(zipped).alias("pos", "p")).select(
        "airing_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("p.advertisers").alias("advertiser"),
        F.col("p.brands").alias("brand"),
        F.col("p.products").alias("product"),
        F.col("p.categories").alias("category"),
        "media_id",
        "start_ts",
    )


def spot_advertisers(spots: DataFrame) -> DataFrame:
    """(advertiser, airing_id): each advertiser once per spot that lists it."""
    return spots.select("airing_id", F.explode(F.array_distinct("advertisers")).alias("advertiser")).where(
        F.col("advertiser").isNotNull()
    )
