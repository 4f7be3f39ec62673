"""Stored daily audiences of web products, and reach requests answered from them alone.

The audience of a product on a date is kept as bitmaps, one bit per person, in
buckets of 32 ids. So few bits keep a set as small as its people, also if their
ids lie far apart. The people that any group of products reached on any dates
are the union of their bitmaps, so a new request reads no sessions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiora.functions.calendar import date_range
from audiora.operators import panel as pn
from audiora.operators.frames import attach
from audiora.plans.web import WebStudy, site_groups
from audiora.session import new_run_dir
from audiora.sources.sinks import replace_partitions
from audiora.sources.tables import parts_by_person


def _place() -> tuple[Column, Column]:
    """Bucket of a person's id, and the bit inside it."""
    return F.shiftright("resp_id", 5).alias("bucket"), F.col("resp_id").bitwiseAND(31).cast("int").alias("bit")


def store_audience_sets(used: DataFrame, path: str, parts: int | None = None) -> bool:
    """Store who used what on each date (resp_id, media_id, date); sets of dates that are not brought stay as they are.

    People are dealt into ``parts``, if given, while their bits are set.
    """
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    bits = used.select("date", "media_id", *_place()).select("date", "media_id", "bucket", one.alias("bits"))
    if parts:
        bits = bits.repartition(parts, "bucket")
    people = F.unhex(F.lpad(F.hex(F.bit_or("bits")), 8, "0")).alias("people")
    sets = bits.groupBy("date", "media_id", "bucket").agg(people)
    return replace_partitions(sets.hint("rebalance", "date"), path, "date")


def reach_of_sets(sets: DataFrame, groups: DataFrame, periods: DataFrame, weights: DataFrame) -> DataFrame:
    """People and weight reached by every group of products in every period, each person once.

    ``groups`` has group_name and media_id, ``periods`` has dates (a label)
    and date, ``weights`` has resp_id and weight; groups and periods may overlap.
    """
    bits = F.conv(F.hex("people"), 16, 10).cast("long").alias("bits")
    sets = sets.select("date", "media_id", "bucket", bits).repartition(parts_by_person(sets), "bucket")
    requested = sets.join(F.broadcast(periods), on="date").join(F.broadcast(groups), on="media_id")
    merged = requested.groupBy("group_name", "dates", "bucket").agg(F.bit_or("bits").alias("bits"))
    known = weights.select(*_place(), "weight")
    reached = merged.join(known, on="bucket").where(F.getbit("bits", F.col("bit")) == 1)
    found = reached.groupBy("group_name", "dates").agg(F.count(F.lit(1)).alias("people"), F.sum("weight").alias("reach"))
    grid = attach(groups.select("group_name").distinct(), periods.select("dates").distinct())
    return grid.join(found, on=["group_name", "dates"], how="left").fillna(0, ["people", "reach"])


def request_periods(first: dt.date, last: dt.date) -> dict[str, list[dt.date]]:
    """The whole period, its weekends, and each of its weeks by their Monday."""
    days = date_range(first, last)
    periods = {"period": days, "weekends": [d for d in days if d.weekday() > 4]}
    return periods | {str(a - dt.timedelta(days=a.weekday())): date_range(a, b) for a, b in pn.week_slices(first, last)}


def audience_sets(
    spark: SparkSession,
    root: str,
    names: Sequence[str] = ("portals", "portals_sites"),
    periods: Mapping[str, Sequence[dt.date]] | None = None,
) -> DataFrame:
    """Store every web product's daily audience, then answer reach requests for site groups and holdings from the sets."""
    study = WebStudy(spark, root)
    path = f"{new_run_dir(spark, 'audience-sets')}/days"
    store_audience_sets(study.pieces().select("resp_id", "media_id", "date"), path, study.t.person_parts)
    products = study.products()
    chosen = {name: rule for name, rule in site_groups().items() if name in names}
    groups = pn.with_targets(products, chosen, "group_name").select("group_name", "media_id")
    groups = groups.unionByName(products.select(F.concat(F.lit("holding:"), F.col("holding_id")).alias("group_name"), "media_id"))
    periods = request_periods(study.first, study.last) if periods is None else periods
    dates = spark.createDataFrame([(name, day) for name, days in periods.items() for day in days], "dates string, date date")
    weights = study.base_rows().select("resp_id", "weight")
    sets = spark.read.schema("media_id long, bucket long, people binary, date date").parquet(path)
    return reach_of_sets(sets, groups, dates, weights).select("group_name", "dates", "people", (F.col("reach") / 1000.0).alias("reach000"))
