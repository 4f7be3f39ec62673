"""Websites on their average day, and people who use a website in one way only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiora.functions.stats import pct, ratio
from audiora.operators import reach as rc
from audiora.plans.web import SESSION_BANDS, WebStudy

USE_TYPES = [1, 2, 3, 4]


def qualified_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily reach among people with at least one session of a given length on the day, per web product.

    Each day's people count with that day's weight; days without any count as 0.
    """
    study = WebStudy(spark, root)
    bands = rc.band_labels(F.col("session_s") / 60.0, SESSION_BANDS, closed=False)
    people = study.pieces().withColumn("band", F.explode(bands)).select("resp_id", "date", "media_id", "band").distinct()
    weights = study.panel().select("resp_id", "date", "weight")
    agg = people.join(weights, on=["resp_id", "date"]).groupBy("media_id", "band").agg(F.sum("weight").alias("w"))
    grid = rc.band_grid(study.products().select("media_id"), SESSION_BANDS)
    return grid.join(agg, on=["media_id", "band"], how="left").select(
        "media_id", "band", (F.coalesce("w", F.lit(0.0)) / F.lit(1000.0 * study.days)).alias("qualified_adr000")
    )


def daily_attention_share(spark: SparkSession, root: str) -> DataFrame:
    """Each web product's mean daily share of all internet time (``adatt``) and of its holding's time (``adatg``).

    Every day weighs the same, however much time it holds. The means run over
    the days on which the internet, or the holding, was used at all.
    """
    study = WebStudy(spark, root)
    weights = study.panel().select("resp_id", "date", "weight")
    seconds = study.seconds_by_day().join(weights, on=["resp_id", "date"]).groupBy("media_id", "date").agg(
        F.sum(F.col("weight") * F.col("secs")).alias("wt")
    )
    # From here on there is one row per product and day.
    by_day = study.products().select("media_id", "holding_id").join(seconds, on="media_id", how="left")

    def share(*group: str) -> tuple:
        total = F.sum("wt").over(Window.partitionBy("date", *group))
        days = F.size(F.collect_set("date").over(Window.partitionBy(*group)))
        return F.coalesce(pct(F.col("wt"), total), F.lit(0.0)), days

    (att, days), (atg, holding_days) = share(), share("holding_id")
    shares = by_day.select("media_id", att.alias("att"), days.alias("days"), atg.alias("atg"), holding_days.alias("holding_days"))
    return shares.groupBy("media_id").agg(
        ratio(F.sum("att"), F.max("days")).alias("adatt"), ratio(F.sum("atg"), F.max("holding_days")).alias("adatg")
    )


def exclusive_use_types(spark: SparkSession, root: str) -> DataFrame:
    """People, and their contacts, who used a web product in one way only: desktop web, mobile web, app online or app offline."""
    study = WebStudy(spark, root)
    # Dealt out by person once; all groups below lie within a person.
    pieces = study.pieces(extra=("use_type",)).repartition("resp_id")
    sessions = pieces.groupBy("resp_id", "media_id", "use_type", "session_id").agg(
        F.max(F.when(F.col("first_piece"), F.col("contacts"))).alias("contacts")
    )
    people = sessions.groupBy("resp_id", "media_id").agg(
        F.min("use_type").alias("use_type"),
        F.max("use_type").alias("other"),
        F.bool_or(F.col("use_type").isNull()).alias("unknown"),
        F.sum(F.coalesce("contacts", F.lit(0))).alias("contacts"),
    )
    only = people.where((F.col("use_type") == F.col("other")) & ~F.col("unknown")).join(study.base_rows(), on="resp_id")
    agg = only.groupBy("media_id", "use_type").agg(
        F.sum("weight").alias("people"), F.sum(F.col("weight") * F.col("contacts")).alias("ots")
    )
    grid = study.products().select("media_id", F.explode(F.array(*[F.lit(u) for u in USE_TYPES])).alias("use_type"))
    return grid.join(agg, on=["media_id", "use_type"], how="left").select(
        "media_id",
        "use_type",
        (F.coalesce("people", F.lit(0.0)) / 1000.0).alias("exclusive_reach000"),
        (F.coalesce("ots", F.lit(0.0)) / 1000.0).alias("exclusive_ots000"),
    )
