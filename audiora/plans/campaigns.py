"""TV campaign reports: all totals of spots by any grouping, cost per point, and campaigns measured over their surroundings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiora.functions.calendar import week_monday
from audiora.functions.stats import pct, ratio
from audiora.operators import airings as ao
from audiora.operators import panel as pn
from audiora.operators.frames import attach
from audiora.plans import airings as ap


def spot_measures(study: ap.AiringStudy) -> DataFrame:
    """Every spot with all its statistics: audience, standard and sales ratings, viewing time and total TV."""
    spots = ap.standard_ratings(ap.sales_frame(study))
    totals = ap.tv_totals(study, study.airings().where(F.col("issue_type") == ap.AD))
    viewed = F.coalesce("wo", F.lit(0.0))
    return spots.join(totals, on="airing_id", how="left").withColumns(
        {
            "viewed": viewed,
            "taud": viewed / 60.0,
            "atv": ratio(viewed / 60.0, F.col("u")),
            "atv_reach": ratio(F.col("wo_reach") / 60.0, F.col("reach_w")),
            "ttv_rtg000": ratio(F.col("total"), F.col("duration")) / 1000.0,
        }
    )


def _by_duration(statistic: str) -> Column:
    """Mean of a rating over spots, each weighted by its duration; spots without the rating are left out."""
    return ratio(
        F.sum(F.col(statistic) * F.col("duration")), F.sum(F.when(F.col(statistic).isNotNull(), F.col("duration")))
    )


def spot_totals(spots: DataFrame, keys: list[str]) -> DataFrame:
    """All sums and averages of spots (see ``spot_measures``) per group of ``keys``."""
    sums = {
        "rtg000": "rtg000", "rtg_pct": "rtg_pct", "stand_rtg_pct": "stand_rtg_pct", "sales_rtg000": "sales_rtg000",
        "sales_rtg_pct": "sales_rtg_pct", "stand_sales_rtg_pct": "stand_sales_rtg_pct", "ots000": "reach000",
        "ots_pct": "reach_pct", "taud": "taud", "atv": "atv", "atv_reach": "atv_reach",
    }
    return spots.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("quantity_sum"),
        F.sum("duration").alias("duration_sum"),
        *[F.sum(column).alias(f"{name}_sum") for name, column in sums.items()],
        *[_by_duration(c).alias(f"{c}_avg") for c in ("rtg000", "rtg_pct", "ttv_rtg000")],
        F.avg("reach000").alias("ots000_avg"),
        F.avg("duration").alias("duration_avg"),
        pct(F.sum("viewed"), F.sum("total")).alias("share_avg"),
    )


def spot_totals_by_group(spark: SparkSession, root: str) -> DataFrame:
    """All totals and averages of TV spots by channel, brand and product category."""
    study = ap.AiringStudy(spark, root)

    def values(dimension: str, column: Column) -> Column:
        return F.transform(
            F.array_compact(F.array_distinct(F.coalesce(column, F.array().cast("array<string>")))),
            lambda value: F.struct(F.lit(dimension).alias("dimension"), value.alias("value")),
        )

    groups = F.concat(
        values("channel", F.array(F.col("media_id").cast("string"))),
        values("brand", F.col("brands")),
        values("category", F.col("categories")),
    )
    spots = study.t.airings.where(F.col("issue_type") == ap.AD)
    labelled = spots.select("airing_id", F.explode(groups).alias("group")).select("airing_id", "group.*")
    return spot_totals(labelled.join(spot_measures(study), on="airing_id"), ["dimension", "value"])


def spot_cost_per_point(spark: SparkSession, root: str) -> DataFrame:
    """Cost per rating point of each advertiser's spots, by rate card and by GRP price.

    Each price is divided by the points of the spots that have it.
    """
    study = ap.AiringStudy(spark, root)
    points = ap.airing_frame(study).where(F.col("issue_type") == ap.AD).select("airing_id", "rtg_pct")
    raw = study.t.airings.where(F.col("issue_type") == ap.AD)
    spots = ao.spot_advertisers(raw).join(points, on="airing_id").join(
        raw.select("airing_id", "cost_min_rub", "cost_grp_rub"), on="airing_id"
    )

    def per_point(cost: str) -> Column:
        return ratio(F.sum(cost), F.sum(F.when(F.col(cost).isNotNull(), F.col("rtg_pct"))))

    return spots.groupBy("advertiser").agg(
        F.coalesce(F.sum("rtg_pct"), F.lit(0.0)).alias("grp"),
        per_point("cost_min_rub").alias("cpp_min_rub"),
        per_point("cost_grp_rub").alias("cpp_grp_rub"),
    )


def campaign_by_parent(spark: SparkSession, root: str) -> DataFrame:
    """Reach, frequency and GRP of each advertiser's campaign, measured over the breaks or programmes around its spots."""
    study = ap.AiringStudy(spark, root)
    raw = study.airings().where(F.col("issue_type") == ap.AD)
    parents = F.array(
        F.struct(F.lit("break").alias("basis"), F.col("break_id").alias("parent_id")),
        F.struct(F.lit("program").alias("basis"), F.col("program_id").alias("parent_id")),
    )
    spots = ao.spot_advertisers(raw).join(raw.select("airing_id", F.explode(parents).alias("parent")), on="airing_id")
    # Several spots of an advertiser in one break share its audience, so they are counted before the people join.
    carried = spots.groupBy("advertiser", "parent.basis", "parent.parent_id").agg(F.count(F.lit(1)).alias("spots"))
    labels = carried.withColumnRenamed("parent_id", "airing_id")
    surroundings = study.airings().join(labels, on="airing_id", how="left_semi")
    base = pn.base_day_rows(study.panel(), study.base).select("resp_id", "weight")
    cell = ["advertiser", "basis"]
    seen = ap.contacts_with(study, labels, surroundings)
    people = seen.groupBy(*cell, "resp_id").agg(F.sum("spots").alias("contacts"))
    reach = people.join(base, on="resp_id").groupBy(*cell).agg(
        F.sum("weight").alias("reach"), F.sum(F.col("weight") * F.col("contacts")).alias("ots")
    )
    ratings = ap.airing_frame(study, study.contacts(surroundings, of_day=["weight"])).select(F.col("airing_id").alias("parent_id"), "rtg_pct")
    points = carried.join(ratings, on="parent_id", how="left").groupBy(*cell).agg(
        F.coalesce(F.sum(F.col("spots") * F.col("rtg_pct")), F.lit(0.0)).alias("grp")
    )
    out = attach(points.join(reach, on=cell, how="left"), base.agg(F.sum("weight").alias("universe")))
    reached, ots = F.coalesce("reach", F.lit(0.0)), F.coalesce("ots", F.lit(0.0))
    return out.select(
        *cell,
        (reached / 1000.0).alias("cum_reach000"),
        pct(reached, F.col("universe")).alias("cum_reach_pct"),
        (ots / 1000.0).alias("ots000"),
        ratio(ots, reached).alias("frequency"),
        "grp",
    )


def product_flights(spark: SparkSession, root: str) -> DataFrame:
    """Weekly reach and frequency of each advertised product on each channel.

    Each flight takes its weights from a base day of its own: the middle one of
    the days on which its spots ran, the earlier of two.
    """
    study = ap.AiringStudy(spark, root)
    spots = study.airings().where(F.col("issue_type") == ap.AD)
    flight = ["week", "media_id", "product"]
    aired = spots.select(
        week_monday("adate").alias("week"), "media_id", F.explode(F.array_distinct("products")).alias("product"), "adate", "airing_id"
    ).where(F.col("product").isNotNull())
    # A week has seven dates at most.
    dates = F.array_sort(F.collect_set("adate"))
    flights = aired.groupBy(*flight).agg(dates.alias("dates"), F.count(F.lit(1)).alias("quantity"))
    flights = flights.withColumn("base_date", F.get("dates", F.floor((F.size("dates") - 1) / 2).cast("int"))).drop("dates")
    seen = ap.contacts_with(study, aired.select(*flight, "airing_id"), spots)
    people = seen.groupBy(*flight, "resp_id").agg(F.count(F.lit(1)).alias("contacts"))
    # The flights, which grow with the log of spots, go to the people.
    based = people.join(F.broadcast(flights.select(*flight, "base_date")), on=flight)
    weights = study.panel().select("resp_id", "date", "weight")
    reach = pn.on_panel_days(based, weights, "base_date").groupBy(*flight).agg(
        F.sum("weight").alias("reach"), F.sum(F.col("weight") * F.col("contacts")).alias("ots")
    )
    universe = weights.groupBy(F.col("date").alias("base_date")).agg(F.sum("weight").alias("universe"))
    out = flights.join(reach, on=flight, how="left").join(universe, on="base_date", how="left").fillna(0.0, ["reach", "ots"])
    return out.select(
        *flight,
        "base_date",
        "quantity",
        (F.col("reach") / 1000.0).alias("cum_reach000"),
        pct(F.col("reach"), F.col("universe")).alias("cum_reach_pct"),
        (F.col("ots") / 1000.0).alias("ots000"),
        ratio(F.col("ots"), F.col("reach")).alias("frequency"),
    )
