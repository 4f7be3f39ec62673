"""Programme, break and spot reports built on airing contacts.

``airing_contacts`` gives, for every airing and person, the seconds of the
person's counted viewing of the airing's channel inside the airing, with the
person's panel weight on the airing's research date. Every statistic of
programmes, breaks and spots starts from it; airings nobody watched keep
their row with zeros.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiora.functions.stats import pct, ratio
from audiora.operators import airings as ao
from audiora.operators import panel as pn
from audiora.operators import reach as rc
from audiora.operators import viewing as vw
from audiora.operators.frames import attach
from audiora.session import new_run_dir
from audiora.sources.sinks import export_report
from audiora.sources.tables import Tables

FIRST = dt.date(2026, 3, 2)
LAST = dt.date(2026, 3, 29)
CONTACT_SECONDS = 60
STANDARD_SECONDS = 20

PROGRAM, BREAKS, AD = "PROGRAM", "BREAKS", "AD"

# What a panel row says of its person on its date.
OF_DAY = [c for c in pn.PANEL_COLUMNS if c not in ("resp_id", "date")]


class AiringStudy:
    """Lazy frames shared by the airing jobs of one request."""

    def __init__(self, spark: SparkSession, root: str, first: dt.date = FIRST, last: dt.date = LAST):
        self.spark = spark
        self.t = Tables(spark, root)
        self.first, self.last = first, last
        self.base = pn.period_middle(first, last)

    def panel(self) -> DataFrame:
        """Panel rows of the period, dealt out by person once, as the viewing is."""
        return pn.panel_rows(self.t.panel_days.repartition(self.t.person_parts, "resp_id"), self.first, self.last)

    def airings(self) -> DataFrame:
        a = ao.airing_intervals(self.t.airings)
        return vw.in_dates(a, self.first, self.last, "adate")

    def pieces(self) -> DataFrame:
        """Non-void TV session pieces per research date of the period (before the union)."""
        t = self.t
        return vw.in_dates(
            vw.split_research_days(vw.valid_sessions(t.media_sessions, t.media_catalog, "tv", self.first, self.last)),
            self.first,
            self.last,
        )

    def runs(self, by_media: bool = True, of_day: Sequence[str] = OF_DAY) -> DataFrame:
        """Counted TV viewing runs on dates where the person has a panel row, with ``of_day`` of the person's panel rows (``days``).

        Without ``by_media`` these are the union of a person's runs of the
        channels. Both kinds start from the same shuffle of the sessions by
        person, which Spark runs once when a job needs both.
        """
        runs = vw.union_runs(self.pieces(), ["resp_id", "media_id", "date"], parts=self.t.person_parts)
        if not by_media:
            runs = vw.union_runs(runs.drop("media_id"), ["resp_id", "date"], parts=self.t.person_parts)
        days = pn.days_of_people(self.panel().select("resp_id", "date", *of_day))
        return runs.join(days, on="resp_id").where(F.element_at("days", F.col("date")).isNotNull())

    def contacts(self, airings: DataFrame | None = None, of_day: Sequence[str] = OF_DAY) -> DataFrame:
        """airing_id, resp_id, overlap, contact, plus ``of_day`` of the person's panel row of the airing's date.

        ``airings``: those to measure, if not all. A person's viewing stays in
        one partition from the sessions to here, and sums per person after it
        need no shuffle either.
        """
        spans = self.airings() if airings is None else airings
        seen = ao.intersections(self.runs(of_day=of_day), spans, "airing_id", keep=("days",), keep_of_span=("adate", "duration"))
        seen = seen.withColumn("day", F.element_at("days", F.col("adate"))).where(F.col("day").isNotNull())
        contacts = seen.groupBy("airing_id", "resp_id").agg(
            F.sum(F.col("end_s") - F.col("start_s")).cast("long").alias("overlap"),
            F.first("adate").alias("adate"),
            F.first("duration").alias("duration"),
            *[F.first(f"day.{c}").alias(c) for c in of_day],
        )
        threshold = F.least(F.lit(CONTACT_SECONDS).cast("long"), F.col("duration"))
        return contacts.withColumn("contact", F.col("overlap") >= threshold)

    def daily_universe(self, targets: Mapping[str, Column]) -> DataFrame:
        return pn.daily_universe(self.panel(), targets).withColumnRenamed("date", "adate")


def airing_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Seconds each panelist viewed each airing, with the weight of the airing's date."""
    c = AiringStudy(spark, root).contacts(of_day=["weight"])
    return c.select("airing_id", "resp_id", "overlap", "weight", "contact")


def audience_frame(
    study: AiringStudy, targets: Mapping[str, Column], contacts: DataFrame | None = None, sales: bool = False
) -> DataFrame:
    """Per airing and target: rating, reach, universe and sample (zeros for unwatched airings).

    With ``sales``, the same aggregate also sums the weighted seconds of
    people in the channel's own buying audience (``swo``), so sales ratings
    need no second pass over the contacts.
    """
    c = contacts if contacts is not None else study.contacts()
    aggs = [
        F.sum(F.col("weight") * F.col("overlap")).alias("wo"),
        F.sum(F.when(F.col("contact"), F.col("weight"))).alias("reach_w"),
        F.sum(F.when(F.col("contact"), F.col("weight") * F.col("overlap"))).alias("wo_reach"),
    ]
    if sales:
        media = study.airings().select("airing_id", "media_id")
        c = c.join(media, on="airing_id", how="inner").join(_buying(study), on="media_id", how="left")
        aggs.append(F.sum(F.when(buying_target(F.col("sex"), F.col("age")), F.col("weight") * F.col("overlap"))).alias("swo"))
    per = pn.with_targets(c, targets).groupBy("airing_id", "target").agg(*aggs)
    air = study.airings().select(
        "airing_id", "issue_type", "media_id", "program_id", "break_id", "title_id", "genre", "start_ts",
        "duration", "adate", "standard_seconds", "pricing",
    )
    grid = air.withColumn("target", F.explode(F.array(*[F.lit(x) for x in targets])))
    uni = study.daily_universe(targets)
    rtg000 = ratio(F.coalesce("wo", F.lit(0.0)), F.col("duration")) / 1000.0
    j = grid.join(per, on=["airing_id", "target"], how="left").join(uni, on=["target", "adate"], how="left")
    if sales:
        j = j.join(_sales_universe(study), on=["media_id", "adate"], how="left")
    return j.select(
        "*",
        rtg000.alias("rtg000"),
        (F.coalesce("reach_w", F.lit(0.0)) / 1000.0).alias("reach000"),
        (F.col("u") / 1000.0).alias("universe000"),
        F.coalesce("n", F.lit(0)).cast("long").alias("sample"),
    ).select(
        "*",
        pct(F.col("rtg000"), F.col("universe000")).alias("rtg_pct"),
        pct(F.col("reach000"), F.col("universe000")).alias("reach_pct"),
    )


def all_only() -> dict[str, Column]:
    return {pn.ALL: pn.all_people()}


def airing_frame(study: AiringStudy, contacts: DataFrame | None = None) -> DataFrame:
    """Every airing with its audience among all people."""
    return audience_frame(study, all_only(), contacts).drop("target")


def airing_audience(spark: SparkSession, root: str) -> DataFrame:
    """Rating, reach, universe and sample of every programme, break and spot."""
    a = airing_frame(AiringStudy(spark, root))
    return a.select(
        "airing_id", "issue_type", "duration", "rtg000", "rtg_pct", "reach000", "reach_pct", "universe000", "sample",
        F.lit(1).cast("long").alias("quantity"),
    )


def tv_totals(study: AiringStudy, air: DataFrame) -> DataFrame:
    """Per airing: weighted seconds of all TV viewing (one union per person) while it aired."""
    weight = F.element_at("days", F.col("date"))["weight"]
    union = study.runs(by_media=False).select("date", "start_s", "end_s", weight.alias("weight"))
    return ao.weighted_seconds_between(union, air.select("airing_id", "adate", "a_start", "a_end"), "airing_id")


def _share_frame(study: AiringStudy) -> DataFrame:
    aud = airing_frame(study)
    totals = tv_totals(study, study.airings())
    return aud.join(totals, on="airing_id", how="left").select(
        "*",
        pct(F.coalesce("wo", F.lit(0.0)), F.col("total")).alias("share"),
        (ratio(F.col("total"), F.col("duration")) / 1000.0).alias("ttv_rtg000"),
    ).withColumn("ttv_rtg_pct", pct(F.col("ttv_rtg000"), F.col("universe000")))


def airing_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each airing in all TV viewing while it aired, and the total-TV rating then."""
    return _share_frame(AiringStudy(spark, root)).select("airing_id", "share", "ttv_rtg000", "ttv_rtg_pct")


def airing_time(spark: SparkSession, root: str) -> DataFrame:
    """Viewing time of each airing per person and per viewer, and its fidelity."""
    a = airing_frame(AiringStudy(spark, root))
    taud = F.coalesce("wo", F.lit(0.0)) / 60.0
    atv_reach = ratio(F.col("wo_reach") / 60.0, F.col("reach_w"))
    return a.select(
        "airing_id",
        taud.alias("taud"),
        ratio(taud, F.col("u")).alias("atv"),
        atv_reach.alias("atv_reach"),
        pct(atv_reach * 60.0, F.col("duration")).alias("fidelity"),
    )


def _spots(a: DataFrame) -> DataFrame:
    return a.where(F.col("issue_type") == AD)


def spot_by_parent(spark: SparkSession, root: str) -> DataFrame:
    """Each spot measured over its ad break's and its programme's time."""
    a = airing_frame(AiringStudy(spark, root))
    parent = a.select("airing_id", "rtg000", "reach000")
    brk = parent.select(F.col("airing_id").alias("break_id"), F.col("rtg000").alias("break_rtg000"), F.col("reach000").alias("break_reach000"))
    prg = parent.select(F.col("airing_id").alias("program_id"), F.col("rtg000").alias("program_rtg000"), F.col("reach000").alias("program_reach000"))
    return (
        _spots(a).select("airing_id", "break_id", "program_id")
        .join(brk, on="break_id", how="left")
        .join(prg, on="program_id", how="left")
        .select("airing_id", "break_rtg000", "break_reach000", "program_rtg000", "program_reach000")
    )


def standard_ratings(a: DataFrame) -> DataFrame:
    """Spots with their ratings converted to the standard length."""
    return a.select(
        "*",
        (F.col("rtg_pct") * F.col("standard_seconds") / STANDARD_SECONDS).alias("stand_rtg_pct"),
        (F.col("rtg_pct") * F.col("duration") / STANDARD_SECONDS).alias("stand_rtg_pct_real"),
    )


def standard_rating(spark: SparkSession, root: str) -> DataFrame:
    """Spot ratings standardised to a 20-second spot, by catalogue and by aired length."""
    a = standard_ratings(_spots(airing_frame(AiringStudy(spark, root))))
    return a.select("airing_id", "rtg_pct", "stand_rtg_pct", "stand_rtg_pct_real")


def buying_target(sex: Column, age: Column) -> Column:
    """Whether a panel row is in its channel's buying audience (``buy_*`` columns of the catalogue)."""
    return (
        (F.col("buy_sex").isNull() | (sex == F.col("buy_sex")))
        & (F.col("buy_age_min").isNull() | (age >= F.col("buy_age_min")))
        & (F.col("buy_age_max").isNull() | (age <= F.col("buy_age_max")))
    )


def _buying(study: AiringStudy) -> DataFrame:
    return study.t.media_catalog.select("media_id", "buy_sex", "buy_age_min", "buy_age_max")


def _sales_universe(study: AiringStudy) -> DataFrame:
    """Per channel and date: the summed weight of the channel's buying audience (``su``).

    The panel is first reduced to (date, sex, age) weights, a table bounded by
    the calendar and the age range, before it meets the channels' targets.
    """
    buy = _buying(study)
    demo = study.panel().groupBy(F.col("date").alias("adate"), "sex", "age").agg(F.sum("weight").alias("w"))
    per_channel = attach(demo, buy).where(buying_target(F.col("sex"), F.col("age")))
    return per_channel.groupBy("media_id", "adate").agg(F.sum("w").alias("su"))


def sales_frame(study: AiringStudy) -> DataFrame:
    """Spots with their 'All' audience and their sales rating, from one aggregate of the contacts."""
    a = _spots(audience_frame(study, all_only(), sales=True).drop("target"))
    sales_rtg000 = ratio(F.coalesce("swo", F.lit(0.0)), F.col("duration")) / 1000.0
    s = a.withColumn("sales_rtg000", sales_rtg000).withColumn(
        "sales_rtg_pct", pct(F.col("sales_rtg000"), F.col("su") / 1000.0)
    )
    return s.select(
        "*",
        (F.col("sales_rtg_pct") * F.col("standard_seconds") / STANDARD_SECONDS).alias("stand_sales_rtg_pct"),
        pct(F.col("sales_rtg_pct"), F.col("rtg_pct")).alias("sales_affin_pct"),
    )


def sales_rating(spark: SparkSession, root: str) -> DataFrame:
    """Each spot rated on its channel's own buying audience."""
    s = sales_frame(AiringStudy(spark, root))
    return s.select("airing_id", "sales_rtg000", "sales_rtg_pct", "stand_sales_rtg_pct", "sales_affin_pct")


def out_of_home_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Volume of each channel's advertising at home and out of home, in standard sales points over the ad breaks.

    Each spot is worth its break's rating in the channel's buying audience,
    times its length in units of the standard spot. Viewing is cut to the
    breaks before it is split by place.
    """
    study = AiringStudy(spark, root)
    places = vw.viewing_places()
    air = study.airings()
    spots = _spots(air)
    # Spots of one break share its rating, so their lengths are added up first.
    lengths = spots.groupBy("break_id", "media_id").agg(F.sum("standard_seconds").alias("seconds"))
    breaks = air.join(lengths.select(F.col("break_id").alias("airing_id")), on="airing_id", how="left_semi")
    sessions = vw.valid_sessions(study.t.media_sessions, study.t.media_catalog, "tv", study.first, study.last, extra=["location"])
    viewed = ao.intersections(sessions, breaks, "airing_id", keep=("location",))
    runs = vw.union_runs(pn.with_targets(viewed, places, "place"), ["resp_id", "airing_id", "place"], parts=study.t.person_parts)
    people = runs.groupBy("resp_id", "airing_id", "place").agg(F.sum(F.col("end_s") - F.col("start_s")).alias("secs"))
    known = breaks.select("airing_id", "media_id", "adate", "duration")
    # The breaks go to the people, who stay where they are.
    buyers = (
        pn.on_panel_days(people.join(F.broadcast(known), on="airing_id"), study.panel(), "adate")
        .join(_buying(study), on="media_id")
        .where(buying_target(F.col("sex"), F.col("age")))
        .groupBy("airing_id", "place")
        .agg(F.sum(F.col("weight") * F.col("secs")).alias("swo"))
    )
    rated = buyers.join(known, on="airing_id").join(_sales_universe(study), on=["media_id", "adate"])
    rated = rated.select(F.col("airing_id").alias("break_id"), "place", pct(ratio(F.col("swo"), F.col("duration")), F.col("su")).alias("rating"))
    points = lengths.join(rated, on="break_id").groupBy("media_id", "place").agg(
        F.sum(F.col("rating") * F.col("seconds") / STANDARD_SECONDS).alias("points")
    )
    channels = study.t.media_catalog.where(F.col("kind") == "tv").select("media_id")
    grid = channels.withColumn("place", F.explode(F.array(*map(F.lit, places))))
    counts = spots.groupBy("media_id").agg(F.count(F.lit(1)).alias("quantity"))
    out = grid.join(counts, on="media_id", how="left").join(points, on=["media_id", "place"], how="left").fillna(0, ["quantity", "points"])
    whole = F.max(F.when(F.col("place") == "any", F.col("points"))).over(Window.partitionBy("media_id"))
    return out.select("media_id", "place", "quantity", F.col("points").alias("stand_sales_rtg_pct_sum"), pct(F.col("points"), whole).alias("place_pct"))


def airing_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Affinity and saturation of W25-54 against All for every spot's rating and reach."""
    study = AiringStudy(spark, root)
    a = audience_frame(study, pn.standard_targets())
    a = _spots(a).select("airing_id", "target", "rtg000", "rtg_pct", "reach000", "reach_pct")
    base = a.where(F.col("target") == pn.ALL).select(
        "airing_id", *[F.col(c).alias("b_" + c) for c in ["rtg000", "rtg_pct", "reach000", "reach_pct"]]
    )
    tgt = a.where(F.col("target") == pn.W25_54)
    return tgt.join(base, on="airing_id").select(
        "airing_id",
        pct(F.col("rtg_pct"), F.col("b_rtg_pct")).alias("tg_affin_pct"),
        pct(F.col("reach_pct"), F.col("b_reach_pct")).alias("tg_affin_reach_pct"),
        pct(F.col("rtg000"), F.col("b_rtg000")).alias("tg_sat_pct"),
        pct(F.col("reach000"), F.col("b_reach000")).alias("tg_sat_reach_pct"),
    )


def spot_cost_frame(airings: DataFrame) -> DataFrame:
    """Rate-card and GRP-price costs, and the cost the break's pricing selects."""
    spots = airings.where(F.col("issue_type") == AD)
    rub = F.when(F.col("pricing") == "MINUTE", F.col("cost_min_rub")).when(F.col("pricing") == "GRP", F.col("cost_grp_rub"))
    usd = F.when(F.col("pricing") == "MINUTE", F.col("cost_min_usd")).when(F.col("pricing") == "GRP", F.col("cost_grp_usd"))
    return spots.select(
        "airing_id", "pricing", "cost_min_rub", "cost_min_usd", "cost_grp_rub", "cost_grp_usd",
        rub.cast("decimal(18,2)").alias("consolidated_rub"),
        usd.cast("decimal(18,2)").alias("consolidated_usd"),
    )


def spot_cost(spark: SparkSession, root: str) -> DataFrame:
    """Cost of each spot by rate card, by GRP price, and by the pricing its break uses."""
    return spot_cost_frame(Tables(spark, root).airings)


def spot_product_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per advertised product of each spot."""
    spots = Tables(spark, root).airings.where(F.col("issue_type") == AD)
    return ao.product_rows(spots)


def _spot_measures(study: AiringStudy) -> DataFrame:
    a = standard_ratings(_spots(airing_frame(study)))
    cost = spot_cost_frame(study.t.airings).select("airing_id", "consolidated_rub")
    return a.join(cost, on="airing_id", how="left")


def advertiser_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per advertiser: spots, GRP, standard GRP, rating sum, seconds on air and consolidated cost."""
    study = AiringStudy(spark, root)
    m = _spot_measures(study)
    adv = ao.spot_advertisers(study.t.airings.where(F.col("issue_type") == AD))
    return adv.join(m, on="airing_id", how="inner").groupBy("advertiser").agg(
        F.count(F.lit(1)).cast("long").alias("quantity"),
        F.sum("rtg_pct").alias("grp"),
        F.sum("stand_rtg_pct").alias("stand_grp"),
        F.sum("rtg000").alias("rtg000_sum"),
        F.sum("duration").cast("long").alias("duration_sum"),
        F.sum("consolidated_rub").cast("decimal(28,2)").alias("consolidated_rub_sum"),
    )


def _programmes(study: AiringStudy) -> DataFrame:
    return _share_frame(study).where(F.col("issue_type") == PROGRAM)


def _rating_average() -> Column:
    """Mean rating of a group of airings, each weighted by its duration."""
    return ratio(F.sum(F.col("rtg000") * F.col("duration")), F.sum("duration"))


def title_averages_frame(study: AiringStudy) -> DataFrame:
    p = _programmes(study).where(F.col("title_id").isNotNull())
    per_title = p.groupBy("title_id").agg(
        F.count(F.lit(1)).cast("long").alias("quantity"),
        _rating_average().alias("rtg000_avg"),
        F.avg("reach000").alias("reach000_avg"),
        pct(F.sum(F.coalesce("wo", F.lit(0.0))), F.sum("total")).alias("share_avg"),
        F.avg("duration").alias("duration_avg"),
    )
    per_date = p.select("title_id", "adate", "universe000", "sample").dropDuplicates(["title_id", "adate"])
    dates = per_date.groupBy("title_id").agg(
        F.avg("universe000").alias("universe000_avg"), F.avg("sample").alias("sample_avg")
    )
    return per_title.join(dates, on="title_id", how="left")


def title_averages(spark: SparkSession, root: str) -> DataFrame:
    """Average rating, reach and share of each programme title over its airings."""
    return title_averages_frame(AiringStudy(spark, root)).select(
        "title_id", "quantity", "rtg000_avg", "reach000_avg", "share_avg", "duration_avg", "universe000_avg", "sample_avg"
    )


def series_rank(spark: SparkSession, root: str, min_airings: int = 10) -> DataFrame:
    """Titles with enough airings ranked by average rating."""
    p = _programme_ratings(AiringStudy(spark, root)).where(F.col("title_id").isNotNull())
    t = p.groupBy("title_id").agg(F.count(F.lit(1)).cast("long").alias("quantity"), _rating_average().alias("rtg000_avg"))
    t = t.where(F.col("quantity") >= min_airings)
    w = Window.orderBy(F.col("rtg000_avg").desc(), F.col("title_id").asc())
    return t.select("title_id", F.row_number().over(w).cast("int").alias("rank"), "quantity", "rtg000_avg")


def _programme_ratings(study: AiringStudy) -> DataFrame:
    return airing_frame(study).where(F.col("issue_type") == PROGRAM)


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Multi-key sort with a limit; Spark plans it as a distributed top-k."""
    return df.orderBy(*order).limit(n)


def top_airings(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The twenty highest-rated programme airings of the period."""
    p = _programme_ratings(AiringStudy(spark, root))
    order = [F.col("rtg_pct").desc(), F.col("airing_id").asc()]
    top = top_n(p.select("airing_id", "media_id", "title_id", "start_ts", "rtg_pct"), order, n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "airing_id", "media_id", "title_id", "start_ts", "rtg_pct")


def best_per_entity(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Each entity's best row by ``order`` (ties broken by the order's last key)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def best_airing_per_title(spark: SparkSession, root: str) -> DataFrame:
    """Each title's best-rated airing, then the titles ranked by it."""
    p = _programme_ratings(AiringStudy(spark, root)).where(F.col("title_id").isNotNull()).select(
        "title_id", "airing_id", "media_id", "rtg_pct"
    )
    best = best_per_entity(p, ["title_id"], [F.col("rtg_pct").desc(), F.col("airing_id").asc()])
    w = Window.orderBy(F.col("rtg_pct").desc(), F.col("title_id").asc())
    return best.select("title_id", F.row_number().over(w).cast("int").alias("rank"), "airing_id", "media_id", "rtg_pct")


def top_titles_per_channel(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten best distinct titles of each channel by their best airing, zero ratings dropped."""
    p = _programme_ratings(AiringStudy(spark, root)).where(F.col("title_id").isNotNull()).select(
        "media_id", "title_id", "airing_id", "rtg_pct"
    )
    best = best_per_entity(p, ["media_id", "title_id"], [F.col("rtg_pct").desc(), F.col("airing_id").asc()])
    best = best.where(F.col("rtg_pct") > 0)
    w = Window.partitionBy("media_id").orderBy(F.col("rtg_pct").desc(), F.col("title_id").asc())
    ranked = best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("media_id", "rank", "title_id", "airing_id", "rtg_pct")


def programme_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Programme ratings per title with recomputed genre subtotals and a grand total."""
    p = _programme_ratings(AiringStudy(spark, root))
    g = p.rollup("genre", "title_id").agg(
        F.count(F.lit(1)).cast("long").alias("quantity"),
        F.sum("duration").cast("long").alias("duration_sum"),
        ratio(F.sum(F.col("rtg000") * F.col("duration")), F.sum("duration")).alias("rtg000"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, F.lit("title")).when(F.col("_gid") == 1, F.lit("genre")).otherwise(F.lit("total"))
    return g.select(level.alias("level"), "genre", "title_id", "quantity", "duration_sum", "rtg000")


def supply_and_demand(spark: SparkSession, root: str) -> DataFrame:
    """Each genre's percent of programme viewing time against its percent of programme air time."""
    p = _programme_ratings(AiringStudy(spark, root))
    g = p.groupBy("genre").agg(F.sum(F.coalesce("wo", F.lit(0.0))).alias("wo"), F.sum("duration").alias("dur"))
    allw = Window.partitionBy()
    return g.select(
        "genre", pct(F.col("wo"), F.sum("wo").over(allw)).alias("demand_pct"), pct(F.col("dur"), F.sum("dur").over(allw)).alias("supply_pct")
    )


def contacts_with(study: AiringStudy, labels: DataFrame, airings: DataFrame) -> DataFrame:
    """People's contacts with ``airings``, once per row that ``labels`` has for the airing.

    The labels grow with the log of airings, not with people, so they go to
    the contacts, which stay with their person.
    """
    contacts = study.contacts(airings, of_day=["weight"]).where(F.col("contact")).select("airing_id", "resp_id")
    return contacts.join(F.broadcast(labels), on="airing_id")


def _campaign_people(study: AiringStudy) -> DataFrame:
    spots = _spots(study.airings())
    hits = contacts_with(study, ao.spot_advertisers(spots), spots)
    per_person = hits.groupBy("advertiser", "resp_id").agg(F.count(F.lit(1)).alias("contacts"))
    base = pn.base_day_rows(study.panel(), study.base).select("resp_id", "weight")
    return per_person.join(base, on="resp_id", how="inner")


def _base_universe(study: AiringStudy) -> DataFrame:
    return pn.base_day_rows(study.panel(), study.base).agg(F.sum("weight").alias("universe"))


def _advertisers(study: AiringStudy) -> DataFrame:
    return ao.spot_advertisers(study.airings().where(F.col("issue_type") == AD)).select("advertiser").distinct()


def campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative reach and frequency of each advertiser's spots over the period."""
    study = AiringStudy(spark, root)
    people = _campaign_people(study)
    agg = people.groupBy("advertiser").agg(
        F.sum("weight").alias("reach"), F.sum(F.col("weight") * F.col("contacts")).alias("ots")
    )
    out = attach(_advertisers(study).join(agg, on="advertiser", how="left"), _base_universe(study))
    reach = F.coalesce("reach", F.lit(0.0))
    ots = F.coalesce("ots", F.lit(0.0))
    return out.select(
        "advertiser",
        (reach / 1000.0).alias("cum_reach000"),
        pct(reach, F.col("universe")).alias("cum_reach_pct"),
        (ots / 1000.0).alias("ots000"),
        ratio(ots, F.col("reach")).alias("frequency"),
    )


# Contact bands, both ends included; they may overlap.
FREQUENCY_BANDS = [("1+", 1, None), ("2+", 2, None), ("3+", 3, None), ("3-5", 3, 5), ("6-10", 6, 10), ("11+", 11, None)]


def frequency_distribution(spark: SparkSession, root: str) -> DataFrame:
    """People reached by each advertiser's spots at least, or between, given contact counts."""
    study = AiringStudy(spark, root)
    people = _campaign_people(study)
    banded = people.withColumn("band", F.explode(rc.band_labels(F.col("contacts"), FREQUENCY_BANDS)))
    agg = banded.groupBy("advertiser", "band").agg(F.sum("weight").alias("w"))
    grid = rc.band_grid(_advertisers(study), FREQUENCY_BANDS)
    out = attach(grid.join(agg, on=["advertiser", "band"], how="left"), _base_universe(study))
    w = F.coalesce("w", F.lit(0.0))
    return out.select("advertiser", "band", (w / 1000.0).alias("freq_dist000"), pct(w, F.col("universe")).alias("freq_dist_pct"))


def contacts_in_order(study: AiringStudy) -> tuple[DataFrame, DataFrame]:
    """Each advertiser's spots in air order (advertiser, seq, airing_id), and the contacts of base-day people with them.

    A contact (advertiser, seq, resp_id, weight, k) is the person's k-th with the advertiser.
    """
    spots = ao.spot_advertisers(study.airings().where(F.col("issue_type") == AD))
    timing = study.airings().select("airing_id", "start_ts")
    ordered = spots.join(timing, on="airing_id").withColumn(
        "seq", F.row_number().over(Window.partitionBy("advertiser").orderBy("start_ts", "airing_id")).cast("long")
    ).select("advertiser", "seq", "airing_id")
    base = pn.base_day_rows(study.panel(), study.base).select("resp_id", "weight")
    hits = contacts_with(study, ordered, _spots(study.airings())).join(base, on="resp_id")
    k = F.row_number().over(Window.partitionBy("advertiser", "resp_id").orderBy("seq"))
    return ordered, hits.withColumn("k", k)


def reach_build_up(spark: SparkSession, root: str) -> DataFrame:
    """Accumulative reach (1+ and 2+) of each advertiser's campaign after each spot, in air order.

    Each person's contacts are numbered in air order; the person joins the 1+
    audience at their first contact and the 2+ audience at their second, so a
    running sum over the advertiser's spots gives the build-up without any
    distinct count inside a window.
    """
    study = AiringStudy(spark, root)
    ordered, hits = contacts_in_order(study)
    steps = hits.where(F.col("k") <= 2).groupBy("advertiser", "seq").agg(
        F.sum(F.when(F.col("k") == 1, F.col("weight"))).alias("d1"),
        F.sum(F.when(F.col("k") == 2, F.col("weight"))).alias("d2"),
    )
    run = Window.partitionBy("advertiser").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    built = ordered.join(steps, on=["advertiser", "seq"], how="left")
    built = built.withColumn("a1", F.sum(F.coalesce("d1", F.lit(0.0))).over(run)).withColumn(
        "a2", F.sum(F.coalesce("d2", F.lit(0.0))).over(run)
    )
    out = attach(built, _base_universe(study))
    return out.select(
        "advertiser",
        "seq",
        "airing_id",
        (F.col("a1") / 1000.0).alias("acc_reach000"),
        (F.col("a2") / 1000.0).alias("acc_reach2_000"),
        pct(F.col("a1"), F.col("universe")).alias("acc_reach_pct"),
    )


def frequency_build_up(spark: SparkSession, root: str) -> DataFrame:
    """How many people have had each number of contacts with an advertiser's campaign after every spot, in air order.

    A person enters a band of contacts at the contact with its lowest number
    and leaves it at the one after its highest. The running sum of these steps
    over the spots is the band's audience, which can fall again.
    """
    study = AiringStudy(spark, root)
    ordered, hits = contacts_in_order(study)
    changes = []
    for name, low, high in FREQUENCY_BANDS:
        changes.append(F.when(F.col("k") == low, F.struct(F.lit(name).alias("band"), F.lit(1).alias("sign"))))
        if high is not None:
            changes.append(F.when(F.col("k") == high + 1, F.struct(F.lit(name).alias("band"), F.lit(-1).alias("sign"))))
    turning = sorted({k for _, low, high in FREQUENCY_BANDS for k in (low, high and high + 1) if k})
    moved = hits.where(F.col("k").isin(turning)).withColumn("change", F.explode(F.array_compact(F.array(*changes))))
    steps = moved.groupBy("advertiser", "seq", "change.band").agg(F.sum(F.col("change.sign") * F.col("weight")).alias("step"))
    built = rc.band_grid(ordered, FREQUENCY_BANDS).join(steps, on=["advertiser", "seq", "band"], how="left")
    run = Window.partitionBy("advertiser", "band").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    # Sums of fractions: a band that everyone has left may end a little below zero.
    people = F.greatest(F.sum(F.coalesce("step", F.lit(0.0))).over(run), F.lit(0.0))
    return attach(built.withColumn("people", people), _base_universe(study)).select(
        "advertiser",
        "seq",
        "airing_id",
        "band",
        (F.col("people") / 1000.0).alias("freq_dist000"),
        pct(F.col("people"), F.col("universe")).alias("freq_dist_pct"),
    )


def spot_report_frame(study: AiringStudy) -> DataFrame:
    s = sales_frame(study)
    m = standard_ratings(s)
    cost = spot_cost_frame(study.t.airings).select("airing_id", "consolidated_rub")
    lists = study.t.airings.where(F.col("issue_type") == AD).select(
        "airing_id", F.sort_array(F.array_distinct("advertisers")).alias("advertisers")
    )
    return (
        m.join(cost, on="airing_id", how="left")
        .join(lists, on="airing_id", how="left")
        .select("airing_id", "media_id", "start_ts", "advertisers", "rtg_pct", "stand_rtg_pct", "sales_rtg_pct", "consolidated_rub")
    )


def spot_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the spot log report with its request, and return the report rows."""
    study = AiringStudy(spark, root)
    report = spot_report_frame(study)
    out = new_run_dir(spark, "spot_report")
    request = {
        "report": "spots",
        "dates": [str(study.first), str(study.last)],
        "target": pn.ALL,
        "standard_seconds": STANDARD_SECONDS,
        "source": root,
    }
    path = f"{out}/rows"
    report.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    export_report(rows, out, request, sep=";")
    return rows


def filter_airings(airings: DataFrame, program: Column | None = None, ad_break: Column | None = None,
                   ad: Column | None = None) -> DataFrame:
    """Spots that pass separate predicates on themselves, their break and their programme.

    The break and programme predicates select parent ids, which the spots
    then meet through semi-joins on ``break_id`` and ``program_id``.
    """
    spots = airings.where(F.col("issue_type") == AD)
    if ad is not None:
        spots = spots.where(ad)
    if ad_break is not None:
        ok = airings.where((F.col("issue_type") == BREAKS) & ad_break).select(F.col("airing_id").alias("break_id"))
        spots = spots.join(ok, on="break_id", how="left_semi")
    if program is not None:
        ok = airings.where((F.col("issue_type") == PROGRAM) & program).select(F.col("airing_id").alias("program_id"))
        spots = spots.join(ok, on="program_id", how="left_semi")
    return spots
