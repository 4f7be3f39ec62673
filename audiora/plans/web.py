"""Web, app and online-ad audience reports.

A person is reached by a web product with at least one counted session of it
(reading the session rules of :mod:`audiora.operators.viewing`) on a date of
the period. Period figures use the base day's panel rows (weights and
demography; people absent that day do not count); daily figures use each
date's own rows. A contact is a page load or app open: the ``contacts`` of a
distinct session, credited to the research date where the session starts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiora.functions.calendar import week_monday
from audiora.functions.stats import pct, ratio
from audiora.operators import panel as pn
from audiora.operators import reach as rc
from audiora.operators import viewing as vw
from audiora.operators.frames import attach, materialize
from audiora.functions.timecodes import research_date_of, epoch_seconds
from audiora.sources.sinks import saved_report
from audiora.sources.tables import Tables

FIRST = dt.date(2026, 3, 2)
LAST = dt.date(2026, 3, 29)


class WebStudy:
    """Lazy frames shared by the web jobs of one request."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        first: dt.date = FIRST,
        last: dt.date = LAST,
        targets: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.t = Tables(spark, root)
        self.first, self.last = first, last
        self.targets = dict(targets) if targets is not None else {pn.ALL: pn.all_people()}
        self.base = pn.period_middle(first, last)
        self.days = (last - first).days + 1

    def panel(self) -> DataFrame:
        return pn.panel_rows(self.t.panel_days, self.first, self.last)

    def base_rows(self) -> DataFrame:
        return pn.base_day_rows(self.panel(), self.base).drop("date")

    def products(self) -> DataFrame:
        return self.t.media_catalog.where(F.col("kind") == "web")

    def pieces(self, extra: tuple[str, ...] = ()) -> DataFrame:
        """Counted session pieces: ``resp_id, media_id, date, start_s, end_s, session_id, session_s, contacts, first_piece``.

        ``session_s`` is the length of the whole session in seconds.
        """
        s = vw.valid_sessions(
            self.t.media_sessions, self.t.media_catalog, "web", self.first, self.last,
            extra=["session_id", "contacts", *extra],
        ).withColumns({"start_date": research_date_of("start_s"), "session_s": F.col("end_s") - F.col("start_s")})
        p = vw.in_dates(vw.split_research_days(s), self.first, self.last)
        p = p.withColumn("first_piece", F.col("date") == F.col("start_date")).drop("start_date")
        return p.join(self.panel().select("resp_id", "date"), on=["resp_id", "date"], how="left_semi")

    def reached(self) -> DataFrame:
        """Each person and product with a counted session, once."""
        return self.pieces().select("resp_id", "media_id").distinct()

    def seconds_by_day(self) -> DataFrame:
        """Union ``secs`` per person, product and date with a counted session."""
        pieces = self.pieces().select("resp_id", "media_id", "date", "start_s", "end_s")
        runs = vw.union_runs(pieces, ["resp_id", "media_id", "date"], parts=self.t.person_parts)
        return runs.groupBy("resp_id", "media_id", "date").agg(F.sum(F.col("end_s") - F.col("start_s")).alias("secs"))

    def person_days(self) -> DataFrame:
        """One row per person, product and date with a counted session: ``contacts`` and union ``secs``."""
        contacts = (
            self.pieces().where(F.col("first_piece"))
            .dropDuplicates(["resp_id", "media_id", "date", "session_id"])
            .groupBy("resp_id", "media_id", "date")
            .agg(F.sum(F.coalesce("contacts", F.lit(0))).cast("long").alias("contacts"))
        )
        return self.seconds_by_day().join(contacts, on=["resp_id", "media_id", "date"], how="left").fillna(0, ["contacts"])

    def person_period(self, days: DataFrame | None = None) -> DataFrame:
        """One row per reached person and product: period ``contacts``, ``secs`` and active ``days``."""
        d = days if days is not None else self.person_days()
        return d.groupBy("resp_id", "media_id").agg(
            F.sum("contacts").alias("contacts"), F.sum("secs").alias("secs"), F.count(F.lit(1)).alias("days")
        )

    def base_universe(self) -> DataFrame:
        return rc.base_universe(self.base_rows(), self.targets)

    def product_grid(self) -> DataFrame:
        return self.products().select("media_id").withColumn(
            "target", F.explode(F.array(*[F.lit(x) for x in self.targets]))
        )


def _reach_table(study: WebStudy, reached: DataFrame) -> DataFrame:
    """Per product (and internet) and target: base-day reach, head count, universe and sample."""
    per_product = rc.weighted_reach(reached, study.base_rows(), study.targets, ["media_id"])
    internet = rc.weighted_reach(reached.select("resp_id").distinct(), study.base_rows(), study.targets, []).withColumn(
        "media_id", F.lit(None).cast("long")
    )
    grid = study.product_grid().unionByName(
        study.spark.createDataFrame([(t,) for t in study.targets], "target string").withColumn(
            "media_id", F.lit(None).cast("long")
        )
    )
    stats = per_product.unionByName(internet).select(
        F.col("media_id").alias("s_media_id"), F.col("target").alias("s_target"), "reach", "unw"
    )
    cond = F.col("media_id").eqNullSafe(F.col("s_media_id")) & (F.col("target") == F.col("s_target"))
    return grid.join(stats, on=cond, how="left").select("media_id", "target", "reach", "unw").join(
        F.broadcast(study.base_universe()), on="target", how="left"
    )


def web_reach(spark: SparkSession, root: str) -> DataFrame:
    """Reach, universe and sample of each web product and of the whole internet."""
    study = WebStudy(spark, root, targets=pn.standard_targets())
    r = _reach_table(study, materialize(study.reached()))
    return r.select(
        "media_id",
        "target",
        (F.coalesce("reach", F.lit(0.0)) / 1000.0).alias("reach000"),
        pct(F.coalesce("reach", F.lit(0.0)), F.col("universe")).alias("reach_pct"),
        (F.col("universe") / 1000.0).alias("universe000"),
        F.coalesce("unw", F.lit(0)).cast("long").alias("unw_reach"),
        F.col("sample").cast("long").alias("sample"),
    )


def _weekly(study: WebStudy, days: DataFrame, measure: list[Column]) -> DataFrame:
    """Per product and week: Thursday-weighted aggregates of people active in the week."""
    weeks = pn.week_slices(study.first, study.last)
    thursdays = [pn.period_middle(a, b) for a, b in weeks]
    thu = (
        study.panel()
        .where(F.col("date").isin([F.lit(d) for d in thursdays]))
        .select("resp_id", week_monday("date").alias("week"), "weight")
    )
    per = days.withColumn("week", week_monday("date")).groupBy("resp_id", "media_id", "week").agg(
        F.count(F.lit(1)).alias("wdays")
    )
    return per.join(thu, on=["resp_id", "week"], how="inner").groupBy("media_id", "week").agg(*measure)


def web_average_reach(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily and weekly reach of each web product."""
    study = WebStudy(spark, root)
    days = study.pieces().select("resp_id", "media_id", "date").distinct()
    daily = days.join(study.panel(), on=["resp_id", "date"]).groupBy("media_id").agg(F.sum("weight").alias("dsum"))
    weekly = _weekly(study, days, [F.sum("weight").alias("wr")]).groupBy("media_id").agg(F.sum("wr").alias("wsum"))
    uni = study.panel().agg(F.sum("weight").alias("u_sum"))
    weeks = len(pn.week_slices(study.first, study.last))
    out = attach(study.products().select("media_id").join(daily, "media_id", "left").join(weekly, "media_id", "left"), uni)
    return out.select(
        "media_id",
        (F.coalesce("dsum", F.lit(0.0)) / F.lit(float(study.days)) / 1000.0).alias("adr000"),
        pct(F.coalesce("dsum", F.lit(0.0)), F.col("u_sum")).alias("adr_pct"),
        (F.coalesce("wsum", F.lit(0.0)) / F.lit(float(weeks)) / 1000.0).alias("awr000"),
    )


def _period_sums(study: WebStudy, days: DataFrame, measure: str) -> DataFrame:
    """A daily measure added up over the period per person and product, with the person's base-day row."""
    return days.groupBy("resp_id", "media_id").agg(F.sum(measure).alias(measure)).join(study.base_rows(), on="resp_id")


def _period_with_base(study: WebStudy) -> tuple[DataFrame, DataFrame]:
    days = study.person_days()
    period = study.person_period(days).join(study.base_rows(), on="resp_id", how="inner")
    return days, period


def web_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Weighted contacts, frequency and GRP of each web product, with the daily mean."""
    study = WebStudy(spark, root)
    days = materialize(contacts_by_day(study))
    per = _period_sums(study, days, "contacts").groupBy("media_id").agg(
        F.sum(F.col("weight") * F.col("contacts")).alias("ots"), F.sum("weight").alias("reach")
    )
    daily = days.join(study.panel(), on=["resp_id", "date"]).groupBy("media_id").agg(
        F.sum(F.col("weight") * F.col("contacts")).alias("dots")
    )
    uni = study.base_rows().agg(F.sum("weight").alias("universe"))
    out = attach(study.products().select("media_id").join(per, "media_id", "left").join(daily, "media_id", "left"), uni)
    ots = F.coalesce("ots", F.lit(0.0))
    return out.select(
        "media_id",
        (ots / 1000.0).alias("ots000"),
        ratio(ots, F.col("reach")).alias("frequency"),
        pct(ots, F.col("universe")).alias("grp"),
        (F.coalesce("dots", F.lit(0.0)) / F.lit(float(study.days)) / 1000.0).alias("ado000"),
    )


def web_frequency_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily contacts of each web product, its mean daily reach, and their ratio."""
    study = WebStudy(spark, root)
    days = contacts_by_day(study).join(study.panel().select("resp_id", "date", "weight"), on=["resp_id", "date"])
    sums = days.groupBy("media_id").agg(
        F.sum(F.col("weight") * F.col("contacts")).alias("contacts"), F.sum("weight").alias("people")
    )
    per_day = F.lit(1000.0 * study.days)
    return study.products().select("media_id").join(sums, on="media_id", how="left").select(
        "media_id",
        (F.coalesce("contacts", F.lit(0.0)) / per_day).alias("ado000"),
        (F.coalesce("people", F.lit(0.0)) / per_day).alias("adr000"),
        ratio(F.col("contacts"), F.col("people")).alias("adf"),
    )


def contacts_by_day(study: WebStudy) -> DataFrame:
    """``contacts`` per person, product and date with a counted session; each session counts where it starts."""
    pieces = study.pieces().repartition(study.t.person_parts, "resp_id")
    sessions = pieces.groupBy("resp_id", "media_id", "date", "session_id").agg(
        F.max(F.when(F.col("first_piece"), F.col("contacts"))).alias("contacts")
    )
    return sessions.groupBy("resp_id", "media_id", "date").agg(F.coalesce(F.sum("contacts"), F.lit(0)).alias("contacts"))


USE_TYPES = {"desktop_mobile": (1, 2, 3), "desktop": (1,), "mobile": (2, 3)}


def site_groups() -> dict[str, Column]:
    """Named groups of web products, as predicates over the catalogue; they may overlap."""
    name = F.col("name")
    return {
        "portals": name.endswith(".portal"),
        "portals_sites": name.endswith(".portal") | name.endswith(".site"),
        "themes_60_67": F.col("theme_id").between(60, 67),
    }


def web_group_reach(spark: SparkSession, root: str, groups: Mapping[str, Column] | None = None) -> DataFrame:
    """Unduplicated reach of named groups of websites, by type of use."""
    study = WebStudy(spark, root)
    groups = site_groups() if groups is None else groups
    members = pn.with_targets(study.products(), groups, "group_name").select("media_id", "group_name")
    uses = {name: F.col("use_type").isin(list(types)) for name, types in USE_TYPES.items()}
    used = study.pieces(extra=("use_type",)).select("resp_id", "media_id", "use_type").distinct().join(members, on="media_id")
    reached = pn.with_targets(used, uses, "use_types").select("resp_id", "group_name", "use_types").distinct()
    base = study.base_rows().select("resp_id", "weight")
    reach = reached.join(base, on="resp_id").groupBy("group_name", "use_types").agg(F.sum("weight").alias("reach"))
    grid = spark.createDataFrame([(g, u) for g in groups for u in USE_TYPES], "group_name string, use_types string")
    out = attach(grid.join(reach, on=["group_name", "use_types"], how="left"), base.agg(F.sum("weight").alias("universe")))
    people = F.coalesce("reach", F.lit(0.0))
    return out.select(
        "group_name", "use_types", (people / 1000.0).alias("reach000"), pct(people, F.col("universe")).alias("reach_pct")
    )


def days_reached(spark: SparkSession, root: str) -> DataFrame:
    """Mean active days per person reached, over the period and per week."""
    study = WebStudy(spark, root)
    days = study.pieces().select("resp_id", "media_id", "date").distinct()
    period = days.groupBy("resp_id", "media_id").agg(F.count(F.lit(1)).alias("days")).join(
        study.base_rows(), on="resp_id", how="inner"
    )
    dr = period.groupBy("media_id").agg(ratio(F.sum(F.col("weight") * F.col("days")), F.sum("weight")).alias("dr"))
    weekly = _weekly(
        study, days, [ratio(F.sum(F.col("weight") * F.col("wdays")), F.sum("weight")).alias("wdr")]
    ).groupBy("media_id").agg(F.avg("wdr").alias("awdr"))
    return dr.join(weekly, on="media_id", how="left").select("media_id", "dr", "awdr")


def web_duration(spark: SparkSession, root: str) -> DataFrame:
    """Minutes per person and per user on each web product, over the period and per day."""
    study = WebStudy(spark, root)
    days = materialize(study.seconds_by_day())
    per = _period_sums(study, days, "secs").groupBy("media_id").agg(
        F.sum(F.col("weight") * F.col("secs") / 60.0).alias("wm"), F.sum("weight").alias("reach")
    )
    dv = days.join(study.panel(), on=["resp_id", "date"])
    daily = dv.groupBy("media_id", "date").agg(
        F.sum(F.col("weight") * F.col("secs") / 60.0).alias("dwm"), F.sum("weight").alias("dreach")
    )
    dates = study.panel().groupBy("date").agg(F.sum("weight").alias("du"))
    daily = daily.join(F.broadcast(dates), on="date", how="inner").groupBy("media_id").agg(
        F.sum(ratio(F.col("dwm"), F.col("du"))).alias("per_p_sum"), F.avg(ratio(F.col("dwm"), F.col("dreach"))).alias("add_per_u")
    )
    uni = study.base_rows().agg(F.sum("weight").alias("universe"))
    out = attach(study.products().select("media_id").join(per, "media_id", "left").join(daily, "media_id", "left"), uni)
    return out.select(
        "media_id",
        ratio(F.coalesce("wm", F.lit(0.0)), F.col("universe")).alias("duration_per_p"),
        ratio(F.col("wm"), F.col("reach")).alias("duration_per_u"),
        (F.coalesce("per_p_sum", F.lit(0.0)) / F.lit(float(study.days))).alias("add_per_p"),
        "add_per_u",
    )


def attention_share(spark: SparkSession, root: str) -> DataFrame:
    """Each web product's share of all internet time and of its holding's time."""
    study = WebStudy(spark, root)
    days = study.person_days()
    wt = days.join(study.panel(), on=["resp_id", "date"]).groupBy("media_id").agg(
        F.sum(F.col("weight") * F.col("secs")).alias("wt")
    )
    holding = study.products().select("media_id", "holding_id")
    j = holding.join(wt, on="media_id", how="left").withColumn("wt", F.coalesce("wt", F.lit(0.0)))
    return j.select(
        "media_id",
        pct(F.col("wt"), F.sum("wt").over(Window.partitionBy())).alias("att"),
        pct(F.col("wt"), F.sum("wt").over(Window.partitionBy("holding_id"))).alias("atg"),
    )


def web_audience_age(spark: SparkSession, root: str) -> DataFrame:
    """Weighted mean age of the people reached by each web product."""
    study = WebStudy(spark, root)
    reached = study.reached().join(study.base_rows(), on="resp_id")
    return reached.groupBy("media_id").agg(
        ratio(F.sum(F.col("weight") * F.col("age")), F.sum("weight")).alias("avg_age")
    )


def web_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Affinity of W25-54 to each web product against the population and against internet users."""
    r = web_reach(spark, root)
    prod = r.where(F.col("media_id").isNotNull())
    inet = r.where(F.col("media_id").isNull()).select("target", F.col("reach000").alias("inet"))
    j = prod.join(F.broadcast(inet), on="target")
    b = j.where(F.col("target") == pn.ALL).select(
        "media_id", F.col("reach000").alias("b_r"), F.col("universe000").alias("b_u"), F.col("inet").alias("b_i")
    )
    t = j.where(F.col("target") == pn.W25_54).select(
        "media_id", F.col("reach000").alias("t_r"), F.col("universe000").alias("t_u"), F.col("inet").alias("t_i")
    )
    share = ratio(F.col("t_r"), F.col("b_r"))
    return b.where(F.col("b_r") > 0).join(t, on="media_id").select(
        "media_id",
        pct(share, ratio(F.col("t_u"), F.col("b_u"))).alias("affinity"),
        pct(share, ratio(F.col("t_i"), F.col("b_i"))).alias("affinity_internet"),
    )


# Closed bands of contacts and of active days.
CONTACT_BANDS = [("1", 1, 1), ("2-4", 2, 4), ("5-9", 5, 9), ("10+", 10, None)]
DAY_BANDS = [("1", 1, 1), ("2-7", 2, 7), ("8-14", 8, 14), ("15+", 15, None)]


def reach_distribution(spark: SparkSession, root: str) -> DataFrame:
    """People reached by each web product by number of contacts and by active days."""
    study = WebStudy(spark, root)
    _, period = _period_with_base(study)
    labelled = period.select(
        "media_id",
        "weight",
        F.explode(
            F.array(
                F.struct(F.lit("contacts").alias("measure"), rc.band_labels(F.col("contacts"), CONTACT_BANDS).alias("bands")),
                F.struct(F.lit("days").alias("measure"), rc.band_labels(F.col("days"), DAY_BANDS).alias("bands")),
            )
        ).alias("m"),
    ).select("media_id", "weight", "m.measure", F.explode("m.bands").alias("band"))
    agg = labelled.groupBy("media_id", "measure", "band").agg(F.sum("weight").alias("w"))
    labels = [("contacts", b[0]) for b in CONTACT_BANDS] + [("days", b[0]) for b in DAY_BANDS]
    grid = study.products().select(
        "media_id",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(b).alias("band")) for m, b in labels])).alias("g"),
    ).select("media_id", "g.measure", "g.band")
    return grid.join(agg, on=["media_id", "measure", "band"], how="left").select(
        "media_id", "measure", "band", (F.coalesce("w", F.lit(0.0)) / 1000.0).alias("reach000")
    )


# Session-length bands in minutes, lower end included, upper end excluded.
SESSION_BANDS = [("0-0.5", 0, 0.5), ("0.5-1", 0.5, 1), ("1-5", 1, 5), ("5+", 5, None)]


def qualified_reach(spark: SparkSession, root: str) -> DataFrame:
    """Reach among people with at least one session of the product of a given length."""
    study = WebStudy(spark, root)
    bands = rc.band_labels(F.col("session_s") / 60.0, SESSION_BANDS, closed=False)
    people = study.pieces().withColumn("band", F.explode(bands)).select("resp_id", "media_id", "band").distinct().join(study.base_rows(), on="resp_id")
    agg = people.groupBy("media_id", "band").agg(F.sum("weight").alias("w"))
    grid = rc.band_grid(study.products().select("media_id"), SESSION_BANDS)
    return grid.join(agg, on=["media_id", "band"], how="left").select(
        "media_id", "band", (F.coalesce("w", F.lit(0.0)) / 1000.0).alias("qualified_reach000")
    )


EXCLUSIVE_SET = [200001, 200014, 200027]


def exclusive_reach(spark: SparkSession, root: str, selected: list[int] = EXCLUSIVE_SET) -> DataFrame:
    """People, and their contacts, seen on only one of a selected set of web products."""
    study = WebStudy(spark, root)
    _, period = _period_with_base(study)
    sel = period.where(F.col("media_id").isin(selected))
    only = sel.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("resp_id"))).where(F.col("_n") == 1)
    agg = only.groupBy("media_id").agg(
        F.sum("weight").alias("r"), F.sum(F.col("weight") * F.col("contacts")).alias("o")
    )
    grid = study.products().select("media_id").where(F.col("media_id").isin(selected))
    return grid.join(agg, on="media_id", how="left").select(
        "media_id",
        (F.coalesce("r", F.lit(0.0)) / 1000.0).alias("exclusive_reach000"),
        (F.coalesce("o", F.lit(0.0)) / 1000.0).alias("exclusive_ots000"),
    )


def _signature_pairs(members: DataFrame) -> DataFrame:
    """Weighted co-audience of ordered product pairs from one row per (person, product, weight)."""
    sig = members.groupBy("resp_id", "weight").agg(F.sort_array(F.collect_set("media_id")).alias("sig"))
    packed = sig.groupBy("sig").agg(F.sum("weight").alias("w"))
    pairs = packed.select(
        "w",
        F.explode(
            F.flatten(
                F.transform(
                    "sig", lambda a: F.transform(F.filter("sig", lambda b: b != a), lambda b: F.struct(a.alias("a"), b.alias("b")))
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.a").alias("media_id"), F.col("p.b").alias("other_media_id")).agg(F.sum("w").alias("dupl"))


def web_duplication(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise audience overlap of web products, as people and as row and column percent."""
    study = WebStudy(spark, root)
    reached = study.reached().join(
        study.base_rows().select("resp_id", "weight"), on="resp_id"
    )
    pairs = _signature_pairs(reached)
    reach = reached.groupBy("media_id").agg(F.sum("weight").alias("r"))
    other = reach.select(F.col("media_id").alias("other_media_id"), F.col("r").alias("r2"))
    return pairs.join(reach, on="media_id").join(other, on="other_media_id").select(
        "media_id",
        "other_media_id",
        (F.col("dupl") / 1000.0).alias("dupl_reach000"),
        pct(F.col("dupl"), F.col("r")).alias("row_pct"),
        pct(F.col("dupl"), F.col("r2")).alias("col_pct"),
    )


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily and weekly audience overlap of every pair of websites and of every pair of ad networks.

    People are first grouped by the exact set of sites, or networks, that they
    used on a date or in a week; pairs are made once for each distinct set. The
    sessions and the hits are read once.
    """
    study = WebStudy(spark, root)
    sites = study.pieces().select(F.lit("site").alias("kind"), "resp_id", "date", F.col("media_id").cast("string").alias("object"))
    hits = ad_contacts(study.t.ad_hits, study.panel(), study.first, study.last)
    networks = hits.select(F.lit("ad_network").alias("kind"), "resp_id", "date", F.col("partner").alias("object"))
    used = materialize(sites.distinct().unionByName(networks.distinct()))
    panel = study.panel().select("resp_id", "date", "weight")
    weeks = pn.week_slices(study.first, study.last)
    thursdays = panel.where(F.col("date").isin([pn.period_middle(a, b) for a, b in weeks]))

    def sets(rows: DataFrame, weights: DataFrame, mean: str, over: int, other: str) -> DataFrame:
        found = rows.groupBy("kind", "resp_id", "date").agg(F.array_sort(F.collect_set("object")).alias("objects"))
        weighted = found.join(weights, on=["resp_id", "date"], how="left")
        people = (F.coalesce("weight", F.lit(0.0)) / F.lit(1000.0 * over)).alias(mean)
        return weighted.select("kind", "objects", people, F.lit(0.0).alias(other))

    daily = sets(used, panel, "adr", study.days, "awr")
    by_week = used.withColumn("date", week_monday("date"))
    weekly = sets(by_week, thursdays.withColumn("date", week_monday("date")), "awr", len(weeks), "adr")
    packed = daily.unionByName(weekly).groupBy("kind", "objects").agg(F.sum("adr").alias("adr"), F.sum("awr").alias("awr"))
    both = F.flatten(F.transform("objects", lambda a: F.transform("objects", lambda b: F.struct(a.alias("object"), b.alias("other_object")))))
    pairs = packed.select("kind", "adr", "awr", F.explode(both).alias("pair")).groupBy("kind", "pair.object", "pair.other_object").agg(
        F.sum("adr").alias("adr"), F.sum("awr").alias("awr")
    )
    own = Window.partitionBy("kind", "object")

    def of_own(value: str) -> Column:
        return pct(F.col(value), F.max(F.when(F.col("object") == F.col("other_object"), F.col(value))).over(own))

    return pairs.select(
        "kind",
        "object",
        "other_object",
        F.col("adr").alias("adr_dupl000"),
        F.col("awr").alias("awr_dupl000"),
        of_own("adr").alias("adr_dupl_pct"),
        of_own("awr").alias("awr_dupl_pct"),
    )


SEED = 200001


def audience_also_uses(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Reach of every other web product among the users of a seed product."""
    study = WebStudy(spark, root)
    reached = study.reached().join(
        study.base_rows().select("resp_id", "weight"), on="resp_id"
    )
    seed_users = reached.where(F.col("media_id") == seed).select("resp_id")
    seed_reach = reached.where(F.col("media_id") == seed).agg(F.sum("weight").alias("seed_w"))
    others = reached.where(F.col("media_id") != seed).join(seed_users, on="resp_id", how="left_semi")
    agg = others.groupBy("media_id").agg(F.sum("weight").alias("w"))
    return attach(agg, seed_reach).select(
        "media_id", (F.col("w") / 1000.0).alias("reach000"), pct(F.col("w"), F.col("seed_w")).alias("pct_of_seed")
    )


def hourly_audience(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily reach of each web product and of the whole internet in each hour of the day."""
    study = WebStudy(spark, root)
    hours = vw.hour_pieces(study.pieces().select("resp_id", "media_id", "date", "start_s", "end_s"))
    present = hours.select("resp_id", "media_id", "date", "hour").distinct()
    panel = study.panel().select("resp_id", "date", "weight")
    prod = present.join(panel, on=["resp_id", "date"]).groupBy("media_id", "hour").agg(F.sum("weight").alias("w"))
    inet = (
        present.select("resp_id", "date", "hour").distinct().join(panel, on=["resp_id", "date"])
        .groupBy("hour").agg(F.sum("weight").alias("w")).withColumn("media_id", F.lit(None).cast("long"))
    )
    stats = prod.unionByName(inet).select(F.col("media_id").alias("s_media_id"), F.col("hour").alias("s_hour"), "w")
    ids = study.products().select("media_id").unionByName(
        study.spark.createDataFrame([(None,)], "media_id long")
    )
    grid = ids.withColumn("hour", F.explode(F.sequence(F.lit(5), F.lit(28))))
    cond = F.col("media_id").eqNullSafe(F.col("s_media_id")) & (F.col("hour") == F.col("s_hour"))
    return grid.join(stats, on=cond, how="left").select(
        "media_id", F.col("hour").cast("int").alias("hour"),
        (F.coalesce("w", F.lit(0.0)) / F.lit(float(study.days)) / 1000.0).alias("adr000"),
    )


def hierarchy_members(products: DataFrame) -> DataFrame:
    """(media_id, level, node_id) for the product, its resource and its holding."""
    return products.select(
        "media_id",
        F.explode(
            F.array(
                F.struct(F.lit("product").alias("level"), F.col("media_id").alias("node_id")),
                F.struct(F.lit("resource").alias("level"), F.col("resource_id").alias("node_id")),
                F.struct(F.lit("holding").alias("level"), F.col("holding_id").alias("node_id")),
            )
        ).alias("n"),
    ).select("media_id", "n.level", "n.node_id").where(F.col("node_id").isNotNull())


def _node_reach(study: WebStudy, members: DataFrame, keys: list[str]) -> DataFrame:
    reached = study.reached()
    nodes = reached.join(F.broadcast(members), on="media_id").select("resp_id", *keys).distinct()
    return nodes.join(study.base_rows(), on="resp_id").groupBy(*keys).agg((F.sum("weight") / 1000.0).alias("reach000"))


def hierarchy_reach(spark: SparkSession, root: str) -> DataFrame:
    """Web reach at every level of the holding, resource and product hierarchy, recomputed from people."""
    study = WebStudy(spark, root)
    return _node_reach(study, hierarchy_members(study.products()), ["level", "node_id"])


def theme_reach(spark: SparkSession, root: str) -> DataFrame:
    """Web reach by theme, with themes assigned per product or per resource."""
    study = WebStudy(spark, root)
    members = study.products().select(
        "media_id",
        F.explode(
            F.array(
                F.struct(F.lit("product").alias("mode"), F.col("theme_id").alias("theme_id")),
                F.struct(F.lit("resource").alias("mode"), F.col("resource_theme_id").alias("theme_id")),
            )
        ).alias("m"),
    ).select("media_id", "m.mode", "m.theme_id").where(F.col("theme_id").isNotNull())
    return _node_reach(study, members, ["mode", "theme_id"])


# Age bands of the demographic structure.
AGE_BANDS = [("4-17", 4, 17), ("18-34", 18, 34), ("35-54", 35, 54), ("55+", 55, None)]


def demographic_structure(spark: SparkSession, root: str) -> DataFrame:
    """Audience of each web product by sex and by age band, against its audience and the group's internet audience."""
    study = WebStudy(spark, root)
    reached = materialize(study.reached().join(study.base_rows(), on="resp_id"))
    labelled = reached.select(
        "resp_id",
        "media_id",
        "weight",
        F.explode(
            F.array(
                F.struct(F.lit("sex").alias("breakdown"), F.col("sex").cast("string").alias("value")),
                *[
                    F.struct(F.lit("age").alias("breakdown"), F.when(
                        (F.col("age") >= lo) & (F.lit(True) if hi is None else F.col("age") <= hi), F.lit(label)
                    ).alias("value"))
                    for label, lo, hi in AGE_BANDS
                ],
            )
        ).alias("g"),
    ).select("resp_id", "media_id", "weight", "g.breakdown", "g.value").where(F.col("value").isNotNull())
    per = labelled.groupBy("media_id", "breakdown", "value").agg(F.sum("weight").alias("w"))
    total = reached.groupBy("media_id").agg(F.sum("weight").alias("aud"))
    inet = labelled.select("resp_id", "breakdown", "value", "weight").distinct().groupBy("breakdown", "value").agg(
        F.sum("weight").alias("inet")
    )
    return per.join(total, on="media_id").join(F.broadcast(inet), on=["breakdown", "value"]).select(
        "media_id",
        "breakdown",
        "value",
        (F.col("w") / 1000.0).alias("reach000"),
        pct(F.col("w"), F.col("aud")).alias("pct_of_audience"),
        pct(F.col("w"), F.col("inet")).alias("pct_of_group_internet"),
    )


def ad_contacts(hits: DataFrame, panel_days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Recognised ad hits (one per hit_id) on research dates of the period where the person has a panel row."""
    h = hits.where(F.col("resp_id").isNotNull()).dropDuplicates(["hit_id"]).withColumn(
        "date", research_date_of(epoch_seconds("ts"))
    )
    h = vw.in_dates(h, first, last)
    return h.join(panel_days.select("resp_id", "date"), on=["resp_id", "date"], how="left_semi")


MEDIA_HOLDING = 8000
AD_AGENCY = 90


def media_and_ad_reach(spark: SparkSession, root: str, holding: int = MEDIA_HOLDING, agency: int = AD_AGENCY) -> DataFrame:
    """Joint audience of a group of web products and an agency's online ads, and each side's exclusive part."""
    study = WebStudy(spark, root)
    group = study.products().where(F.col("holding_id") == holding).select("media_id")
    media = contacts_by_day(study).join(group, on="media_id", how="left_semi").groupBy("resp_id").agg(F.sum("contacts").alias("mc"))
    ads = ad_contacts(study.t.ad_hits.where(F.col("agency_id") == agency), study.panel(), study.first, study.last)
    ad = ads.groupBy("resp_id").agg(F.count(F.lit(1)).alias("ac"))
    both = media.join(ad, on="resp_id", how="full").join(study.base_rows().select("resp_id", "weight"), on="resp_id")
    m = F.col("mc").isNotNull()
    a = F.col("ac").isNotNull()
    return both.agg(
        (F.sum(F.when(m, F.col("weight")).otherwise(0.0)) / 1000.0).alias("media_reach000"),
        (F.sum(F.when(a, F.col("weight")).otherwise(0.0)) / 1000.0).alias("ad_reach000"),
        (F.sum("weight") / 1000.0).alias("joint_reach000"),
        (F.sum(F.when(m & ~a, F.col("weight")).otherwise(0.0)) / 1000.0).alias("media_exclusive_reach000"),
        (F.sum(F.when(a & ~m, F.col("weight")).otherwise(0.0)) / 1000.0).alias("ad_exclusive_reach000"),
        (F.sum(F.col("weight") * (F.coalesce("mc", F.lit(0)) + F.coalesce("ac", F.lit(0)))) / 1000.0).alias("joint_ots000"),
    ).select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in [
        "media_reach000", "ad_reach000", "joint_reach000", "media_exclusive_reach000", "ad_exclusive_reach000", "joint_ots000"
    ]])


def _ad_people(study: WebStudy, level: str, dims: tuple[str, ...] = ()) -> DataFrame:
    """Contacts of each person with each ad node, the person's base-day weight, and ids that the node determines."""
    hits = ad_contacts(study.t.ad_hits, study.panel(), study.first, study.last)
    per = hits.groupBy(level, "resp_id").agg(F.count(F.lit(1)).alias("contacts"), *[F.max(c).alias(c) for c in dims])
    return per.join(study.base_rows().select("resp_id", "weight"), on="resp_id", how="left")


def ad_campaign_report(spark: SparkSession, root: str) -> DataFrame:
    """Online ad reach, contacts, frequency and 3+ reach per campaign."""
    study = WebStudy(spark, root)
    people = _ad_people(study, "campaign_id", ("brand_id", "agency_id"))
    w = F.coalesce("weight", F.lit(0.0))
    agg = people.groupBy("campaign_id").agg(
        F.sum(w).alias("r"),
        F.sum(w * F.col("contacts")).alias("o"),
        F.sum(F.when(F.col("contacts") >= 3, w)).alias("r3"),
        F.max("brand_id").alias("brand_id"),
        F.max("agency_id").alias("agency_id"),
    )
    return agg.select(
        "campaign_id",
        "brand_id",
        "agency_id",
        (F.col("r") / 1000.0).alias("reach000"),
        (F.col("o") / 1000.0).alias("ots000"),
        ratio(F.col("o"), F.col("r")).alias("frequency"),
        (F.coalesce("r3", F.lit(0.0)) / 1000.0).alias("reach3_000"),
    )


AD_LEVELS = {"agency": "agency_id", "brand": "brand_id", "campaign": "campaign_id", "ad": "ad_id"}


def post_campaign_frame(study: WebStudy) -> DataFrame:
    """Reach, contacts and reach by contact count of every agency, brand, campaign and ad.

    Hits are first counted per person and ad; each level adds those counts up
    again, so the hits are read and shuffled once.
    """
    ids = list(AD_LEVELS.values())
    hits = ad_contacts(study.t.ad_hits, study.panel(), study.first, study.last)
    per_ad = hits.groupBy("resp_id", *ids).agg(F.count(F.lit(1)).alias("hits"))
    nodes = F.array(*[F.struct(F.lit(level).alias("level"), F.col(c).alias("node_id")) for level, c in AD_LEVELS.items()])
    people = (
        per_ad.select("resp_id", "hits", F.explode(nodes).alias("node"))
        .where(F.col("node.node_id").isNotNull())
        .groupBy("resp_id", "node.level", "node.node_id")
        .agg(F.sum("hits").alias("hits"))
        .join(study.base_rows().select("resp_id", "weight"), on="resp_id")
    )

    def reach(first: int, last: int | None = None) -> Column:
        inside = F.col("hits") >= first if last is None else F.col("hits").between(first, last)
        return F.sum(F.when(inside, F.col("weight")).otherwise(0.0)) / 1000.0

    agg = people.groupBy("level", "node_id").agg(
        F.count(F.lit(1)).alias("unw_reach"),
        reach(1).alias("reach000"),
        (F.sum(F.col("weight") * F.col("hits")) / 1000.0).alias("ots000"),
        reach(1, 2).alias("reach_1_2"),
        reach(3, 4).alias("reach_3_4"),
        reach(5).alias("reach_5"),
    )
    universe = study.base_rows().agg((F.sum("weight") / 1000.0).alias("universe000"))
    return attach(agg, universe).select(
        "level", "node_id", "unw_reach", "reach000", pct(F.col("reach000"), F.col("universe000")).alias("reach_pct"),
        "ots000", "reach_1_2", "reach_3_4", "reach_5",
    )


def post_campaign_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the post-campaign report with its request, and return the report rows."""
    study = WebStudy(spark, root)
    request = {
        "report": "post campaign",
        "dates": [str(study.first), str(study.last)],
        "base_day": str(study.base),
        "levels": list(AD_LEVELS),
        "source": root,
    }
    return saved_report(post_campaign_frame(study), "post_campaign_report", request)


def share_of_voice(spark: SparkSession, root: str) -> DataFrame:
    """Each advertised brand's share of weighted online ad contacts, with days on air and reach."""
    study = WebStudy(spark, root)
    people = _ad_people(study, "brand_id")
    w = F.coalesce("weight", F.lit(0.0))
    agg = people.groupBy("brand_id").agg(F.sum(w * F.col("contacts")).alias("o"), F.sum(w).alias("r"))
    on_air = vw.in_dates(
        study.t.ad_hits.select("brand_id", research_date_of(epoch_seconds("ts")).alias("date")), study.first, study.last
    ).groupBy("brand_id").agg(F.count_distinct("date").cast("long").alias("days"))
    return agg.join(on_air, on="brand_id", how="left").select(
        "brand_id",
        (F.col("o") / 1000.0).alias("ots000"),
        pct(F.col("o"), F.sum("o").over(Window.partitionBy())).alias("sov"),
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        (F.col("r") / 1000.0).alias("reach000"),
    )
