"""TV time-band reports: ratings, share, reach, viewing time and their relatives.

Every job takes ``(spark, root)`` plus request parameters with defaults: the
research dates 2026-03-02 to 2026-03-29, the band 19:00 to 23:00, the targets
'All' and 'W25-54', and the period's middle date as the base day for
cumulative reach. ``m(p, c, d)`` is the seconds of person p's counted viewing
of channel c inside the band of date d (see :mod:`audiora.operators.viewing`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiora.functions.calendar import date_range, day_type, iso_weekday, week_monday
from audiora.functions.stats import nbd_reach_share, pct, ratio
from audiora.functions.timecodes import (
    clock,
    clock_hhmmss,
    clock_label,
    clock_seconds,
    epoch_seconds,
    from_epoch_seconds,
    ntz_literal,
    research_date_of,
)
from audiora.operators import panel as pn
from audiora.operators import reach as rc
from audiora.operators import viewing as vw
from audiora.operators.frames import attach, materialize, one_row
from audiora.session import new_run_dir
from audiora.sources.sinks import export_report, read_report
from audiora.sources.tables import Tables

FIRST = dt.date(2026, 3, 2)
LAST = dt.date(2026, 3, 29)
BAND = (clock(19), clock(23))
WHOLE_DAY = (clock(5), clock(29))
REACH_SECONDS = 60


def n_dates(first: dt.date, last: dt.date) -> int:
    return (last - first).days + 1


def base_date(first: dt.date = FIRST, last: dt.date = LAST) -> dt.date:
    return pn.period_middle(first, last)


def tv_channels(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("kind") == "tv").select("media_id")


def channel_grid(catalog: DataFrame, labels: list[str], column: str = "target") -> DataFrame:
    """Every TV channel once per label, for zero-filled outputs."""
    return tv_channels(catalog).withColumn(column, F.explode(F.array(*[F.lit(x) for x in labels])))


class TvStudy:
    """Lazy frames shared by the time-band jobs of one request."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        first: dt.date = FIRST,
        last: dt.date = LAST,
        band: tuple[int | Column, int | Column] = BAND,
        targets: Mapping[str, Column] | None = None,
        base: dt.date | None = None,
    ):
        self.t = Tables(spark, root)
        self.first, self.last = first, last
        self.band = band
        self.targets = dict(targets) if targets is not None else pn.standard_targets()
        self.base = base or base_date(first, last)
        self.days = n_dates(first, last)

    @property
    def band_length(self) -> int:
        lo, hi = self.band
        return int(hi) - int(lo)

    def panel(self) -> DataFrame:
        return pn.panel_rows(self.t.panel_days, self.first, self.last)

    def base_rows(self) -> DataFrame:
        return pn.base_day_rows(self.panel(), self.base).drop("date")

    def runs(self, by_media: bool = True) -> DataFrame:
        return self._runs(by_media)

    def band_runs(self, by_media: bool = True) -> DataFrame:
        return self._runs(by_media, self.band)

    def _runs(self, by_media: bool, band: tuple[int | Column, int | Column] | None = None) -> DataFrame:
        t = self.t
        return vw.counted_runs(t.media_sessions, t.media_catalog, self.first, self.last, "tv", by_media, band, t.person_parts)

    def viewing(self, by_media: bool = True) -> DataFrame:
        """m(p, c, d) as ``secs`` with the person's panel row of the date (presence required)."""
        keys = ["resp_id", "media_id", "date"] if by_media else ["resp_id", "date"]
        secs = vw.band_seconds(self.band_runs(by_media), keys, *self.band)
        return pn.on_panel_days(secs, self.panel())

    def grid(self) -> DataFrame:
        return channel_grid(self.t.media_catalog, list(self.targets))

    def universe(self) -> DataFrame:
        """Per target: summed daily universes ``u_sum``."""
        return pn.period_universe(self.panel(), self.targets)

    def weighted_seconds(self, viewing: DataFrame | None = None, cell: list[str] | None = None) -> DataFrame:
        """Per cell and target: ``ws`` = sum of weight(p,d) m(p,c,d)."""
        v = viewing if viewing is not None else self.viewing()
        keys = cell if cell is not None else ["media_id"]
        return pn.with_targets(v, self.targets).groupBy(*keys, "target").agg(
            F.sum(F.col("weight") * F.col("secs")).alias("ws")
        )

    def cumulative(self, viewing: DataFrame | None = None, cell: list[str] | None = None) -> DataFrame:
        """Per cell and target: base-day ``reach`` of people with 60 s or more over the period."""
        v = viewing if viewing is not None else self.viewing()
        keys = cell if cell is not None else ["media_id"]
        reached = rc.reached_people(v, keys, threshold=REACH_SECONDS)
        return rc.weighted_reach(reached, self.base_rows(), self.targets, keys)

    def base_universe(self) -> DataFrame:
        return rc.base_universe(self.base_rows(), self.targets)

    def rating_and_reach(self, viewing: DataFrame | None = None, cell: list[str] | None = None) -> DataFrame:
        """Per cell and target: weighted seconds ``ws`` and base-day ``reach``, from one pass over the viewing.

        Viewing is first reduced to one row per person and cell holding the
        person's total seconds and, per target, the weighted seconds of the
        dates the person was in it; the base-day panel row is then attached
        once, so rating and reach come from the same scan and shuffle.
        """
        v = viewing if viewing is not None else self.viewing()
        keys = cell if cell is not None else ["media_id"]
        names = list(self.targets)
        wm = F.col("weight") * F.col("secs")
        per = v.groupBy("resp_id", *keys).agg(
            F.sum("secs").alias("_secs"),
            *[F.sum(F.when(self.targets[n], wm)).alias(f"_ws{i}") for i, n in enumerate(names)],
        )
        joined = per.join(self.base_rows(), on="resp_id", how="left")
        reached = (F.col("_secs") >= REACH_SECONDS) & F.col("weight").isNotNull()
        agg = joined.groupBy(*keys).agg(
            *[F.sum(f"_ws{i}").alias(f"ws{i}") for i in range(len(names))],
            *[F.sum(F.when(reached & self.targets[n], F.col("weight"))).alias(f"r{i}") for i, n in enumerate(names)],
        )
        rows = F.array(*[
            F.struct(F.lit(n).alias("target"), F.col(f"ws{i}").alias("ws"), F.col(f"r{i}").alias("reach"))
            for i, n in enumerate(names)
        ])
        return agg.select(*keys, F.explode(rows).alias("_t")).select(*keys, "_t.target", "_t.ws", "_t.reach")


def _rating_columns(ws: Column, u_sum: Column, days: int, band_len: int) -> list[Column]:
    return [
        (F.coalesce(ws, F.lit(0.0)) / F.lit(float(days * band_len)) / 1000.0).alias("rtg000"),
        pct(F.coalesce(ws, F.lit(0.0)), u_sum * F.lit(float(band_len))).alias("rtg_pct"),
    ]


def _ratings(study: TvStudy, viewing: DataFrame | None = None) -> DataFrame:
    ws = study.weighted_seconds(viewing)
    u = study.universe()
    return (
        study.grid()
        .join(ws, on=["media_id", "target"], how="left")
        .join(F.broadcast(u), on="target", how="left")
        .select("media_id", "target", *_rating_columns(F.col("ws"), F.col("u_sum"), study.days, study.band_length))
    )


def timeband_rating(spark: SparkSession, root: str, **request) -> DataFrame:
    """Average audience of each TV channel in the band over the period, in thousands and percent."""
    return _ratings(TvStudy(spark, root, **request))


def panel_universe(spark: SparkSession, root: str, first: dt.date = FIRST, last: dt.date = LAST) -> DataFrame:
    """Mean daily universe (thousands) and sample of the panel for the base and the target."""
    targets = pn.standard_targets()
    daily = pn.daily_universe(pn.panel_rows(Tables(spark, root).panel_days, first, last), targets)
    days = n_dates(first, last)
    return daily.groupBy("target").agg(
        (F.sum("u") / F.lit(float(days)) / 1000.0).alias("universe000"),
        (F.sum("n") / F.lit(float(days))).alias("sample"),
    )


def viewing_time(spark: SparkSession, root: str, **request) -> DataFrame:
    """Total viewing time in person-minutes, per person-day and per viewer-day."""
    study = TvStudy(spark, root, **request)
    v = pn.with_targets(study.viewing(), study.targets)
    agg = v.groupBy("media_id", "target").agg(
        (F.sum(F.col("weight") * F.col("secs")) / 60.0).alias("taud"),
        F.sum(F.when(F.col("secs") >= REACH_SECONDS, F.col("weight"))).alias("viewer_w"),
    )
    return (
        study.grid()
        .join(agg, on=["media_id", "target"], how="left")
        .join(F.broadcast(study.universe()), on="target", how="left")
        .select(
            "media_id",
            "target",
            F.coalesce("taud", F.lit(0.0)).alias("taud"),
            ratio(F.coalesce("taud", F.lit(0.0)), F.col("u_sum")).alias("atv"),
            ratio(F.col("taud"), F.col("viewer_w")).alias("atv_reach"),
        )
    )


def audience_share(spark: SparkSession, root: str, **request) -> DataFrame:
    """Each TV channel's share of all TV viewing time in the band, per target."""
    study = TvStudy(spark, root, **request)
    ws = study.weighted_seconds()
    grid = study.grid().join(ws, on=["media_id", "target"], how="left").withColumn("ws", F.coalesce("ws", F.lit(0.0)))
    return grid.select("media_id", "target", pct(F.col("ws"), F.sum("ws").over(Window.partitionBy("target"))).alias("share"))


def cumulative_reach(spark: SparkSession, root: str, **request) -> DataFrame:
    """People reached at least 60 s by each TV channel in the band over the period, on base-day weights."""
    study = TvStudy(spark, root, **request)
    return _reach_frame(study)


def _reach_frame(study: TvStudy) -> DataFrame:
    reach = study.cumulative()
    uni = study.base_universe()
    return (
        study.grid()
        .join(reach, on=["media_id", "target"], how="left")
        .join(F.broadcast(uni), on="target", how="left")
        .select(
            "media_id",
            "target",
            (F.coalesce("reach", F.lit(0.0)) / 1000.0).alias("reach000"),
            pct(F.coalesce("reach", F.lit(0.0)), F.col("universe")).alias("reach_pct"),
        )
    )


def average_reach(spark: SparkSession, root: str, **request) -> DataFrame:
    """Mean daily and mean weekly reach of each TV channel in the band.

    One pass over the viewing: rows are reduced to person, channel and week,
    carrying the week's seconds and, per target, the weights of the dates with
    60 s or more; the week's Thursday panel row is attached once.
    """
    study = TvStudy(spark, root, **request)
    names = list(study.targets)
    v = study.viewing().withColumn("week", week_monday("date"))
    day_reached = F.col("secs") >= REACH_SECONDS
    per_week = v.groupBy("resp_id", "media_id", "week").agg(
        F.sum("secs").alias("_wsecs"),
        *[F.sum(F.when(day_reached & study.targets[n], F.col("weight"))).alias(f"_d{i}") for i, n in enumerate(names)],
    )
    weeks = pn.week_slices(study.first, study.last)
    thursdays = [pn.period_middle(a, b) for a, b in weeks]
    week_base = (
        study.panel()
        .where(F.col("date").isin([F.lit(d) for d in thursdays]))
        .withColumn("week", week_monday("date"))
        .drop("date")
    )
    joined = per_week.join(week_base, on=["resp_id", "week"], how="left")
    week_reached = (F.col("_wsecs") >= REACH_SECONDS) & F.col("weight").isNotNull()
    agg = joined.groupBy("media_id").agg(
        *[F.sum(f"_d{i}").alias(f"d{i}") for i in range(len(names))],
        *[F.sum(F.when(week_reached & study.targets[n], F.col("weight"))).alias(f"w{i}") for i, n in enumerate(names)],
    )
    rows = F.array(*[
        F.struct(F.lit(n).alias("target"), F.col(f"d{i}").alias("daily_sum"), F.col(f"w{i}").alias("reach"))
        for i, n in enumerate(names)
    ])
    long = agg.select("media_id", F.explode(rows).alias("_t")).select("media_id", "_t.target", "_t.daily_sum", "_t.reach")
    return (
        study.grid()
        .join(long, on=["media_id", "target"], how="left")
        .join(F.broadcast(study.universe()), on="target", how="left")
        .select(
            "media_id",
            "target",
            (F.coalesce("daily_sum", F.lit(0.0)) / F.lit(float(study.days)) / 1000.0).alias("av_reach000"),
            pct(F.coalesce("daily_sum", F.lit(0.0)), F.col("u_sum")).alias("av_reach_pct"),
            (F.coalesce("reach", F.lit(0.0)) / F.lit(float(len(weeks))) / 1000.0).alias("av_wk_reach000"),
        )
    )


def total_tv(spark: SparkSession, root: str, **request) -> DataFrame:
    """Total-TV rating, reach and viewing time, any channel counting as one medium."""
    study = TvStudy(spark, root, **request)
    v = study.viewing(by_media=False).withColumn("medium", F.lit("tv"))
    both = study.rating_and_reach(v, cell=["medium"]).drop("medium")
    targets = spark.createDataFrame([(name,) for name in study.targets], "target string")
    return (
        targets.join(both, on="target", how="left")
        .join(F.broadcast(study.universe()), on="target", how="left")
        .join(F.broadcast(study.base_universe()), on="target", how="left")
        .select(
            "target",
            *[
                c.alias("ttv_" + n)
                for c, n in zip(
                    _rating_columns(F.coalesce("ws", F.lit(0.0)), F.col("u_sum"), study.days, study.band_length),
                    ["rtg000", "rtg_pct"],
                )
            ],
            (F.coalesce("reach", F.lit(0.0)) / 1000.0).alias("ttv_reach000"),
            pct(F.coalesce("reach", F.lit(0.0)), F.col("universe")).alias("ttv_reach_pct"),
            ratio(F.coalesce("ws", F.lit(0.0)) / 60.0, F.col("u_sum")).alias("ttv_atv"),
        )
    )


def target_affinity(spark: SparkSession, root: str, **request) -> DataFrame:
    """Affinity and saturation of W25-54 against All for each channel's rating and reach."""
    study = TvStudy(spark, root, **request)
    both = study.rating_and_reach()
    vals = (
        study.grid()
        .join(both, on=["media_id", "target"], how="left")
        .join(F.broadcast(study.universe()), on="target", how="left")
        .join(F.broadcast(study.base_universe()), on="target", how="left")
        .select(
            "media_id",
            "target",
            *_rating_columns(F.col("ws"), F.col("u_sum"), study.days, study.band_length),
            (F.coalesce("reach", F.lit(0.0)) / 1000.0).alias("reach000"),
            pct(F.coalesce("reach", F.lit(0.0)), F.col("universe")).alias("reach_pct"),
        )
    )
    stats = ["rtg000", "rtg_pct", "reach000", "reach_pct"]
    wide = vals.groupBy("media_id").agg(
        *[F.max(F.when(F.col("target") == pn.ALL, F.col(c))).alias("b_" + c) for c in stats],
        *[F.max(F.when(F.col("target") == pn.W25_54, F.col(c))).alias(c) for c in stats],
    )
    return wide.select(
        "media_id",
        pct(F.col("rtg_pct"), F.col("b_rtg_pct")).alias("tg_affin_pct"),
        pct(F.col("reach_pct"), F.col("b_reach_pct")).alias("tg_affin_reach_pct"),
        pct(F.col("rtg000"), F.col("b_rtg000")).alias("tg_sat_pct"),
        pct(F.col("reach000"), F.col("b_reach000")).alias("tg_sat_reach_pct"),
    )


def audience_age(spark: SparkSession, root: str, **request) -> DataFrame:
    """Viewing-time-weighted average age of each channel's audience in the band."""
    study = TvStudy(spark, root, **{"targets": {pn.ALL: pn.all_people()}, **request})
    v = study.viewing()
    return v.groupBy("media_id").agg(
        ratio(F.sum(F.col("weight") * F.col("secs") * F.col("age")), F.sum(F.col("weight") * F.col("secs"))).alias(
            "avg_age"
        )
    )


def channel_profile(spark: SparkSession, root: str, **request) -> DataFrame:
    """Share, average audience age and percent women of each channel with viewing."""
    study = TvStudy(spark, root, **{"targets": {pn.ALL: pn.all_people()}, **request})
    v = study.viewing()
    wm = F.col("weight") * F.col("secs")
    per = v.groupBy("media_id").agg(
        F.sum(wm).alias("ws"),
        F.sum(wm * F.col("age")).alias("wsa"),
        F.sum(F.when(F.col("sex") == 2, wm)).alias("wsf"),
    )
    total = F.sum("ws").over(Window.partitionBy())
    return per.select(
        "media_id",
        pct(F.col("ws"), total).alias("share"),
        ratio(F.col("wsa"), F.col("ws")).alias("avg_age"),
        pct(F.coalesce("wsf", F.lit(0.0)), F.col("ws")).alias("women_pct"),
    )


# Minute bands of conditional reach, both ends included.
CONDITIONAL_BANDS = [("1-4", 1, 4), ("5-14", 5, 14), ("15+", 15, None)]


def conditional_reach(spark: SparkSession, root: str, **request) -> DataFrame:
    """Reach by minutes viewed in the band: total time, or the longest unbroken run."""
    study = TvStudy(spark, root, **{"targets": {pn.ALL: pn.all_people()}, **request})
    pieces = study.band_runs().join(study.panel().select("resp_id", "date"), on=["resp_id", "date"], how="left_semi")
    per_person = pieces.groupBy("resp_id", "media_id").agg(
        F.floor(F.sum(F.col("end_s") - F.col("start_s")) / 60).alias("total"),
        F.floor(F.max(F.col("end_s") - F.col("start_s")) / 60).alias("unbroken"),
    )
    modes = per_person.select(
        "resp_id",
        "media_id",
        F.explode(F.array(
            F.struct(F.lit("total").alias("mode"), F.col("total").alias("minutes")),
            F.struct(F.lit("unbroken").alias("mode"), F.col("unbroken").alias("minutes")),
        )).alias("m"),
    ).select("resp_id", "media_id", "m.mode", "m.minutes")
    banded = modes.withColumn("band", F.explode(rc.band_labels(F.col("minutes"), CONDITIONAL_BANDS)))
    reach = banded.join(study.base_rows(), on="resp_id", how="inner").groupBy("media_id", "mode", "band").agg(
        F.sum("weight").alias("reach")
    )
    grid = rc.band_grid(channel_grid(study.t.media_catalog, ["total", "unbroken"], "mode"), CONDITIONAL_BANDS)
    return grid.join(reach, on=["media_id", "mode", "band"], how="left").select(
        "media_id", "mode", "band", (F.coalesce("reach", F.lit(0.0)) / 1000.0).alias("reach000")
    )


def daypart_curve(spark: SparkSession, root: str) -> DataFrame:
    """Rating and share of each channel in every hour of the research day, over the period."""
    study = TvStudy(spark, root, band=WHOLE_DAY, targets={pn.ALL: pn.all_people()})
    hours = vw.hour_pieces(study.runs()).groupBy("resp_id", "media_id", "date", "hour").agg(F.sum("secs").alias("secs"))
    v = hours.join(study.panel(), on=["resp_id", "date"], how="inner")
    ws = v.groupBy("media_id", "hour").agg(F.sum(F.col("weight") * F.col("secs")).alias("ws"))
    per_hour = ws.groupBy("hour").agg(F.sum("ws").alias("all_ws"))
    grid = tv_channels(study.t.media_catalog).withColumn("hour", F.explode(F.sequence(F.lit(5), F.lit(28))))
    return (
        grid.join(ws, on=["media_id", "hour"], how="left")
        .join(F.broadcast(per_hour), on="hour", how="left")
        .select(
            "media_id",
            F.col("hour").cast("int").alias("hour"),
            (F.coalesce("ws", F.lit(0.0)) / F.lit(float(study.days * 3600)) / 1000.0).alias("rtg000"),
            pct(F.coalesce("ws", F.lit(0.0)), F.col("all_ws")).alias("share"),
        )
    )


def regional_channel_rating(spark: SparkSession, root: str) -> DataFrame:
    """Rate regional channels only on residents of the cities where each is measured."""
    study = TvStudy(spark, root, targets={pn.ALL: pn.all_people()})
    cat = study.t.media_catalog
    regional = cat.where((F.col("kind") == "tv") & F.col("region_id").isNotNull())
    cities = regional.select("media_id", F.explode("cities").alias("city")).distinct()
    v = materialize(study.viewing().join(cities, on=["media_id", "city"], how="left_semi"))
    ws = v.groupBy("media_id").agg(F.sum(F.col("weight") * F.col("secs")).alias("ws"))
    by_city = study.panel().groupBy("city").agg(F.sum("weight").alias("weight"))
    uni = by_city.join(cities, on="city").groupBy("media_id").agg(F.sum("weight").alias("u_sum"))
    reached = rc.reached_people(v, ["media_id"], threshold=REACH_SECONDS)
    base = study.base_rows()
    reach = (
        reached.join(base, on="resp_id", how="inner")
        .join(cities, on=["media_id", "city"], how="left_semi")
        .groupBy("media_id")
        .agg(F.sum("weight").alias("reach"))
    )
    return (
        regional.select("media_id", "region_id")
        .join(ws, on="media_id", how="left")
        .join(uni, on="media_id", how="left")
        .join(reach, on="media_id", how="left")
        .select(
            "media_id",
            F.col("region_id").cast("int"),
            *_rating_columns(F.col("ws"), F.col("u_sum"), study.days, study.band_length),
            (F.coalesce("reach", F.lit(0.0)) / 1000.0).alias("reach000"),
        )
    )


# Weekday-dependent bands: Monday to Friday 18:00-23:00, weekends 10:00-14:00.
WEEKDAY_BAND = (clock(18), clock(23))
WEEKEND_BAND = (clock(10), clock(14))


def weekday_timeband_rating(spark: SparkSession, root: str) -> DataFrame:
    """Ratings on weekdays and weekends, each with its own band."""
    is_weekday = iso_weekday("date") <= 5
    lo = F.when(is_weekday, F.lit(WEEKDAY_BAND[0])).otherwise(F.lit(WEEKEND_BAND[0]))
    hi = F.when(is_weekday, F.lit(WEEKDAY_BAND[1])).otherwise(F.lit(WEEKEND_BAND[1]))
    study = TvStudy(spark, root, band=(lo, hi), targets={pn.ALL: pn.all_people()})
    v = study.viewing().withColumn("day_type", day_type("date"))
    ws = v.groupBy("media_id", "day_type").agg(F.sum(F.col("weight") * F.col("secs")).alias("ws"))
    dates = date_range(study.first, study.last)
    weekdays = sum(1 for d in dates if d.isoweekday() <= 5)
    weekends = len(dates) - weekdays
    divisor = F.when(
        F.col("day_type") == "weekday", F.lit(float(weekdays * (WEEKDAY_BAND[1] - WEEKDAY_BAND[0])))
    ).otherwise(F.lit(float(weekends * (WEEKEND_BAND[1] - WEEKEND_BAND[0]))))
    grid = channel_grid(study.t.media_catalog, ["weekday", "weekend"], "day_type")
    return grid.join(ws, on=["media_id", "day_type"], how="left").select(
        "media_id", "day_type", (F.coalesce("ws", F.lit(0.0)) / divisor / 1000.0).alias("rtg000")
    )


def separate_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    """Ratings split by sex, by income and by week, each separately (not crossed)."""
    study = TvStudy(spark, root, targets={pn.ALL: pn.all_people()})

    def labels(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bd",
            F.explode(F.array(
                F.struct(F.lit("sex").alias("breakdown"), F.col("sex").cast("string").alias("value")),
                F.struct(F.lit("income").alias("breakdown"), F.coalesce(F.col("income").cast("string"), F.lit("null")).alias("value")),
                F.struct(F.lit("week").alias("breakdown"), week_monday("date").cast("string").alias("value")),
            )),
        ).select("*", "bd.breakdown", "bd.value").drop("bd")

    v = labels(study.viewing())
    ws = v.groupBy("media_id", "breakdown", "value").agg(F.sum(F.col("weight") * F.col("secs")).alias("ws"))
    uni = labels(study.panel()).groupBy("breakdown", "value").agg(
        F.sum("weight").alias("u_sum"), F.count_distinct("date").alias("n_dates")
    )
    days = F.when(F.col("breakdown") == "week", F.lit(7.0)).otherwise(F.lit(float(study.days)))
    cells = uni.select("breakdown", "value", "u_sum")
    channels = tv_channels(study.t.media_catalog)
    zero_grid = _value_grid(channels, cells)
    L = study.band_length
    return zero_grid.join(ws, on=["media_id", "breakdown", "value"], how="left").select(
        "media_id",
        "breakdown",
        "value",
        (F.coalesce("ws", F.lit(0.0)) / (days * F.lit(float(L))) / 1000.0).alias("rtg000"),
        pct(F.coalesce("ws", F.lit(0.0)), F.col("u_sum") * F.lit(float(L))).alias("rtg_pct"),
    )


def _value_grid(channels: DataFrame, cells: DataFrame) -> DataFrame:
    """Every channel once per breakdown value (a few dozen values)."""
    return attach(channels, cells)


# Named scenarios of the scenario grid.
def scenario_targets() -> dict[str, Column]:
    return {
        pn.ALL: pn.all_people(),
        pn.W25_54: pn.women_25_54(),
        "Men 18+": (F.col("sex") == 1) & (F.col("age") >= 18),
        "Kids 4-17": F.col("age").between(4, 17),
    }


def scenario_places() -> dict[str, Column]:
    return {
        "home": F.col("location") == 1,
        "out_of_home": F.col("location") == 2,
        "any": F.lit(True),
    }


def scenario_grid(spark: SparkSession, root: str) -> DataFrame:
    """Ratings for every combination of named targets and places, from one scan of the sessions."""
    study = TvStudy(spark, root, targets=scenario_targets())
    places = scenario_places()
    t = study.t
    sess = vw.valid_sessions(t.media_sessions, t.media_catalog, "tv", study.first, study.last, extra=["location"])
    sess = pn.with_targets(sess, places, column="place").drop("location")
    pieces = vw.clip_runs(vw.in_dates(vw.split_research_days(sess), study.first, study.last), *study.band)
    runs = vw.union_runs(pieces, ["resp_id", "media_id", "place", "date"], parts=t.person_parts)
    secs = vw.band_seconds(runs, ["resp_id", "media_id", "place", "date"], *study.band)
    v = pn.on_panel_days(secs, study.panel())
    ws = study.weighted_seconds(v, ["media_id", "place"])
    grid = study.grid().withColumn("place", F.explode(F.array(*[F.lit(p) for p in places])))
    return (
        grid.join(ws, on=["media_id", "target", "place"], how="left")
        .join(F.broadcast(study.universe()), on="target", how="left")
        .select("media_id", "target", "place", *_rating_columns(F.col("ws"), F.col("u_sum"), study.days, study.band_length))
    )


def household_reach(spark: SparkSession, root: str, **request) -> DataFrame:
    """Cumulative reach, sample and universe of each channel with the household as the unit."""
    study = TvStudy(spark, root, **request)
    t = study.t
    pieces = vw.in_dates(
        vw.split_research_days(vw.valid_sessions(t.media_sessions, t.media_catalog, "tv", study.first, study.last)),
        study.first,
        study.last,
    )
    panel = study.panel()
    with_hh = pieces.join(panel.select("resp_id", "date", "household_id"), on=["resp_id", "date"], how="inner")
    runs = vw.union_runs(with_hh.drop("resp_id"), ["household_id", "media_id", "date"])
    secs = vw.band_seconds(runs, ["household_id", "media_id", "date"], *study.band)
    totals = secs.groupBy("household_id", "media_id").agg(F.sum("secs").alias("secs"))
    reached = totals.where(F.col("secs") >= REACH_SECONDS).select("household_id", "media_id")
    base = (
        pn.base_day_rows(panel, study.base)
        .groupBy("household_id")
        .agg(F.max("household_weight").alias("hw"))
    )
    reach = reached.join(base, on="household_id", how="inner").groupBy("media_id").agg(F.sum("hw").alias("reach"))
    uni = base.agg(F.sum("hw").alias("universe"), F.count(F.lit(1)).alias("sample"))
    return (
        tv_channels(t.media_catalog)
        .join(reach, on="media_id", how="left")
        .transform(lambda df: attach(df, uni))
        .select(
            "media_id",
            (F.coalesce("reach", F.lit(0.0)) / 1000.0).alias("reach000"),
            pct(F.coalesce("reach", F.lit(0.0)), F.col("universe")).alias("reach_pct"),
            (F.col("universe") / 1000.0).alias("universe000"),
            F.col("sample").cast("long").alias("sample"),
        )
    )


def _pairs(members: DataFrame, key: list[str], weight: str = "weight") -> DataFrame:
    """Weighted co-membership of ordered pairs of channels.

    People are first grouped by the exact set of channels they reached (their
    signature), so the pairs are expanded once per distinct signature and
    cell, not once per person. A signature holds at most the catalogue's
    channels.
    """
    sig = members.groupBy("resp_id", *key, weight).agg(F.sort_array(F.collect_set("media_id")).alias("sig"))
    packed = sig.groupBy(*key, "sig").agg(F.sum(weight).alias("w"))
    pairs = packed.select(
        *key,
        "w",
        F.explode(
            F.flatten(
                F.transform(
                    "sig",
                    lambda a: F.transform(F.filter("sig", lambda b: b != a), lambda b: F.struct(a.alias("a"), b.alias("b"))),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(*key, F.col("p.a").alias("main_media_id"), F.col("p.b").alias("other_media_id")).agg(
        F.sum("w").alias("dupl")
    )


def channel_duplication(spark: SparkSession, root: str, **request) -> DataFrame:
    """Audience overlap of ordered pairs of TV channels, cumulative and mean daily."""
    study = TvStudy(spark, root, **{"targets": {pn.ALL: pn.all_people()}, **request})
    v = materialize(study.viewing().select("resp_id", "media_id", "date", "secs", "weight"))
    reached = rc.reached_people(v, ["media_id"], threshold=REACH_SECONDS)
    base = study.base_rows().select("resp_id", "weight")
    cum = _pairs(reached.join(base, on="resp_id", how="inner"), [])
    reach = reached.join(base, on="resp_id").groupBy("media_id").agg(F.sum("weight").alias("main_reach"))
    daily_members = v.where(F.col("secs") >= REACH_SECONDS).select("resp_id", "media_id", "date", "weight")
    daily = _pairs(daily_members, ["date"]).groupBy("main_media_id", "other_media_id").agg(
        F.sum("dupl").alias("daily_sum")
    )
    grid = ordered_pairs(tv_channels(study.t.media_catalog))
    return (
        grid.join(cum, on=["main_media_id", "other_media_id"], how="left")
        .join(reach.withColumnRenamed("media_id", "main_media_id"), on="main_media_id", how="left")
        .join(daily, on=["main_media_id", "other_media_id"], how="left")
        .select(
            "main_media_id",
            "other_media_id",
            (F.coalesce("dupl", F.lit(0.0)) / 1000.0).alias("cum_dupl000"),
            pct(F.coalesce("dupl", F.lit(0.0)), F.col("main_reach")).alias("cum_dupl_pct"),
            (F.coalesce("daily_sum", F.lit(0.0)) / F.lit(float(study.days)) / 1000.0).alias("dupl_av_reach000"),
        )
    )


def ordered_pairs(media: DataFrame) -> DataFrame:
    """Every ordered pair of different media of a catalogue list, built from one array without a join."""
    packed = media.agg(F.sort_array(F.collect_set("media_id")).alias("ids"))
    return packed.select(
        F.explode(
            F.flatten(
                F.transform("ids", lambda a: F.transform(F.filter("ids", lambda b: b != a), lambda b: F.struct(a.alias("a"), b.alias("b"))))
            )
        ).alias("p")
    ).select(F.col("p.a").alias("main_media_id"), F.col("p.b").alias("other_media_id"))


def channel_group_members(catalog: DataFrame) -> DataFrame:
    """(group_name, media_id): one group per network, the thematic channels, the national channels."""
    tv = catalog.where(F.col("kind") == "tv")
    labels = F.filter(
        F.array(
            F.when(F.col("network_id").isNotNull(), F.concat(F.lit("network:"), F.col("network_id").cast("string"))),
            F.when(F.col("theme_id").isNotNull(), F.lit("thematic")),
            F.when(F.col("region_id").isNull(), F.lit("national")),
        ),
        lambda x: x.isNotNull(),
    )
    return tv.select("media_id", F.explode(labels).alias("group_name"))


def channel_groups(spark: SparkSession, root: str, **request) -> DataFrame:
    """Unduplicated reach and rating of overlapping groups of TV channels."""
    study = TvStudy(spark, root, **{"targets": {pn.ALL: pn.all_people()}, **request})
    t = study.t
    members = channel_group_members(t.media_catalog)
    pieces = vw.in_dates(
        vw.split_research_days(vw.valid_sessions(t.media_sessions, t.media_catalog, "tv", study.first, study.last)),
        study.first,
        study.last,
    )
    grouped = vw.clip_runs(pieces, *study.band).join(F.broadcast(members), on="media_id", how="inner").drop("media_id")
    runs = vw.union_runs(grouped, ["resp_id", "group_name", "date"], parts=t.person_parts)
    secs = vw.band_seconds(runs, ["resp_id", "group_name", "date"], *study.band)
    v = pn.on_panel_days(secs, study.panel().select("resp_id", "date", "weight"))
    people = v.groupBy("resp_id", "group_name").agg(
        F.sum("secs").alias("secs"), F.sum(F.col("weight") * F.col("secs")).alias("ws")
    )
    base = study.base_rows().select("resp_id", "weight")
    counted = people.join(base, on="resp_id", how="left").groupBy("group_name").agg(
        F.sum(F.when(F.col("secs") >= REACH_SECONDS, F.col("weight"))).alias("reach"), F.sum("ws").alias("ws")
    )
    return (
        members.select("group_name").distinct()
        .join(counted, on="group_name", how="left")
        .select(
            "group_name",
            (F.coalesce("reach", F.lit(0.0)) / 1000.0).alias("reach000"),
            (F.coalesce("ws", F.lit(0.0)) / F.lit(float(study.days * study.band_length)) / 1000.0).alias("rtg000"),
        )
    )


SEGMENT_CHANNEL = 1001
SEGMENT_FIRST = dt.date(2026, 3, 2)
SEGMENT_LAST = dt.date(2026, 3, 15)
FOLLOWUP_FIRST = dt.date(2026, 3, 16)
FOLLOWUP_LAST = dt.date(2026, 3, 29)


def segment_frame(
    spark: SparkSession, root: str, channel: int = SEGMENT_CHANNEL, first: dt.date = SEGMENT_FIRST, last: dt.date = SEGMENT_LAST
) -> DataFrame:
    """'watchers' (60 s or more of the channel over the dates) and 'not_watchers' (the rest of the panel)."""
    study = TvStudy(spark, root, first, last, band=WHOLE_DAY, targets={pn.ALL: pn.all_people()})
    v = study.viewing().where(F.col("media_id") == channel)
    watchers = rc.reached_people(v, [], threshold=REACH_SECONDS)
    population = study.panel().select("resp_id").distinct()
    flagged = population.join(watchers.withColumn("_w", F.lit(True)), on="resp_id", how="left")
    return flagged.select(
        F.when(F.col("_w"), F.lit("watchers")).otherwise(F.lit("not_watchers")).alias("segment"), "resp_id"
    )


def save_segments(segments: DataFrame, path: str) -> DataFrame:
    """Write a new segment table for reuse as a target in later periods, partitioned by segment."""
    segments.write.partitionBy("segment").parquet(path)
    return segments.sparkSession.read.parquet(path).select("segment", "resp_id")


def viewer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Save the viewers and non-viewers of channel 1001 in the first half of the period."""
    return save_segments(segment_frame(spark, root), new_run_dir(spark, f"segments/channel_{SEGMENT_CHANNEL}"))


def segment_followup(spark: SparkSession, root: str) -> DataFrame:
    """Rate every channel in the later period among the people of each saved segment."""
    segments = viewer_segments(spark, root)
    study = TvStudy(spark, root, FOLLOWUP_FIRST, FOLLOWUP_LAST, band=WHOLE_DAY, targets={pn.ALL: pn.all_people()})
    v = materialize(study.viewing().join(segments, on="resp_id", how="inner"))
    ws = v.groupBy("segment", "media_id").agg(F.sum(F.col("weight") * F.col("secs")).alias("ws"))
    reached = rc.reached_people(v, ["segment", "media_id"], threshold=REACH_SECONDS)
    reach = reached.join(study.base_rows(), on="resp_id", how="inner").groupBy("segment", "media_id").agg(
        F.sum("weight").alias("reach")
    )
    names = segments.select("segment").distinct()
    grid = attach(tv_channels(study.t.media_catalog), names)
    return (
        grid.join(ws, on=["segment", "media_id"], how="left")
        .join(reach, on=["segment", "media_id"], how="left")
        .select(
            "segment",
            "media_id",
            (F.coalesce("ws", F.lit(0.0)) / F.lit(float(study.days * study.band_length)) / 1000.0).alias("rtg000"),
            (F.coalesce("reach", F.lit(0.0)) / 1000.0).alias("reach000"),
        )
    )


PLAYBACK_MODES = ["live", "same_day", "consolidated"]
# Recorded viewing counts up to this many days after the broadcast.
PLAYBACK_DAYS = 28


def playback_rating(spark: SparkSession, root: str) -> DataFrame:
    """Live, same-day and consolidated ratings, recorded viewing credited to broadcast time."""
    study = TvStudy(spark, root, targets={pn.ALL: pn.all_people()})
    t = study.t
    lo, hi = vw.period_bounds(study.first, study.last)
    sess = (
        t.media_sessions.where(F.col("end_ts").isNotNull() & (F.col("end_ts") > F.col("start_ts")))
        .where((F.col("end_ts") > ntz_literal(lo)) & (F.col("start_ts") < ntz_literal(hi + dt.timedelta(days=PLAYBACK_DAYS))))
        .join(vw.media_of_kind(t.media_catalog, "tv"), on="media_id", how="left_semi")
    )
    recorded = F.col("playback").isin(1, 2) & F.col("broadcast_ts").isNotNull()
    shift = F.when(recorded, epoch_seconds("broadcast_ts") - epoch_seconds("start_ts")).otherwise(F.lit(0).cast("long"))
    modes = F.filter(
        F.array(
            F.when(F.col("playback") == 0, F.lit("live")),
            F.when(F.col("playback").isin(0, 1), F.lit("same_day")),
            F.lit("consolidated"),
        ),
        lambda x: x.isNotNull(),
    )
    base = sess.select(
        "resp_id",
        "media_id",
        epoch_seconds("start_ts").alias("start_s"),
        epoch_seconds("end_ts").alias("end_s"),
        shift.alias("shift"),
        F.explode(modes).alias("mode"),
    )
    # Presence and weight come from the research date the viewing happened.
    watched = vw.split_research_days(base).withColumnRenamed("date", "view_date")
    credited = watched.withColumn("start_s", F.col("start_s") + F.col("shift")).withColumn(
        "end_s", F.col("end_s") + F.col("shift")
    )
    pieces = vw.clip_runs(vw.in_dates(vw.split_research_days(credited), study.first, study.last), *study.band)
    runs = vw.union_runs(pieces.drop("shift"), ["resp_id", "media_id", "mode", "date", "view_date"], parts=t.person_parts)
    secs = vw.band_seconds(runs, ["resp_id", "media_id", "mode", "date", "view_date"], *study.band)
    v = pn.on_panel_days(secs, pn.panel_rows(t.panel_days).select("resp_id", "date", "weight"), "view_date")
    ws = v.groupBy("media_id", "mode").agg(F.sum(F.col("weight") * F.col("secs")).alias("ws"))
    grid = channel_grid(t.media_catalog, PLAYBACK_MODES, "mode")
    return grid.join(ws, on=["media_id", "mode"], how="left").select(
        "media_id",
        "mode",
        (F.coalesce("ws", F.lit(0.0)) / F.lit(float(study.days * study.band_length)) / 1000.0).alias("rtg000"),
    )


def base_day_weights(spark: SparkSession, root: str, first: dt.date = FIRST, last: dt.date = LAST) -> DataFrame:
    """The panel and weights fixed for cumulative reach: the middle date of the period and of each week."""
    panel = pn.panel_rows(Tables(spark, root).panel_days, first, last)
    slices = [("period", pn.period_middle(first, last))] + [
        (str(a), pn.period_middle(a, b)) for a, b in pn.week_slices(first, last)
    ]
    mapping = spark.createDataFrame(slices, "slice string, base_date date")
    return panel.join(F.broadcast(mapping), panel["date"] == mapping["base_date"], how="inner").select(
        "slice", "base_date", "resp_id", "weight", "household_weight"
    )


def viewing_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each person's unbroken viewing runs per TV channel and research date (panel presence not required)."""
    t = Tables(spark, root)
    pieces = vw.split_research_days(vw.valid_sessions(t.media_sessions, t.media_catalog, "tv"))
    runs = vw.union_runs(pieces, ["resp_id", "media_id", "date"], parts=t.person_parts)
    return runs.select(
        "resp_id",
        "media_id",
        F.col("date").alias("research_date"),
        from_epoch_seconds("start_s").alias("run_start"),
        from_epoch_seconds("end_s").alias("run_end"),
        (F.col("end_s") - F.col("start_s")).cast("long").alias("seconds"),
    )


GROUP_CHANNEL = 1001
GROUPS = 3


def _viewer_seconds(spark: SparkSession, root: str, channel: int) -> DataFrame:
    study = TvStudy(spark, root, band=WHOLE_DAY, targets={pn.ALL: pn.all_people()})
    v = study.viewing().where(F.col("media_id") == channel)
    totals = v.groupBy("resp_id").agg(F.sum("secs").cast("long").alias("seconds"))
    return totals.where(F.col("seconds") >= REACH_SECONDS)


def _ordered_positions(viewers: DataFrame) -> DataFrame:
    """Rank (1-based) and running seconds of viewers ordered by (seconds, resp_id), without a global window.

    Viewers are first counted per distinct seconds value (a table bounded by
    the number of distinct durations); a running sum over that small table
    gives each value's offset, and ranks inside one value come from a window
    partitioned by the value.
    """
    per_value = viewers.groupBy("seconds").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.orderBy("seconds").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_value.select(
        "seconds",
        F.coalesce(F.sum("cnt").over(w), F.lit(0)).alias("count_before"),
        F.coalesce(F.sum(F.col("cnt") * F.col("seconds")).over(w), F.lit(0)).alias("secs_before"),
    )
    inner = Window.partitionBy("seconds").orderBy("resp_id")
    ranked = viewers.withColumn("_k", F.row_number().over(inner))
    return ranked.join(offsets, on="seconds", how="inner").select(
        "resp_id",
        "seconds",
        (F.col("count_before") + F.col("_k")).alias("rank"),
        (F.col("secs_before") + F.col("_k") * F.col("seconds")).alias("running"),
    )


def viewer_groups_by_count(spark: SparkSession, root: str, channel: int = GROUP_CHANNEL, groups: int = GROUPS) -> DataFrame:
    """Viewers of a channel cut into ``groups`` of equal head count by viewing time (1 is lightest)."""
    pos = _ordered_positions(_viewer_seconds(spark, root, channel))
    total = pos.agg(F.count(F.lit(1)).alias("n"))
    j = attach(pos, total)
    q = F.floor(F.col("n") / groups)
    r = F.col("n") % groups
    big = r * (q + 1)
    group = F.when(F.col("rank") <= big, F.ceil(F.col("rank") / (q + 1))).otherwise(
        r + F.ceil((F.col("rank") - big) / q)
    )
    return j.select("resp_id", "seconds", group.cast("int").alias("group"))


def viewer_groups_by_time(spark: SparkSession, root: str, channel: int = GROUP_CHANNEL, groups: int = GROUPS) -> DataFrame:
    """Viewers cut into groups each holding an equal share of the channel's viewing time."""
    pos = _ordered_positions(_viewer_seconds(spark, root, channel))
    total = pos.agg(F.sum("seconds").alias("total"))
    j = attach(pos, total)
    g = F.ceil(F.try_divide(F.col("running") * groups, F.col("total")))
    return j.select("resp_id", "seconds", F.least(F.greatest(g, F.lit(1)), F.lit(groups)).cast("int").alias("group"))


def session_clock(spark: SparkSession, root: str) -> DataFrame:
    """Research date, broadcast clock (HHMMSS and label) and weekday of each session start."""
    s = Tables(spark, root).media_sessions.select("session_id", "start_ts").dropDuplicates(["session_id"])
    secs = epoch_seconds("start_ts")
    c = clock_seconds(secs)
    rdate = research_date_of(secs)
    return s.select(
        "session_id",
        rdate.alias("research_date"),
        clock_hhmmss(c).alias("clock"),
        clock_label(c).alias("clock_label"),
        iso_weekday(rdate).alias("weekday"),
    )


def media_available_period(spark: SparkSession, root: str) -> DataFrame:
    """First and last research date with data for each medium, and the number of such dates."""
    t = Tables(spark, root)
    s = vw.valid_sessions(t.media_sessions, t.media_catalog, kind=None)
    d = s.select("media_id", research_date_of("start_s").alias("d"))
    return d.groupBy("media_id").agg(
        F.min("d").alias("first_date"), F.max("d").alias("last_date"), F.count_distinct("d").cast("long").alias("days")
    )


def _fold(c: Column) -> Column:
    """Caseless form of a string: upper then lower, which maps e.g. 'ß' to 'ss' and 'ſ' to 's'."""
    return F.lower(F.upper(c))


def search_catalog(catalog: DataFrame, clauses: list[tuple[str, str | None]]) -> DataFrame:
    """Media whose name contains a text ignoring case, optionally of one kind; clauses are OR-ed."""
    cond = F.lit(False)
    for text, kind in clauses:
        c = _fold(F.col("name")).contains(_fold(F.lit(text)))
        if kind is not None:
            c = c & (F.col("kind") == kind)
        cond = cond | c
    return catalog.where(cond).select("media_id", "kind", "name")


def catalog_search(spark: SparkSession, root: str) -> DataFrame:
    """TV media named like 'news', and any medium named like 'Заря'."""
    return search_catalog(Tables(spark, root).media_catalog, [("news", "tv"), ("Заря", None)])


def tv_channel_report_frame(spark: SparkSession, root: str, **request) -> DataFrame:
    """Rating, share, reach and viewing time per channel and target from one scan of the sessions."""
    study = TvStudy(spark, root, **request)
    both = study.rating_and_reach()
    # The share's denominator is a window over the per-channel rows, so the viewing is read once.
    all_ws = F.sum(F.coalesce("ws", F.lit(0.0))).over(Window.partitionBy("target"))
    return (
        study.grid()
        .join(both, on=["media_id", "target"], how="left")
        .withColumn("all_ws", all_ws)
        .join(F.broadcast(study.universe()), on="target", how="left")
        .join(F.broadcast(study.base_universe()), on="target", how="left")
        .select(
            "media_id",
            "target",
            *_rating_columns(F.col("ws"), F.col("u_sum"), study.days, study.band_length),
            pct(F.coalesce("ws", F.lit(0.0)), F.col("all_ws")).alias("share"),
            (F.coalesce("reach", F.lit(0.0)) / 1000.0).alias("reach000"),
            pct(F.coalesce("reach", F.lit(0.0)), F.col("universe")).alias("reach_pct"),
            ratio(F.coalesce("ws", F.lit(0.0)) / 60.0, F.col("u_sum")).alias("atv"),
        )
    )


def tv_channel_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily channel report with its request beside it, and return it."""
    report = tv_channel_report_frame(spark, root)
    out = new_run_dir(spark, "tv_channel_report")
    request = {
        "report": "tv_channel",
        "dates": [str(FIRST), str(LAST)],
        "band": ["19:00:00", "23:00:00"],
        "targets": {pn.ALL: "everyone", pn.W25_54: "sex 2, age 25-54"},
        "base_day": str(base_date()),
        "source": root,
    }
    export_report(report, out, request, sep=";")
    return read_report(spark, out, report.schema, sep=";")


def nbd_reach(spark: SparkSession, root: str) -> DataFrame:
    """Negative-binomial correction of each channel's cumulative reach.

    Contacts are a person's viewing days (60 s or more in the band). The NBD
    is fitted on the base day's panel to the mean contacts and the unreached
    share; the corrected reach keeps the fitted shape and takes the mean
    contacts measured with each date's own weights.
    """
    study = TvStudy(spark, root, targets={pn.ALL: pn.all_people()})
    v = study.viewing()
    days = v.where(F.col("secs") >= REACH_SECONDS)
    contacts = days.groupBy("resp_id", "media_id").agg(F.count(F.lit(1)).alias("c"))
    base = study.base_rows().select("resp_id", "weight")
    per = contacts.join(base, on="resp_id", how="inner").groupBy("media_id").agg(
        F.sum(F.col("weight") * F.col("c")).alias("wc"), F.sum("weight").alias("reach")
    )
    daily = days.groupBy("media_id").agg(F.sum("weight").alias("daily_sum"))
    uni = one_row(
        base.agg(F.sum("weight").alias("universe")), study.panel().agg(F.sum("weight").alias("u_sum"))
    )
    j = attach(tv_channels(study.t.media_catalog).join(per, "media_id", "left").join(daily, "media_id", "left"), uni)
    mu = ratio(F.coalesce("wc", F.lit(0.0)), F.col("universe"))
    p0 = F.lit(1.0) - ratio(F.coalesce("reach", F.lit(0.0)), F.col("universe"))
    mu_daily = ratio(F.coalesce("daily_sum", F.lit(0.0)), F.col("u_sum") / F.lit(float(study.days)))
    staged = j.select(
        "media_id", "universe", (F.coalesce("reach", F.lit(0.0)) / 1000.0).alias("reach000"),
        mu.alias("mean_contacts"), p0.alias("p0"), mu_daily.alias("mean_contacts_daily"),
    )
    share = nbd_reach_share(F.col("mean_contacts"), F.col("p0"), F.col("mean_contacts_daily"))
    return staged.select(
        "media_id",
        "reach000",
        "mean_contacts",
        (share * F.col("universe") / 1000.0).alias("nbd_reach000"),
        (F.lit(100.0) * share).alias("nbd_reach_pct"),
    )
