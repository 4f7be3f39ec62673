"""Scalar helpers: the research-day clock and calendar slices."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from audiora.functions import calendar as cal
from audiora.functions import stats
from audiora.functions import timecodes as tc
from audiora.sources.sinks import read_request, write_request


def test_clock_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 2, 4, 30),), (dt.datetime(2026, 1, 2, 5, 0),)], "ts timestamp_ntz")
    secs = tc.epoch_seconds("ts")
    rows = df.select(
        tc.research_date_of(secs).alias("d"),
        tc.clock_hhmmss(tc.clock_seconds(secs)).alias("c"),
        (tc.research_day_start(tc.research_date_of(secs)) <= secs).alias("after_start"),
        tc.from_epoch_seconds(secs).alias("back"),
        cal.ddmmyyyy(tc.research_date_of(secs)).alias("label"),
        cal.month_start(tc.research_date_of(secs)).alias("m"),
    ).collect()
    assert [(r["d"], r["c"], r["label"]) for r in rows] == [
        (dt.date(2026, 1, 1), 283000, "01.01.2026"), (dt.date(2026, 1, 2), 50000, "02.01.2026")
    ]
    assert all(r["after_start"] for r in rows)
    assert [r["back"] for r in rows] == [dt.datetime(2026, 1, 2, 4, 30), dt.datetime(2026, 1, 2, 5, 0)]
    assert rows[0]["m"] == dt.date(2026, 1, 1)
    assert tc.hhmmss_to_seconds(283000) == tc.clock(28, 30)


def test_calendar_helpers():
    assert cal.middle_date(cal.date_range(dt.date(2026, 3, 2), dt.date(2026, 3, 29))) == dt.date(2026, 3, 15)
    assert cal.add_months(dt.date(2026, 1, 1), -2) == dt.date(2025, 11, 1)
    assert cal.months_between(dt.date(2025, 11, 1), dt.date(2026, 1, 1)) == [
        dt.date(2025, 11, 1), dt.date(2025, 12, 1), dt.date(2026, 1, 1)
    ]


def test_request_round_trip(spark, tmp_path):
    write_request(spark, str(tmp_path), {"band": ["19:00:00", "23:00:00"], "targets": {"All": "everyone"}})
    assert read_request(spark, str(tmp_path)) == {"band": ["19:00:00", "23:00:00"], "targets": {"All": "everyone"}}


def test_weekday_and_day_type(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 2),), (dt.date(2026, 3, 8),)], "d date")
    rows = df.select(cal.iso_weekday("d").alias("w"), cal.day_type("d").alias("t"), cal.week_monday("d").alias("m")).collect()
    assert [(r["w"], r["t"], r["m"]) for r in rows] == [(1, "weekday", dt.date(2026, 3, 2)), (7, "weekend", dt.date(2026, 3, 2))]
    assert df.where(F.lit(True)).count() == 2


def test_united_ranges():
    assert cal.united([(5, 9), (1, 3), (3, 4), (6, 7), (8, 12), (20, 20)]) == [(1, 4), (5, 12)]
    day = dt.date(2026, 3, 2)
    assert cal.united_dates([(day, day), (day + dt.timedelta(days=1), day + dt.timedelta(days=4))]) == [(day, day + dt.timedelta(days=4))]


def test_nbd_fit_recovers_known_distributions(spark):
    known = [(a, k) for a in (0.01, 0.5, 1.0, 7.0, 300.0) for k in (0.05, 0.8, 3.0)]
    rows = spark.createDataFrame([(a, k, a * k, (1 + a) ** -k) for a, k in known], "a double, k double, mu double, p0 double")
    for r in rows.select("*", stats.nbd_shape(F.col("mu"), F.col("p0")).alias("found"), stats.nbd_reach_share(F.col("mu"), F.col("p0"), 2 * F.col("mu")).alias("share")).collect():
        assert r["found"] == pytest.approx(r["a"], rel=1e-6)
        assert r["share"] == pytest.approx(1 - (1 + 2 * r["a"]) ** -r["k"], rel=1e-6)
    # Fewer people unreached than by chance: no NBD fits, and the Poisson form is taken.
    odd = spark.createDataFrame([(2.0, 0.05), (0.0, 1.0), (3.0, 0.0)], "mu double, p0 double")
    got = [tuple(r) for r in odd.select(stats.nbd_shape(F.col("mu"), F.col("p0")), stats.nbd_reach_share(F.col("mu"), F.col("p0"), F.col("mu"))).collect()]
    assert got == [(None, pytest.approx(1 - math.exp(-2))), (None, 0.0), (None, 1.0)]
