"""Hand-computed cases of playback, saved segments, the NBD correction, web affinity and the written reports.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from audiora.plans import airings, search, tv, web
from tests.tables import AIRINGS, CATALOG, PANEL, SESSIONS, at, channel, panel_row, session_row, write_tables

MONDAY = dt.date(2026, 3, 2)
DAYS = [MONDAY + dt.timedelta(days=i) for i in range(28)]
HOUR = 3600


def rows_by(frame, *keys):
    return {tuple(r[k] for k in keys): r for r in frame.collect()}


def tables(spark, panel, sessions, media, **more):
    return write_tables(spark, panel_days=(PANEL, panel), media_sessions=(SESSIONS, sessions), media_catalog=(CATALOG, media), **more)


def test_recorded_viewing_is_credited_to_its_broadcast(spark):
    # An hour watched live, and again the next day from a recording; another hour recorded and watched the same day.
    start = at(MONDAY, 20)
    sessions = [
        session_row(1, 1, 1001, start, at(MONDAY, 21)),
        session_row(2, 1, 1001, at(DAYS[1], 12), at(DAYS[1], 13), playback=2, broadcast=start),
        session_row(3, 2, 1001, at(MONDAY, 24), at(MONDAY, 25), playback=1, broadcast=at(MONDAY, 21)),
        session_row(4, 2, 1001, at(DAYS[27] + dt.timedelta(days=28), 12), at(DAYS[27] + dt.timedelta(days=28), 13), playback=2, broadcast=at(DAYS[27], 20)),
    ]
    late = DAYS[27] + dt.timedelta(days=28)
    panel = [panel_row(1, MONDAY, 1000), panel_row(1, DAYS[1], 3000), panel_row(2, MONDAY, 500), panel_row(2, late, 700)]
    got = rows_by(tv.playback_rating(spark, tables(spark, panel, sessions, [channel(1001)])), "mode")
    whole = 28 * 4 * HOUR * 1000
    assert got["live",]["rtg000"] == pytest.approx(1000 * HOUR / whole)
    assert got["same_day",]["rtg000"] == pytest.approx((1000 + 500) * HOUR / whole)
    # Each viewing has the weight of its own day, so the hour seen twice counts twice.
    assert got["consolidated",]["rtg000"] == pytest.approx((1000 + 3000 + 500 + 700) * HOUR / whole)


def test_segments_are_followed_into_the_next_weeks(spark):
    panel = [panel_row(who, d, 1000 * who) for who in (1, 2, 3) for d in DAYS]
    sessions = [
        session_row(1, 1, 1001, at(MONDAY, 20), at(MONDAY, 20, 1)),
        session_row(2, 2, 1001, at(MONDAY, 20), at(MONDAY, 20, 0, 59)),
        session_row(3, 1, 1002, at(DAYS[20], 20), at(DAYS[20], 21)),
        session_row(4, 2, 1002, at(DAYS[20], 20), at(DAYS[20], 20, 30)),
        session_row(5, 3, 1001, at(DAYS[20], 20), at(DAYS[20], 20, 0, 10)),
    ]
    root = tables(spark, panel, sessions, [channel(1001), channel(1002)])
    assert {tuple(r) for r in tv.viewer_segments(spark, root).collect()} == {("watchers", 1), ("not_watchers", 2), ("not_watchers", 3)}
    got = rows_by(tv.segment_followup(spark, root), "segment", "media_id")
    day = 14 * 24 * HOUR * 1000
    assert got["watchers", 1002]["rtg000"] == pytest.approx(1000 * HOUR / day) and got["watchers", 1002]["reach000"] == 1
    assert got["not_watchers", 1002]["rtg000"] == pytest.approx(2000 * HOUR / 2 / day) and got["not_watchers", 1002]["reach000"] == 2
    assert got["not_watchers", 1001]["reach000"] == 0 and got["not_watchers", 1001]["rtg000"] == pytest.approx(3000 * 10 / day)
    assert got["watchers", 1001]["rtg000"] == 0


def test_nbd_correction_of_a_known_case(spark):
    # Half the people have two viewing days each: mean 1, unreached 1/2, so a = k = 1. On those two days person 1 weighs
    # 3240 instead of 1000, which lifts the mean to 2 * 3240 / (56000 + 2 * 2240) * 28 = 3, and reach to 1 - 1 / (1 + 3).
    panel = [panel_row(1, d, 3240 if i < 2 else 1000) for i, d in enumerate(DAYS)] + [panel_row(2, d, 1000) for d in DAYS]
    sessions = [session_row(i, 1, 1001, at(DAYS[i], 20), at(DAYS[i], 20, 5)) for i in range(2)]
    got = rows_by(tv.nbd_reach(spark, tables(spark, panel, sessions, [channel(1001), channel(1002)])), "media_id")
    assert (got[1001,]["reach000"], got[1001,]["mean_contacts"]) == (1.0, 1.0)
    assert got[1001,]["nbd_reach_pct"] == pytest.approx(75) and got[1001,]["nbd_reach000"] == pytest.approx(1.5)
    assert got[1002,]["nbd_reach000"] == 0


def test_affinity_to_a_website(spark):
    # Women 25 to 54 are a quarter of everyone, half of all internet users and all users of site 2001.
    people = {1: (2, 30, 1000), 2: (1, 40, 1000), 3: (1, 60, 2000)}
    panel = [panel_row(who, d, w, sex=sex, age=age) for who, (sex, age, w) in people.items() for d in DAYS]
    sessions = [
        session_row(i, who, site, at(MONDAY, 12), at(MONDAY, 13), None, 2, None, None, 1, 1)
        for i, (who, site) in enumerate([(1, 2001), (1, 2002), (2, 2002)])
    ]
    root = tables(spark, panel, sessions, [channel(2001, "web"), channel(2002, "web"), channel(2003, "web")])
    got = rows_by(web.web_affinity(spark, root), "media_id")
    assert (got[2001,]["affinity"], got[2001,]["affinity_internet"]) == pytest.approx((400, 200))
    assert (got[2002,]["affinity"], got[2002,]["affinity_internet"]) == pytest.approx((200, 100))
    assert set(got) == {(2001,), (2002,)}


def test_spot_report_is_written_with_all_ratings(spark):
    start = at(MONDAY, 20)
    spot = (7, "AD", 1001, None, None, None, "spot", "ads", start, start + dt.timedelta(seconds=40), 40, "GRP", None, None, None, None, ["B", "A", "B"], ["b"] * 3, ["p"] * 3, ["c"] * 3)
    panel = [panel_row(1, MONDAY, 1000, age=20), panel_row(2, MONDAY, 3000, age=50)]
    sessions = [session_row(1, 1, 1001, start, at(MONDAY, 21))]
    root = tables(spark, panel, sessions, [channel(1001, buy_age_min=18, buy_age_max=34)], airings=(AIRINGS, [spot]))
    row = airings.spot_report(spark, root).first()
    assert row["advertisers"] == ["A", "B"] and row["rtg_pct"] == pytest.approx(25)
    assert row["stand_rtg_pct"] == pytest.approx(50) and row["sales_rtg_pct"] == pytest.approx(100)


def test_pivot_has_a_column_for_each_month_and_statistic(spark, sf0001):
    long = {(r["month"].strftime("%Y-%m"), r["category3_id"], r["brand"]): r for r in search.share_of_search(spark, sf0001).collect()}
    wide = search.pivot_report(spark, sf0001)
    months = sorted({c[:7] for c in wide.columns if c[:2] == "20"})
    seen = 0
    for row in wide.collect():
        for month in months:
            one = long.get((month, row["category3_id"], row["brand"]))
            if one is not None:
                seen += 1
                assert row[f"{month}_qcnt000"] == pytest.approx(one["qcnt000"]) and row[f"{month}_sos_pct"] == pytest.approx(one["sos_pct"])
    assert len(months) == 6 and seen > 50
