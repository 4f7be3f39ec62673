"""Hand-computed cases: reach with totals, schedules that overlap, contact bands over time, flights and overlaps.

All rows are made up for the tests. Weights are in people, results in thousands.
"""

from __future__ import annotations

import datetime as dt

import pytest

from audiora.plans import airings, campaigns, web
from tests.tables import AD_HITS, AIRINGS, CATALOG, PANEL, SESSIONS, at, channel, panel_row, session_row, write_tables

MONDAY = dt.date(2026, 3, 2)
DAYS = [MONDAY + dt.timedelta(days=i) for i in range(28)]


def rows_by(frame, *keys):
    return {tuple(r[k] for k in keys): r for r in frame.collect()}


def spot(airing_id, day, hour, media_id=1001, products=("p",), advertisers=("adv",)):
    start = at(day, hour)
    lists = [list(advertisers), ["b"], list(products), ["c"]]
    return (airing_id, "AD", media_id, None, None, None, "spot", "ad", start, start + dt.timedelta(seconds=60), 20, "GRP", None, None, None, None, *lists)


@pytest.fixture(scope="module")
def viewing(spark):
    """Persons 1 (weight 1000) and 2 (weight 2000, each day one more); two channels in the evening band."""
    panel = [panel_row(1, d, 1000) for d in DAYS] + [panel_row(2, d, 2000 + i) for i, d in enumerate(DAYS)]
    sessions = [
        # 40 s at home and 40 s elsewhere on one channel: only the total reaches a minute.
        session_row(1, 1, 1001, at(MONDAY, 20), at(MONDAY, 20, 0, 40), location=1),
        session_row(2, 1, 1001, at(MONDAY, 21), at(MONDAY, 21, 0, 40), location=2),
        # The same 50 s on two channels count once for all channels together.
        session_row(3, 2, 1001, at(MONDAY, 20), at(MONDAY, 20, 0, 50), location=1),
        session_row(4, 2, 1002, at(MONDAY, 20), at(MONDAY, 20, 0, 50), location=1),
        # 30 s a week later lift channel 1002 over a minute for the period only; the place is not known.
        session_row(5, 2, 1002, at(DAYS[7], 20), at(DAYS[7], 20, 0, 30), location=None),
    ]
    return write_tables(
        spark,
        panel_days=(PANEL, panel),
        media_sessions=(SESSIONS, sessions),
        media_catalog=(CATALOG, [channel(1001), channel(1002)]),
    )


@pytest.fixture(scope="module")
def campaign(spark):
    """Six spots of one advertiser: person 1 sees all, person 2 (not there on the base day) the first, person 3 the last two."""
    days = [MONDAY, DAYS[1], DAYS[6], DAYS[7], DAYS[9], DAYS[9]]
    spots = [spot(i + 1, d, 20 + i, products=("p", "p", None) if i else ("p", "q")) for i, d in enumerate(days)]
    seen = {1: range(6), 2: [0], 3: [4, 5]}
    sessions = [
        session_row(100 * who + i, who, 1001, at(days[i], 20 + i), at(days[i], 20 + i, 1)) for who, which in seen.items() for i in which
    ]
    panel = [panel_row(who, d, weight + 10 * i) for who, weight in ((1, 1000), (2, 500), (3, 3000)) for i, d in enumerate(DAYS) if (who, d) != (2, DAYS[13])]
    return write_tables(
        spark,
        panel_days=(PANEL, panel),
        media_sessions=(SESSIONS, sessions),
        media_catalog=(CATALOG, [channel(1001)]),
        airings=(AIRINGS, spots),
    )


def test_people_pass_through_contact_bands(spark, campaign):
    got = rows_by(airings.frequency_build_up(spark, campaign), "band", "seq")
    one, three = 1.13, 3.13  # weights on the base day, 2026-03-15
    bands = {band: [got[band, seq]["freq_dist000"] for seq in range(1, 7)] for band in ("1+", "2+", "3-5", "6-10", "11+")}
    assert bands["1+"] == pytest.approx([one, one, one, one, one + three, one + three])
    assert bands["2+"] == pytest.approx([0, one, one, one, one, one + three])
    assert bands["3-5"] == pytest.approx([0, 0, one, one, one, 0])
    assert bands["6-10"] == pytest.approx([0, 0, 0, 0, 0, one]) and bands["11+"] == [0] * 6
    final = rows_by(airings.frequency_distribution(spark, campaign), "band")
    assert all(final[band,]["freq_dist000"] == pytest.approx(values[-1]) for band, values in bands.items())


def test_each_flight_has_its_own_base_day(spark, campaign):
    got = rows_by(campaigns.product_flights(spark, campaign), "week", "media_id", "product")
    assert set(got) == {(MONDAY, 1001, "p"), (MONDAY, 1001, "q"), (DAYS[7], 1001, "p")}
    # Monday, Tuesday and Sunday give Tuesday; Monday and Wednesday give Monday.
    first, second = got[MONDAY, 1001, "p"], got[DAYS[7], 1001, "p"]
    assert (first["base_date"], first["quantity"], second["base_date"], second["quantity"]) == (DAYS[1], 3, DAYS[7], 3)
    assert first["cum_reach000"] == pytest.approx(1.01 + 0.51) and first["ots000"] == pytest.approx(3 * 1.01 + 0.51)
    assert second["cum_reach000"] == pytest.approx(1.07 + 3.07) and second["frequency"] == pytest.approx((3 * 1.07 + 2 * 3.07) / (1.07 + 3.07))
    assert second["cum_reach_pct"] == pytest.approx(100 * (1.07 + 3.07) / (1.07 + 0.57 + 3.07))


def test_overlaps_of_sites_and_ad_networks(spark):
    # Person 1 uses both sites on Monday; person 2 one on Monday and the other on Tuesday, and is absent on Thursday.
    panel = [panel_row(who, d, 1000 * who) for who in (1, 2) for d in DAYS if (who, d) != (2, DAYS[3])]
    visits = [(1, 2001, MONDAY), (1, 2002, MONDAY), (2, 2001, MONDAY), (2, 2002, DAYS[1]), (1, 2001, DAYS[8])]
    sessions = [session_row(i, who, site, at(d, 12), at(d, 12, 5), None, 2, None, None, 1, 1) for i, (who, site, d) in enumerate(visits)]
    hits = [(i, at(d, 13), at(d, 13), 1, 1, 1, 1, partner, "t", None, None, None, None, None, 1, 1) for i, (partner, d) in enumerate([("x", MONDAY), ("y", DAYS[2])])]
    root = write_tables(
        spark,
        panel_days=(PANEL, panel),
        media_sessions=(SESSIONS, sessions),
        media_catalog=(CATALOG, [channel(2001, "web"), channel(2002, "web")]),
        ad_hits=(AD_HITS, hits),
    )
    got = rows_by(web.audience_overlap(spark, root), "kind", "object", "other_object")
    assert len(got) == 8
    both = got["site", "2001", "2002"]
    assert both["adr_dupl000"] == pytest.approx(1 / 28) and both["awr_dupl000"] == pytest.approx(1 / 4)
    assert both["adr_dupl_pct"] == pytest.approx(100 * 1 / (1 + 2 + 1)) and both["awr_dupl_pct"] == pytest.approx(50)
    assert got["site", "2002", "2001"]["adr_dupl_pct"] == pytest.approx(100 * 1 / 3)
    assert got["ad_network", "x", "y"]["adr_dupl000"] == 0 and got["ad_network", "x", "y"]["awr_dupl_pct"] == pytest.approx(100)
    daily = rows_by(web.web_average_reach(spark, root), "media_id")
    assert all(got["site", str(m), str(m)]["adr_dupl000"] == pytest.approx(daily[m,]["adr000"]) for m in (2001, 2002))


def test_advertising_is_measured_over_breaks_by_place(spark):
    # A break of 100 s with two spots of 20 and 40 s. Person 1 sees 50 s of it at home and 25 s elsewhere; the buying
    # audience is persons 1 and 2, of whom person 2 sees all of it at no known place. Person 3 is too old to count.
    start = at(MONDAY, 20)
    ads = [(*spot(i, MONDAY, 20)[:4], 50, *spot(i, MONDAY, 20)[5:10], seconds, *spot(i, MONDAY, 20)[11:]) for i, seconds in ((1, 20), (2, 40), (3, None))]
    stop = (50, "BREAKS", 1001, None, None, None, "break", "ads", start, start + dt.timedelta(seconds=100), None, "GRP", *[None] * 8)
    views = [(1, 0, 50, 1), (1, 40, 75, 2), (2, 0, 100, None), (3, 0, 100, 1)]
    sessions = [session_row(i, who, 1001, start + dt.timedelta(seconds=a), start + dt.timedelta(seconds=b), location=place) for i, (who, a, b, place) in enumerate(views)]
    panel = [panel_row(who, MONDAY, 1000, age=age) for who, age in ((1, 20), (2, 30), (3, 70))]
    root = write_tables(
        spark,
        panel_days=(PANEL, panel),
        media_sessions=(SESSIONS, sessions),
        media_catalog=(CATALOG, [channel(1001, buy_age_max=54), channel(1002)]),
        airings=(AIRINGS, [*ads, stop]),
    )
    got = rows_by(airings.out_of_home_inventory(spark, root), "media_id", "place")
    assert {k: r["quantity"] for k, r in got.items()} == {(m, p): 3 if m == 1001 else 0 for m in (1001, 1002) for p in ("home", "out_of_home", "any")}
    assert got[1001, "home"]["stand_sales_rtg_pct_sum"] == pytest.approx(25 * 3)
    assert got[1001, "out_of_home"]["stand_sales_rtg_pct_sum"] == pytest.approx(17.5 * 3)
    assert got[1001, "any"]["stand_sales_rtg_pct_sum"] == pytest.approx(87.5 * 3)
    assert got[1001, "out_of_home"]["place_pct"] == pytest.approx(20) and got[1002, "any"]["place_pct"] is None
