"""Hand-computed spot and campaign cases on tiny made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from audiora.plans import airings
from tests.tables import AIRINGS, CATALOG, PANEL, SESSIONS, at, channel, panel_row, session_row, write_tables

DAY = dt.date(2026, 3, 15)
A = 1


def spot(airing_id, start, seconds, advertisers, pricing="GRP", rub="100.00"):
    n = len(advertisers)
    return (
        airing_id, "AD", A, 900, 800, None, "spot", "ads", start, start + dt.timedelta(seconds=seconds), 20, pricing,
        Decimal("10.00"), Decimal("1.00"), Decimal(rub) if rub else None, Decimal("2.00"),
        advertisers, ["b"] * n, ["p"] * n, ["c"] * n,
    )


@pytest.fixture(scope="module")
def campaign(spark):
    """Spots reaching {1}, {1, 2} and nobody; weights 100 and 200."""
    s1, s2, s3 = at(DAY, 20), at(DAY, 21), at(DAY, 22)
    rows = [
        spot(11, s1, 30, ["X"]),
        spot(12, s2, 30, ["X", "X"]),
        spot(13, s3, 30, ["X", "Y"], pricing="MINUTE"),
        (800, "BREAKS", A, 900, None, None, "break", "ads", at(DAY, 19, 59), at(DAY, 22, 5), None, "GRP",
         None, None, None, None, None, None, None, None),
        (900, "PROGRAM", A, None, None, 5, "show", "film", at(DAY, 19), at(DAY, 23), None, None,
         None, None, None, None, None, None, None, None),
    ]
    panel = [panel_row(1, DAY, 100), panel_row(2, DAY, 200)]
    sessions = [
        session_row(1, 1, A, at(DAY, 20), at(DAY, 21, 0, 30)),
        session_row(2, 2, A, at(DAY, 21), at(DAY, 21, 0, 30)),
    ]
    return write_tables(
        spark,
        panel_days=(PANEL, panel),
        media_sessions=(SESSIONS, sessions),
        media_catalog=(CATALOG, [channel(A)]),
        airings=(AIRINGS, rows),
    )


def test_build_up_and_frequency(spark, campaign):
    req = {}
    build = airings.reach_build_up(spark, campaign, **req).where("advertiser = 'X'").orderBy("seq").collect()
    assert [r["acc_reach000"] for r in build] == pytest.approx([0.1, 0.3, 0.3])
    assert [r["acc_reach2_000"] for r in build] == pytest.approx([0.0, 0.1, 0.1])
    reach = {r["advertiser"]: r for r in airings.campaign_reach(spark, campaign).collect()}
    assert reach["X"]["cum_reach000"] == pytest.approx(0.3)
    assert reach["X"]["frequency"] == pytest.approx(4 / 3)
    assert reach["X"]["cum_reach000"] == pytest.approx(build[-1]["acc_reach000"])
    dist = {(r["advertiser"], r["band"]): r["freq_dist000"] for r in airings.frequency_distribution(spark, campaign).collect()}
    assert dist[("X", "1+")] == pytest.approx(0.3)
    assert dist[("X", "2+")] == pytest.approx(0.1)
    assert dist[("X", "3+")] == 0.0
    assert dist[("Y", "1+")] == 0.0


def test_totals_count_a_spot_once_per_advertiser(spark, campaign):
    totals = {r["advertiser"]: r for r in airings.advertiser_totals(spark, campaign).collect()}
    assert totals["X"]["quantity"] == 3
    assert totals["Y"]["quantity"] == 1
    assert totals["X"]["duration_sum"] == 90
    assert totals["X"]["consolidated_rub_sum"] == Decimal("210.00")


def test_spot_costs_follow_pricing(spark, campaign):
    cost = {r["airing_id"]: r for r in airings.spot_cost(spark, campaign).collect()}
    assert cost[11]["consolidated_rub"] == Decimal("100.00")
    assert cost[13]["consolidated_rub"] == Decimal("10.00")


def test_spot_audience_and_parents(spark, campaign):
    aud = {r["airing_id"]: r for r in airings.airing_audience(spark, campaign).collect()}
    # spot 12 (30 s) seen fully by both people: rating = (100 + 200) * 30 / 30 / 1000
    assert aud[12]["rtg000"] == pytest.approx(0.3)
    assert aud[12]["reach_pct"] == pytest.approx(100.0)
    assert aud[13]["rtg000"] == 0.0 and aud[13]["sample"] == 2
    parent = {r["airing_id"]: r for r in airings.spot_by_parent(spark, campaign).collect()}
    assert parent[11]["program_rtg000"] == pytest.approx(aud[900]["rtg000"])
    assert parent[11]["break_reach000"] == pytest.approx(aud[800]["reach000"])
