"""Daily website reports on small made-up sessions of two people over two days."""

from __future__ import annotations

import datetime as dt

import pytest

from audiora.plans.web_days import daily_attention_share, exclusive_use_types, qualified_daily_reach
from tests.tables import CATALOG, PANEL, SESSIONS, at, channel, panel_row, session_row, write_tables

MONDAY, TUESDAY, BASE = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 15)
NEWS, SHOP = 1, 2


def _visit(n, person, site, day, minutes, use_type, contacts):
    start = at(day, 12)
    return session_row(n, person, site, start, start + dt.timedelta(minutes=minutes), use_type=use_type, contacts=contacts)


@pytest.fixture(scope="module")
def root(spark):
    return write_tables(
        spark,
        panel_days=(PANEL, [panel_row(p, day, 1000 * p) for p in (1, 2) for day in (MONDAY, TUESDAY, BASE)]),
        media_catalog=(CATALOG, [channel(NEWS, kind="web", holding_id=1), channel(SHOP, kind="web", holding_id=2)]),
        media_sessions=(SESSIONS, [
            _visit(1, 1, NEWS, MONDAY, 10, 1, 3),
            _visit(1, 1, NEWS, MONDAY, 10, 1, 3),  # delivered twice
            _visit(2, 1, SHOP, TUESDAY, 30, 2, 4),
            _visit(3, 2, NEWS, TUESDAY, 5, 1, 2),
            _visit(4, 2, NEWS, MONDAY, 0.5, 3, None),
        ]),
    )


def test_daily_reach_by_length_of_session(spark, root):
    rows = {(r["media_id"], r["band"]): r["qualified_adr000"] * 28 for r in qualified_daily_reach(spark, root).collect()}
    reached = {key: round(value, 9) for key, value in rows.items() if value}
    assert len(rows) == 8 and reached == {(NEWS, "5+"): 3.0, (NEWS, "0.5-1"): 2.0, (SHOP, "5+"): 1.0}


def test_every_day_weighs_the_same_in_attention(spark, root):
    """Monday is all news. Tuesday has 2000 x 5 minutes of news and 1000 x 30 of the shop."""
    rows = {r["media_id"]: (r["adatt"], r["adatg"]) for r in daily_attention_share(spark, root).collect()}
    assert rows[NEWS] == (pytest.approx((100 + 25) / 2), pytest.approx(100))
    assert rows[SHOP] == (pytest.approx(75 / 2), pytest.approx(100))


def test_people_with_one_use_type(spark, root):
    """Person 2 reads the news in two ways and counts for neither."""
    rows = {(r["media_id"], r["use_type"]): (r["exclusive_reach000"], r["exclusive_ots000"]) for r in exclusive_use_types(spark, root).collect()}
    assert len(rows) == 8 and {key: value for key, value in rows.items() if value[0]} == {(NEWS, 1): (1.0, 3.0), (SHOP, 2): (1.0, 4.0)}
