"""Hand-computed TV time-band cases on tiny made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from audiora.functions.timecodes import clock
from audiora.plans import tv
from tests.tables import CATALOG, PANEL, SESSIONS, at, channel, panel_row, session_row, write_tables

DAY = dt.date(2026, 3, 2)
ONE_HOUR = (clock(19), clock(20))
A, B = 1, 2


@pytest.fixture(scope="module")
def three_people(spark):
    """Weights 100, 200, 700; person 1 watches A 30 min, person 2 A 15 min then B 45 min, person 3 nothing."""
    panel = [panel_row(1, DAY, 100), panel_row(2, DAY, 200), panel_row(3, DAY, 700)]
    sessions = [
        session_row(1, 1, A, at(DAY, 19), at(DAY, 19, 30)),
        session_row(2, 2, A, at(DAY, 19), at(DAY, 19, 15)),
        session_row(3, 2, B, at(DAY, 19, 15), at(DAY, 20)),
        # repeated row and an overlapping piece of person 1: counted once
        session_row(1, 1, A, at(DAY, 19), at(DAY, 19, 30)),
        session_row(4, 1, A, at(DAY, 19, 10), at(DAY, 19, 20)),
        # void rows: ends before it starts, no end, unknown medium
        session_row(5, 3, A, at(DAY, 19, 30), at(DAY, 19, 10)),
        session_row(6, 3, A, at(DAY, 19, 30), None),
        session_row(7, 3, 99, at(DAY, 19), at(DAY, 20)),
    ]
    return write_tables(
        spark,
        panel_days=(PANEL, panel),
        media_sessions=(SESSIONS, sessions),
        media_catalog=(CATALOG, [channel(A), channel(B)]),
    )


def _req():
    return {"first": DAY, "last": DAY, "band": ONE_HOUR}


def _rows(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_rating_reach_share_and_viewing_time(spark, three_people):
    rating = _rows(tv.timeband_rating(spark, three_people, **_req()), "media_id", "target")
    assert rating[(A, "All")]["rtg000"] == pytest.approx(0.1)
    assert rating[(A, "All")]["rtg_pct"] == pytest.approx(10.0)
    reach = _rows(tv.cumulative_reach(spark, three_people, **_req()), "media_id", "target")
    assert reach[(A, "All")]["reach000"] == pytest.approx(0.3)
    assert reach[(A, "All")]["reach_pct"] == pytest.approx(30.0)
    share = _rows(tv.audience_share(spark, three_people, **_req()), "media_id", "target")
    assert share[(A, "All")]["share"] == pytest.approx(40.0)
    assert share[(A, "All")]["share"] + share[(B, "All")]["share"] == pytest.approx(100.0)
    vt = _rows(tv.viewing_time(spark, three_people, **_req()), "media_id", "target")
    assert vt[(A, "All")]["taud"] == pytest.approx(6000.0)
    assert vt[(A, "All")]["atv"] == pytest.approx(6.0)
    assert vt[(A, "All")]["atv_reach"] == pytest.approx(20.0)


def test_duplication_against_main_reach(spark, three_people):
    d = _rows(tv.channel_duplication(spark, three_people, **_req()), "main_media_id", "other_media_id")
    assert d[(A, B)]["cum_dupl000"] == pytest.approx(0.2)
    assert d[(A, B)]["cum_dupl_pct"] == pytest.approx(200 / 300 * 100)
    assert d[(B, A)]["cum_dupl_pct"] == pytest.approx(100.0)


def test_sixty_seconds_reach_threshold(spark):
    panel = [panel_row(1, DAY, 100), panel_row(2, DAY, 100)]
    sessions = [
        session_row(1, 1, A, at(DAY, 19), at(DAY, 19, 0, 59)),
        session_row(2, 2, A, at(DAY, 19), at(DAY, 19, 1)),
    ]
    root = write_tables(spark, panel_days=(PANEL, panel), media_sessions=(SESSIONS, sessions),
                        media_catalog=(CATALOG, [channel(A)]))
    reach = _rows(tv.cumulative_reach(spark, root, **_req()), "media_id", "target")
    assert reach[(A, "All")]["reach000"] == pytest.approx(0.1)


def test_total_and_unbroken_minutes(spark):
    panel = [panel_row(1, DAY, 100)]
    sessions = [
        session_row(1, 1, A, at(DAY, 19), at(DAY, 19, 3)),
        session_row(2, 1, A, at(DAY, 19, 10), at(DAY, 19, 13)),
    ]
    root = write_tables(spark, panel_days=(PANEL, panel), media_sessions=(SESSIONS, sessions),
                        media_catalog=(CATALOG, [channel(A)]))
    cr = _rows(tv.conditional_reach(spark, root, **_req()), "media_id", "mode", "band")
    assert cr[(A, "total", "5-14")]["reach000"] == pytest.approx(0.1)
    assert cr[(A, "total", "1-4")]["reach000"] == 0.0
    assert cr[(A, "unbroken", "1-4")]["reach000"] == pytest.approx(0.1)
    assert cr[(A, "unbroken", "5-14")]["reach000"] == 0.0


def test_splitting_a_session_changes_no_rating(spark):
    panel = [panel_row(1, DAY, 100)]
    whole = [session_row(1, 1, A, at(DAY, 19), at(DAY, 19, 40))]
    split = [session_row(1, 1, A, at(DAY, 19), at(DAY, 19, 17)), session_row(2, 1, A, at(DAY, 19, 17), at(DAY, 19, 40))]
    results = []
    for rows in (whole, split):
        root = write_tables(spark, panel_days=(PANEL, panel), media_sessions=(SESSIONS, rows),
                            media_catalog=(CATALOG, [channel(A)]))
        results.append(_rows(tv.timeband_rating(spark, root, **_req()), "media_id", "target")[(A, "All")]["rtg000"])
    assert results[0] == pytest.approx(results[1])


def test_viewing_without_panel_row_does_not_count(spark):
    panel = [panel_row(1, DAY, 100)]
    sessions = [session_row(1, 2, A, at(DAY, 19), at(DAY, 20))]
    root = write_tables(spark, panel_days=(PANEL, panel), media_sessions=(SESSIONS, sessions),
                        media_catalog=(CATALOG, [channel(A)]))
    rating = _rows(tv.timeband_rating(spark, root, **_req()), "media_id", "target")
    assert rating[(A, "All")]["rtg000"] == 0.0


def test_session_crossing_five_am_is_split(spark):
    day2 = DAY + dt.timedelta(days=1)
    panel = [panel_row(1, DAY, 100), panel_row(1, day2, 100)]
    sessions = [session_row(1, 1, A, at(DAY, 28, 50), at(DAY, 29, 10))]
    root = write_tables(spark, panel_days=(PANEL, panel), media_sessions=(SESSIONS, sessions),
                        media_catalog=(CATALOG, [channel(A)]))
    runs = tv.viewing_runs(spark, root).orderBy("run_start").collect()
    assert [r["research_date"] for r in runs] == [DAY, day2]
    assert [r["seconds"] for r in runs] == [600, 600]


def test_session_clock_after_midnight(spark):
    sessions = [session_row(1, 1, A, dt.datetime(2026, 1, 2, 4, 30), dt.datetime(2026, 1, 2, 4, 40))]
    root = write_tables(spark, media_sessions=(SESSIONS, sessions))
    row = tv.session_clock(spark, root).first()
    assert row["research_date"] == dt.date(2026, 1, 1)
    assert row["clock"] == 283000
    assert row["clock_label"] == "28:30:00"
    assert row["weekday"] == 4


def test_viewer_groups_split_like_ntile(spark):
    panel = [panel_row(i, DAY, 100) for i in range(1, 8)]
    sessions = [session_row(i, i, 1001, at(DAY, 6), at(DAY, 6, i + 1)) for i in range(1, 8)]
    root = write_tables(spark, panel_days=(PANEL, panel), media_sessions=(SESSIONS, sessions),
                        media_catalog=(CATALOG, [channel(1001)]))
    groups = {r["resp_id"]: r["group"] for r in tv.viewer_groups_by_count(spark, root).collect()}
    assert [groups[i] for i in range(1, 8)] == [1, 1, 1, 2, 2, 3, 3]
    by_time = {r["resp_id"]: r["group"] for r in tv.viewer_groups_by_time(spark, root).collect()}
    # seconds 120..480, total 2100; running shares 5.7, 14.3, 25.7, 40, 57.1, 77.1, 100
    assert [by_time[i] for i in range(1, 8)] == [1, 1, 1, 2, 2, 3, 3]


def test_results_do_not_depend_on_the_session_time_zone(spark):
    sessions = [session_row(1, 1, A, dt.datetime(2026, 3, 3, 4, 30), dt.datetime(2026, 3, 3, 5, 30))]
    root = write_tables(spark, media_sessions=(SESSIONS, sessions), media_catalog=(CATALOG, [channel(A)]))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        clock_row = tv.session_clock(spark, root).first()
        runs = [(r["research_date"], r["seconds"]) for r in tv.viewing_runs(spark, root).orderBy("run_start").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (clock_row["research_date"], clock_row["clock"]) == (DAY, 283000)
    assert runs == [(DAY, 1800), (DAY + dt.timedelta(days=1), 1800)]
