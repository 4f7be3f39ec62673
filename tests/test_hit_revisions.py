"""Revisions of published hit counts on small made-up hits."""

from __future__ import annotations

import datetime as dt

import pytest

from audiora.plans.hit_revisions import add_loads, current_counts
from tests.tables import AD_HITS

MONDAY = dt.datetime(2026, 3, 2, 10)
DAY = dt.timedelta(days=1)


def _hits(spark, *rows):
    """Hits made up from (hit_id, shown, logged, campaign)."""
    rest = (2, 3, "p", "tag", "urban", "RU", "prov", "city", "mobile", 2, None)
    return spark.createDataFrame([(n, shown, logged, 1, campaign, *rest) for n, shown, logged, campaign in rows], AD_HITS)


def _rows(revisions):
    return sorted((r["campaign_id"], r["load_date"].day, r["version"], r["added"], r["hits"]) for r in revisions.collect())


def test_each_load_adds_its_own_revisions(spark, tmp_path):
    table = str(tmp_path / "published")
    on_time = [(n, MONDAY, MONDAY, 5) for n in (1, 2, 3, 4, 5)] + [(9, MONDAY, MONDAY, 6)]
    first = add_loads(_hits(spark, *on_time, on_time[0]), table, str(tmp_path / "a"))
    assert _rows(first) == [(5, 2, 1, 5, 5), (6, 2, 1, 1, 1)]
    # Thursday brings two more of Monday's hits. Monday's load comes again with it and changes nothing.
    late = [(n, MONDAY, MONDAY + 3 * DAY, 5) for n in (6, 7)]
    expected = [(5, 2, 1, 5, 5), (5, 5, 2, 2, 7), (6, 2, 1, 1, 1)]
    assert _rows(add_loads(_hits(spark, *on_time, *late), table, str(tmp_path / "b"))) == expected
    # The newest load alone, once more.
    assert _rows(add_loads(_hits(spark, *late), table, str(tmp_path / "c"))) == expected
    now = {r["campaign_id"]: (r["version"], r["hits"]) for r in current_counts(spark, table).collect()}
    assert now == {5: (2, 7), 6: (1, 1)}
    with pytest.raises(ValueError, match="2026-03-04"):
        add_loads(_hits(spark, (8, MONDAY, MONDAY + 2 * DAY, 5)), table, str(tmp_path / "d"))


def test_no_hits_give_no_revisions(spark, tmp_path):
    assert add_loads(_hits(spark), str(tmp_path / "published"), str(tmp_path / "a")).count() == 0
