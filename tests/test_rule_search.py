"""Search for collection rules on small made-up tables."""

from __future__ import annotations

import datetime as dt

from audiora.plans.web_log import rule_tree_search


def test_matching_rules_are_listed_from_a_given_position_on(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame(
        [(1, "web", "News1", 10, 1, 1), (2, "web", "shop", 50000, 1, 1), (3, "web", "other", 11, 1, 1)],
        "media_id long, kind string, name string, resource_id long, holding_id long, theme_id long",
    ).write.parquet(f"{root}/media_catalog.parquet")
    spark.createDataFrame(
        [(i, media, "host", None, None, dt.date(2026, 1, i), None, 1) for i, media in ((1, 1), (2, 2), (3, 3), (4, 1), (5, 1), (6, 2), (7, 1))],
        "rule_id long, media_id long, host string, path_pattern string, app_code string, date_from date, date_to date, priority int",
    ).write.parquet(f"{root}/media_rules.parquet")
    listed = [[(r["position"], r["rule_id"]) for r in rule_tree_search(spark, root, **skip).collect()] for skip in ({"skip": 0}, {"skip": 2}, {})]
    every = [(1, 7), (2, 6), (3, 5), (4, 4), (5, 2), (6, 1)]
    assert listed == [every, every[2:], every[5:]]
