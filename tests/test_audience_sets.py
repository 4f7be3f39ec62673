"""Stored audiences on small made-up tables."""

from __future__ import annotations

import datetime as dt

from audiora.plans.audience_sets import reach_of_sets, store_audience_sets

A, B = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
SETS = "media_id long, bucket long, people binary, date date"


def test_requests_are_answered_from_the_sets(spark, tmp_path):
    ids = [1, 7, 8, 9, 32767, 32768, 32769, 1 << 40, 0]
    path = f"{tmp_path}/sets"

    def store(rows):
        store_audience_sets(spark.createDataFrame(rows, "resp_id long, media_id long, date date"), path)

    store([(i, 1, A) for i in ids] + [(i, 2, A) for i in ids[:3]] + [(5, 2, B), (5, 2, B)])
    groups = spark.createDataFrame([("one", 1), ("both", 1), ("both", 2), ("none", 3)], "group_name string, media_id long")
    periods = spark.createDataFrame([("a", A), ("all", A), ("all", B)], "dates string, date date")
    weights = spark.createDataFrame([(i, 10.0) for i in ids] + [(5, 1.0), (6, 1.0)], "resp_id long, weight double")

    def ask():
        found = reach_of_sets(spark.read.schema(SETS).parquet(path), groups, periods, weights)
        return {(r["group_name"], r["dates"]): (r["people"], r["reach"]) for r in found.collect()}

    assert ask() == {
        ("one", "a"): (9, 90.0), ("one", "all"): (9, 90.0), ("both", "a"): (9, 90.0), ("both", "all"): (10, 91.0), ("none", "a"): (0, 0.0), ("none", "all"): (0, 0.0)
    }
    # Storing a date again replaces that date only.
    store([(6, 1, A)])
    assert ask()["both", "all"] == (2, 2.0) and ask()["one", "a"] == (1, 1.0)


def test_sets_of_people_with_distant_ids_stay_small(spark, tmp_path):
    path = f"{tmp_path}/sets"
    used = spark.createDataFrame([(i * 100_003, 1, A) for i in range(50)], "resp_id long, media_id long, date date")
    store_audience_sets(used, path)
    sizes = spark.read.schema(SETS).parquet(path).selectExpr("sum(length(people)) as bytes").first()
    assert sizes["bytes"] <= 50 * 8
