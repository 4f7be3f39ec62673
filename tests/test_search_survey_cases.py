"""Hand-computed share-of-search and survey cases on small made-up frames."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from audiora.operators import search as so
from audiora.operators import survey as sv
from audiora.plans.survey import mask_small_samples, two_proportion_test
from audiora.sources import deliveries

M1, M2, M3, M4 = (dt.date(2026, m, 1) for m in (1, 2, 3, 4))


def test_share_denominator_is_the_whole_category(spark):
    rows = spark.createDataFrame(
        [(M1, 1, "A", 1, "search engines", 30.0), (M1, 1, "B", 2, "other e-commerce", 70.0)],
        "month date, category3_id long, brand string, subject_id long, resource_type string, weight double",
    )
    shares = {r["brand"]: r["sos_pct"] for r in so.brand_share(rows).where(F.col("brand") == "A").collect()}
    assert shares == {"A": pytest.approx(30.0)}
    mix = {(r["brand"], r["resource_class"]): r["share_pct"] for r in so.resource_mix(rows).collect()}
    assert mix[("B", "all e-commerce")] == pytest.approx(100.0)


def test_rolling_gate_needs_a_full_window(spark):
    samples = spark.createDataFrame(
        [(M1, 1, "A", 19), (M2, 1, "A", 20), (M3, 1, "A", 21), (M4, 1, "A", 18)],
        "month date, category3_id long, brand string, sample long",
    )
    passed = [(r["month"], r["mean_sample"]) for r in so.rolling_sample_gate(samples).collect()]
    assert passed == [(M3, pytest.approx(20.0))]


def test_pool_label_sorted_and_capped(spark):
    df = spark.createDataFrame([(["b", "a", "b"],), ([str(i) for i in range(6)],)], "labels array<string>")
    labels = [r[0] for r in df.select(so.pool_label(F.col("labels"))).collect()]
    assert labels == ["a, b", "brand group >5"]


def test_newest_delivery_replaces_older(spark):
    old, new = dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 5)
    act = spark.createDataFrame(
        [(M1, 7, old), (M1, 8, new), (M1, 8, new), (M2, 9, old)], "month date, brand_id long, delivered_at timestamp_ntz"
    )
    cur = sorted((r["month"], r["brand_id"]) for r in deliveries.current_rows(act).collect())
    assert cur == [(M1, 8), (M1, 8), (M2, 9)]


def test_brand_label_from_newest_version(spark):
    brands = spark.createDataFrame(
        [(1, 10, "acme", dt.date(2025, 1, 1)), (1, 10, "ACME  ", dt.date(2025, 6, 1)), (2, 20, "Beta", dt.date(2025, 1, 1))],
        "brand_id long, master_brand_id long, brand string, dict_version date",
    )
    labels = {r["brand_id"]: r["brand"] for r in deliveries.brand_labels(brands).collect()}
    assert labels == {1: "ACME", 2: "Beta"}


def _survey_frames(spark):
    options = spark.createDataFrame(
        [(1, 106, "LEISURE", "CINEMA", 1), (2, 106, "LEISURE", "MUSEUMS", 2), (3, 101, "SEX", "FEMALE", 2),
         (4, 102, "AGE", "A25", 4), (5, 102, "AGE", "A55", 9)],
        "property_option_id long, property_id long, property_sys_name string, option_sys_name string, option_order int",
    )
    projects = spark.createDataFrame(
        [(10, 99), (99, None)], "project_id long, parent_profile_id long"
    )
    answers = spark.createDataFrame(
        [
            # person 1 and 2: women 25, both choose both options of the net, in the profile
            (99, 1, 106, 1, False), (99, 1, 106, 2, False), (99, 1, 101, 3, False), (99, 1, 102, 4, False),
            (99, 2, 106, 1, False), (99, 2, 106, 2, False), (99, 2, 101, 3, False), (99, 2, 102, 4, False),
            # person 3: aged 55, outside the target
            (99, 3, 106, 1, False), (99, 3, 101, 3, False), (99, 3, 102, 5, False),
            # a boost answer of the profile does not count for project 10
            (99, 4, 106, 1, True), (99, 4, 101, 3, True), (99, 4, 102, 4, True),
        ],
        "project_id long, resp_id long, property_id long, property_option_id long, boost boolean",
    ).withColumn("category_id", F.lit(None).cast("long")).withColumn("brand_id", F.lit(None).cast("long"))
    weights = spark.createDataFrame(
        [(99, 1, 5.0), (99, 2, 5.0), (99, 3, 5.0), (99, 4, 5.0), (99, 4, 5.0)], "project_id long, resp_id long, weight double"
    )
    return options, projects, answers, weights


def test_net_counts_a_person_once(spark):
    options, projects, answers, weights = _survey_frames(spark)
    scopes = spark.createDataFrame([("P", 10)], "scope string, project_id long")
    rel = sv.relevant_answers(answers, projects, options, scopes)
    members = sv.memberships(rel, [sv.female_25_54()])
    cells = sv.item_cells(options, [sv.Item("Culture", "LEISURE", ("CINEMA", "MUSEUMS"))])
    row = sv.distribution(rel, members, cells, weights, scopes).collect()
    assert [(r["cell"], r["universe"], r["sample"]) for r in row] == [("Culture", 10.0, 2)]


def test_missing_option_matches_nobody(spark):
    options, projects, answers, weights = _survey_frames(spark)
    scopes = spark.createDataFrame([("P", 10)], "scope string, project_id long")
    rel = sv.relevant_answers(answers, projects, options, scopes)
    target = sv.Target("none", (sv.Clause("SEX", ("NO_SUCH_OPTION",)),))
    assert sv.memberships(rel, [target]).count() == 0


def test_two_proportion_test_case(spark):
    trend = spark.createDataFrame(
        [(1, "X", 300.0, 1000.0, 200, 60), (2, "X", 400.0, 1000.0, 200, 80),
         (1, "Y", 300.0, 1000.0, 49, 15), (2, "Y", 400.0, 1000.0, 49, 20),
         (1, "Z", None, 1000.0, 200, None), (2, "Z", 400.0, 1000.0, 200, 80)],
        "wave_id long, option_sys_name string, universe double, wave_universe double, wave_sample long, sample long",
    )
    out = {r["option_sys_name"]: r for r in two_proportion_test(trend).collect()}
    assert out["X"]["status"] == "ok"
    assert out["X"]["z"] == pytest.approx(2.097, abs=1e-3)
    assert round(out["X"]["confidence"], 1) == 96.4
    assert out["Y"]["status"] == "n/a" and out["Y"]["confidence"] is None
    assert out["Z"]["status"] == "missing" and out["Z"]["confidence"] == 0.0


def test_mask_small_samples(spark):
    df = spark.createDataFrame([(4, 1.0), (5, 2.0), (None, 3.0)], "sample long, universe double")
    out = [(r["universe"], r["masked"]) for r in mask_small_samples(df, "sample", ["universe"]).collect()]
    assert out == [(None, True), (2.0, False), (None, True)]
