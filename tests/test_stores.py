"""Loads, reloads, deletes and the streaming counter on small made-up tables."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from audiora.plans import search
from audiora.plans.survey_store import delete_projects, load_delivery
from audiora.sources.sinks import export_report, read_report
from audiora.streaming.tag_hits import run_hit_counts
from tests.tables import AD_HITS, write_tables

ACTIVITY = (
    "category1_id long, category2_id long, category3_id long, subject_id long, brand_id long, resource_type string, "
    "weight double, month date, delivered_at timestamp_ntz"
)
SOCDEM = "subject_id long, sex string, age_group string, income string, region string, month date, delivered_at timestamp_ntz"
BRANDS = "brand_id long, master_brand_id long, brand string, dict_version date"

JAN, FEB = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
OLD, NEW = dt.datetime(2026, 2, 3), dt.datetime(2026, 2, 9)


def _search_root(spark, activity):
    return write_tables(
        spark,
        search_activity=(ACTIVITY, activity),
        search_socdem=(SOCDEM, [(1, "F", "25-34", None, "North", JAN, OLD)]),
        search_brands=(BRANDS, [(7, 70, " Acme ", dt.date(2025, 1, 1))]),
    )


def test_search_load_replaces_months_and_reruns_cleanly(spark):
    target = tempfile.mkdtemp(prefix="audiora-search-") + "/search"
    first = _search_root(spark, [
        (1, 2, 3, 1, 7, "search engines", 10.0, JAN, OLD),
        (1, 2, 3, 1, 7, "search engines", 10.0, JAN, OLD),
        (1, 2, 3, 2, 7, "search engines", 5.0, FEB, OLD),
    ])
    rows = search.load_search_deliveries(spark, first, target)
    assert rows.count() == 3
    assert search.load_search_deliveries(spark, first, target).count() == 3
    # February is delivered again, newer; January is absent from this delivery and keeps its rows.
    second = _search_root(spark, [
        (1, 2, 3, 2, 7, "search engines", 6.0, FEB, OLD),
        (1, 2, 3, 3, 7, "search engines", 8.0, FEB, NEW),
    ])
    after = search.load_search_deliveries(spark, second, target)
    got = sorted((r["month"], r["subject_id"], r["weight"]) for r in after.collect())
    assert got == [(JAN, 1, 10.0), (JAN, 1, 10.0), (FEB, 3, 8.0)]
    jan = after.where(F.col("month") == JAN).first()
    assert jan["brand"] == "Acme" and jan["master_brand_id"] == 70 and jan["region"] == "North"


ANSWERS = "project_id long, resp_id long, property_id long, property_option_id long, category_id long, brand_id long, answer int, boost boolean"
WEIGHTS = "project_id long, resp_id long, weight double"
BIG = 9007199254741015  # above 2**53


def _delivery(spark, answers, weights):
    a = spark.createDataFrame(answers, ANSWERS)
    w = spark.createDataFrame(weights, WEIGHTS)
    projects = spark.createDataFrame([(BIG, 1), (BIG + 2, 1)], "project_id long, wave_id long")
    options = spark.createDataFrame([(1, "SEX")], "property_option_id long, property_sys_name string")
    return a, w, projects, options


OTHER_SESSION = """
import sys
from audiora.plans.survey_store import delete_projects, load_delivery
from audiora.session import build_session
from audiora.sources.store import PartitionedStore
spark = build_session("local[2]", 2)
store = PartitionedStore(spark, sys.argv[1])
answers, weights = store.table("answer").where("project_id = 7"), store.table("weight").where("project_id = 7")
load_delivery(store, answers.unionByName(answers), weights, store.table("projects"), store.table("options"))
delete_projects(store, [8])
"""


@pytest.mark.parametrize("sep", [",", ";", "\t"])
def test_exported_text_comes_back_as_it_was(spark, sep):
    texts = [" lead", "trail ", "", None, "two\nlines", 'say "hi"', f"a{sep}b", "back\\slash", "ü"]
    report = spark.createDataFrame(list(enumerate(texts)), "n int, tag string")
    path = export_report(report, tempfile.mkdtemp(prefix="audiora-export-"), {"report": "tags"}, sep=sep)
    assert [r["tag"] for r in read_report(spark, path, report.schema, sep=sep).orderBy("n").collect()] == texts


def _hit(hit_id, ts, received, campaign=5):
    return (hit_id, ts, received, 1, campaign, 2, 3, "p", "tag", "urban", "RU", "prov", "city", "mobile", 2, None)


def test_stream_counts_late_hits_and_survives_restart(spark):
    day = dt.datetime(2026, 3, 2, 10)
    source = tempfile.mkdtemp(prefix="audiora-hits-")
    work = tempfile.mkdtemp(prefix="audiora-stream-")
    schema = spark.createDataFrame([], AD_HITS).schema

    def add_file(rows, name):
        spark.createDataFrame(rows, AD_HITS).coalesce(1).write.parquet(f"{source}/{name}")

    add_file([_hit(1, day, day), _hit(1, day, day), _hit(2, day, day + dt.timedelta(hours=48))], "a")
    first = run_hit_counts(spark, f"{source}/*", schema, f"{work}/counts", f"{work}/cp").collect()
    assert [(r["hits"], r["late_dropped"]) for r in first] == [(2, 0)]
    # A restart with a new file: the hits already counted are not counted again.
    add_file([_hit(3, day, day + dt.timedelta(hours=49)), _hit(4, day, day + dt.timedelta(hours=1))], "b")
    second = run_hit_counts(spark, f"{source}/*", schema, f"{work}/counts", f"{work}/cp").collect()
    assert [(r["date"], r["hits"], r["late_dropped"]) for r in second] == [(day.date(), 3, 1)]
    again = run_hit_counts(spark, f"{source}/*", schema, f"{work}/counts", f"{work}/cp").collect()
    assert [(r["hits"], r["late_dropped"]) for r in again] == [(3, 1)]


def test_stream_counts_do_not_depend_on_the_layout_of_the_files(spark, sf0001):
    hits = spark.read.parquet(f"{sf0001}/ad_hits.parquet")
    layouts = {"one": hits.coalesce(1), "mixed": hits.repartition(6), "ordered": hits.repartitionByRange(6, F.col("received_ts").desc())}
    results = []
    for name, rows in layouts.items():
        work = tempfile.mkdtemp(prefix="audiora-stream-")
        rows.write.parquet(f"{work}/{name}")
        got = run_hit_counts(spark, f"{work}/{name}", hits.schema, f"{work}/table", f"{work}/cp", files_per_trigger=2)
        results.append(sorted(map(tuple, got.collect())))
    late = F.col("received_ts") > F.col("ts") + F.expr("interval 48 hours")
    plain = hits.dropDuplicates(["hit_id"]).groupBy(F.to_date("ts"), "campaign_id").agg(F.count_if(~late), F.count_if(late)).collect()
    assert results == [sorted(tuple(r) for r in plain if r[2])] * 3
