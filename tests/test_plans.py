"""Plan shape: no nested-loop or cartesian joins, Python only where Spark has no built-in."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from audiora.plans import airings, campaigns, search, survey, tags, tv, web

JOBS = {
    "nbd_reach": tv.nbd_reach,
    "timeband_rating": tv.timeband_rating,
    "cumulative_reach": tv.cumulative_reach,
    "channel_duplication": tv.channel_duplication,
    "scenario_grid": tv.scenario_grid,
    "separate_breakdowns": tv.separate_breakdowns,
    "viewer_groups_by_count": tv.viewer_groups_by_count,
    "airing_audience": airings.airing_audience,
    "airing_share": airings.airing_share,
    "sales_rating": airings.sales_rating,
    "reach_build_up": airings.reach_build_up,
    "web_duplication": web.web_duplication,
    "hourly_audience": web.hourly_audience,
    "share_of_search": search.share_of_search,
    "survey_crosstab": survey.survey_crosstab,
    "survey_banner": survey.survey_banner,
    "tag_hit_counts": tags.tag_hit_counts,
}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_nested_loop_join_or_python(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, banned


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(tv.timeband_rating(spark, sf001))
    scan = plan[plan.index("media_sessions.parquet"):]
    scan = scan[: scan.index("\n\n")]
    assert "PushedFilters" in scan and "IsNotNull(end_ts)" in scan
    assert "ReadSchema: struct<resp_id:bigint,media_id:bigint,start_ts:timestamp_ntz,end_ts:timestamp_ntz>" in scan


def test_report_reads_the_months_it_needs(spark, sf001):
    plan = _plan(search.share_of_search_report_frame(spark, sf001))
    assert "GreaterThanOrEqual(month,2025-08-01)" in plan


@pytest.mark.parametrize("job", [airings.airing_share, airings.title_averages])
def test_share_reads_the_sessions_once(spark, sf0001, job):
    """Viewing of the channel and of all TV share one scan and one shuffle by person."""
    report = job(spark, sf0001)
    report.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        report.explain()
    final = buf.getvalue().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet .*media_sessions", final)) == 1


CONTACT_JOBS = [
    campaigns.product_flights,
    airings.campaign_reach,
    airings.frequency_distribution,
    airings.reach_build_up,
    campaigns.campaign_by_parent,
    airings.airing_contacts,
]


@pytest.mark.parametrize("job", CONTACT_JOBS)
def test_contacts_stay_with_their_person(spark, sf0001, job):
    """Even if the panel is too large to broadcast, no join or sum deals out a person's contacts by airing or date."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not re.search(r"hashpartitioning\(airing_id#\d+L?, resp_id|hashpartitioning\(resp_id#\d+L?, adate", plan)


def _shuffled(spark, job, root) -> list[set[str]]:
    """The columns of each shuffle of people's rows, if no table is small enough to broadcast by its size."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(job(spark, root))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = [set(re.findall(r"(\w+)#", columns)) for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)]
    return [columns for columns in moved if "resp_id" in columns]


CAMPAIGN_JOBS = [
    airings.frequency_distribution,
    airings.campaign_reach,
    campaigns.product_flights,
    airings.reach_build_up,
    airings.frequency_build_up,
    campaigns.campaign_by_parent,
]


@pytest.mark.parametrize("job", CAMPAIGN_JOBS)
def test_spots_go_to_the_contacts(spark, sf0001, job):
    """There are many more contacts than sessions, so only sessions and panel rows are shuffled."""
    moved = _shuffled(spark, job, sf0001)
    assert moved and not [columns for columns in moved if columns & {"airing_id", "parent_id"}]


def test_contacts_shuffle_the_panel_once(spark, sf0001):
    panel = [columns for columns in _shuffled(spark, airings.airing_contacts, sf0001) if "media_id" not in columns]
    assert panel == [{"resp_id", "date", "weight"}]
