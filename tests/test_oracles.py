"""Reports checked against independently written DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from audiora.plans import airings, audience_sets, search
from tests.oracle import compare_bag, duck, sql_for


def test_search_delivery_load_matches_sql(spark, sf001, tmp_path):
    rows = search.load_search_deliveries(spark, sf001, str(tmp_path / "search"))
    compare_bag(rows, duck(sf001, sql_for("search_delivery_load")))


ODD_CASES = [
    "qualified_daily_reach", "daily_attention_share", "exclusive_use_types",
    "timeband_rating", "cumulative_reach", "airing_audience", "web_reach", "web_contacts", "share_of_search",
    "search_sample_gate", "option_distribution", "survey_crosstab", "tag_hit_counts", "ad_campaign_report",
    "spot_product_rows", "title_averages", "household_reach", "answer_coverage",
]
