"""Tiny hand-made tables written as Parquet for hand-computed test cases.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

PANEL = (
    "resp_id long, date date, weight double, household_id long, household_weight double, "
    "sex int, age int, income int, city int"
)
SESSIONS = (
    "session_id long, resp_id long, media_id long, start_ts timestamp_ntz, end_ts timestamp_ntz, location int, "
    "platform int, playback int, broadcast_ts timestamp_ntz, use_type int, contacts int"
)
CATALOG = (
    "media_id long, kind string, name string, network_id long, holding_id long, theme_id long, resource_id long, "
    "resource_theme_id long, region_id int, cities array<int>, buying_target string, buy_sex int, "
    "buy_age_min int, buy_age_max int"
)
AIRINGS = (
    "airing_id long, issue_type string, media_id long, program_id long, break_id long, title_id long, title string, "
    "genre string, start_ts timestamp_ntz, end_ts timestamp_ntz, standard_seconds int, pricing string, "
    "cost_min_rub decimal(18,2), cost_min_usd decimal(18,2), cost_grp_rub decimal(18,2), cost_grp_usd decimal(18,2), "
    "advertisers array<string>, brands array<string>, products array<string>, categories array<string>"
)
AD_HITS = (
    "hit_id long, ts timestamp_ntz, received_ts timestamp_ntz, ad_id long, campaign_id long, brand_id long, "
    "agency_id long, partner string, tag string, area_type string, country string, province string, city string, "
    "device string, use_type int, resp_id long"
)


def at(day: dt.date, hh: int, mm: int = 0, ss: int = 0) -> dt.datetime:
    """An instant given on the research-day clock (hours 5 to 28) of ``day``."""
    return dt.datetime.combine(day, dt.time(0)) + dt.timedelta(hours=hh, minutes=mm, seconds=ss)


def panel_row(resp_id, date, weight, sex=1, age=30, household_id=None, household_weight=None, income=1, city=1):
    return (resp_id, date, float(weight), household_id if household_id is not None else resp_id,
            float(household_weight if household_weight is not None else weight), sex, age, income, city)


def session_row(session_id, resp_id, media_id, start, end, location=1, platform=1, playback=0, broadcast=None,
                use_type=None, contacts=None):
    return (session_id, resp_id, media_id, start, end, location, platform, playback, broadcast, use_type, contacts)


def channel(media_id, kind="tv", name=None, network_id=1, holding_id=1, theme_id=None, region_id=None, cities=None,
            buy_sex=None, buy_age_min=4, buy_age_max=None, resource_id=None, resource_theme_id=None):
    return (media_id, kind, name or f"m{media_id}", network_id, holding_id, theme_id, resource_id, resource_theme_id,
            region_id, cities, None, buy_sex, buy_age_min, buy_age_max)


def write_tables(spark, **tables) -> str:
    """Write ``name=(schema, rows)`` pairs as ``<folder>/<name>.parquet``; returns the folder."""
    root = tempfile.mkdtemp(prefix="audiora-case-")
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
