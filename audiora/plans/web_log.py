"""Reports on the raw web log: hits classified by dated collection rules, and the rules themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiora.functions.stats import pct
from audiora.functions.timecodes import research_date_of_ts
from audiora.operators import panel as pn
from audiora.operators import rules as ru
from audiora.sources.tables import Tables


def _classified(t: Tables) -> DataFrame:
    hits = t.web_hits.select("hit_id", "resp_id", research_date_of_ts("ts").alias("date"), "url", "app_code")
    return ru.classify_hits(hits, t.media_rules, keep=["resp_id"])


def classify_hits(spark: SparkSession, root: str) -> DataFrame:
    """Assign each raw URL or app code to the media product whose collection rule held that day."""
    return _classified(Tables(spark, root)).select("hit_id", "date", "media_id", "rule_id")


def web_log_audience(spark: SparkSession, root: str) -> DataFrame:
    """Daily hits and people of each web product; hits without a rule form the date's row with a null media_id."""
    t = Tables(spark, root)
    panel = pn.panel_rows(t.panel_days).select("resp_id", "date", "weight")
    # A person's hits of a product are counted first, so reach needs no second pass.
    people = _classified(t).groupBy("date", "media_id", "resp_id").agg(F.count(F.lit(1)).alias("hits"))
    days = people.join(panel, on=["resp_id", "date"]).groupBy("date", "media_id").agg(
        F.sum("hits").alias("hits"),
        F.count(F.lit(1)).alias("people"),
        F.sum(F.col("weight") * F.col("hits")).alias("ots"),
        F.sum("weight").alias("reach"),
    )
    universe = panel.groupBy("date").agg(F.sum("weight").alias("universe"))
    return days.join(universe, on="date").select(
        "date",
        "media_id",
        "hits",
        "people",
        (F.col("ots") / 1000.0).alias("ots000"),
        (F.col("reach") / 1000.0).alias("reach000"),
        pct(F.col("reach"), F.col("universe")).alias("reach_pct"),
    )


def rule_tree_search(
    spark: SparkSession,
    root: str,
    day: dt.date = dt.date(2026, 3, 15),
    resources: tuple[int, ...] = (50000, 50001, 50002, 50003),
    name_pattern: str = "^(news|sport)[0-9]+",
    skip: int = 5,
) -> DataFrame:
    """Collection rules in force on a day with their web product, found by resource or name, newest first.

    The pattern ignores case. Rows are numbered in order and the first
    ``skip``, by default five, are left out. The rules are a small table, so one window orders them all.
    """
    t = Tables(spark, root)
    products = t.media_catalog.where(F.col("kind") == "web").select("media_id", "name", "resource_id", "holding_id", "theme_id")
    wanted = F.col("resource_id").isin(list(resources)) | F.col("name").rlike(f"(?i){name_pattern}")
    found = t.media_rules.where(ru.valid_on(F.lit(day))).join(products.where(wanted), on="media_id")
    place = F.row_number().over(Window.orderBy(F.col("date_from").desc(), "rule_id"))
    return found.withColumn("position", place).where(F.col("position") > skip).select(
        "position", "rule_id", "media_id", "name", "resource_id", "holding_id", "theme_id", "host", "app_code", "date_from"
    )
