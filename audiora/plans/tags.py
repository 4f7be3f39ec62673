"""Ad-tag hit reports: counts, the weekly export and the streaming counter.

Hits are unweighted; a hit_id counts once however often it was logged. Dates
here are calendar dates of the hit time, not research dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiora.functions.calendar import week_monday
from audiora.session import job_dir, new_run_dir
from audiora.sources.sinks import export_report, read_report
from audiora.sources.tables import Tables
from audiora.streaming.tag_hits import LATENESS_HOURS, run_hit_counts

EXPORT_ROWS_PER_FILE = 1_000_000


def tag_hits(hits: DataFrame, by: list) -> DataFrame:
    """Distinct hit_id per group; null keys form their own groups."""
    return hits.groupBy(*by).agg(F.count_distinct("hit_id").cast("long").alias("hits"))


def tag_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hit counts by calendar date, ad, partner, city and device."""
    h = Tables(spark, root).ad_hits
    # An ad belongs to one campaign, so the campaign splits no group.
    return tag_hits(h.withColumn("date", F.to_date("ts")), ["date", "ad_id", "campaign_id", "partner", "city", "device"])


EXPORT_KEYS = ["week", "campaign_id", "ad_id", "partner", "tag", "country", "province", "city", "device"]


def tag_hit_export_frame(hits: DataFrame) -> DataFrame:
    weekly = hits.withColumn("week", week_monday(F.to_date("ts")))
    counts = tag_hits(weekly, EXPORT_KEYS)
    return counts.select(
        "week",
        F.col("campaign_id").cast("string").alias("campaign_id"),
        F.col("ad_id").cast("string").alias("ad_id"),
        "partner", "tag", "country", "province", "city", "device", "hits",
    )


def tag_hit_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the weekly tag-hit report as delimited files of at most a million rows, with its request."""
    report = tag_hit_export_frame(Tables(spark, root).ad_hits)
    out = new_run_dir(spark, "tag_hit_export")
    request = {"report": "tag_hits_weekly", "keys": EXPORT_KEYS, "max_rows_per_file": EXPORT_ROWS_PER_FILE, "source": root}
    export_report(report, out, request, sep="\t", max_records_per_file=EXPORT_ROWS_PER_FILE)
    return read_report(spark, out, report.schema, sep="\t")


def tag_hit_stream(spark: SparkSession, root: str) -> DataFrame:
    """Count hits per day and campaign from the hit log read as a stream, late hits dropped."""
    t = Tables(spark, root)
    source = t.path("ad_hits")
    schema = t.ad_hits.schema
    base = job_dir(spark, "tag_hit_stream", source)
    # As a pattern the path may be a single file or a folder of files.
    return run_hit_counts(spark, f"{source[:-1]}[{source[-1]}]", schema, f"{base}/counts", f"{base}/checkpoint", lateness_hours=LATENESS_HOURS)
