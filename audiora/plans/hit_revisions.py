"""Published daily ad-hit counts with every revision that late hits caused.

Hits reach the log up to weeks after the ad was shown, so a day's count keeps
growing after it was first published. Each daily load adds one revision for
every day and campaign that it brought hits for, and no later load changes it:
a report sent out on any date can be shown again as it was.

The log is shuffled once, to count each load's hits per day and campaign. The
loads are then applied in order to these small sums. Two tables are kept:

- ``counts``: the count of each campaign. A load writes only the days that it
  touches anew.
- ``revisions``: what each load added, and the count after it.

Both are only ever appended to, and a load computes its rows from earlier loads
alone. So a load that stopped halfway, or runs twice, writes equal rows, which
readers take once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiora.functions.timecodes import epoch_seconds, research_date_of
from audiora.session import new_run_dir
from audiora.sources.tables import Tables

COUNTS = "load_date date, date date, campaign_id long, version int, added long, hits long"
REVISION = ["date", "campaign_id", "load_date", "version", "added", "hits"]


def hits_by_load(hits: DataFrame) -> DataFrame:
    """Distinct hits per research date shown, campaign and research date logged (``load_date``).

    A repeat of a hit is the same logged row, so it falls into the same load.
    """
    return hits.groupBy(
        research_date_of(epoch_seconds("received_ts")).alias("load_date"),
        research_date_of(epoch_seconds("ts")).alias("date"),
        "campaign_id",
    ).agg(F.count_distinct("hit_id").alias("added")).where("load_date IS NOT NULL AND date IS NOT NULL AND added > 0")


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(COUNTS).parquet(table)


def add_load(spark: SparkSession, load: DataFrame, load_date: dt.date, dates: list[dt.date], table: str) -> None:
    """Add one load's hits (``date, campaign_id, added``) on ``dates`` to the published counts."""
    earlier = read_counts(spark, f"{table}/counts").where((F.col("load_date") < F.lit(load_date)) & F.col("date").isin(dates))
    before = earlier.select("date", "campaign_id", "version", "hits", F.lit(None).cast("long").alias("added"))
    brought = load.select("date", "campaign_id", "added")
    # Versions and counts only grow, so the largest ones are the current ones.
    version, hits, added = [F.coalesce(F.max(c), F.lit(0)) for c in ("version", "hits", "added")]
    after = before.unionByName(brought, allowMissingColumns=True).groupBy("date", "campaign_id").agg(
        (version + F.when(added > 0, 1).otherwise(0)).cast("int").alias("version"),
        added.alias("added"),
        (hits + added).alias("hits"),
    )
    after.withColumn("load_date", F.lit(load_date)).write.mode("append").partitionBy("load_date").parquet(f"{table}/counts")
    written = read_counts(spark, f"{table}/counts").where((F.col("load_date") == F.lit(load_date)) & (F.col("added") > 0))
    written.write.mode("append").partitionBy("load_date").parquet(f"{table}/revisions")


def current_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current count and version of each date and campaign."""
    counts = read_counts(spark, f"{table}/counts")
    return counts.groupBy("date", "campaign_id").agg(F.max("version").alias("version"), F.max("hits").alias("hits"))


def add_loads(hits: DataFrame, table: str, scratch: str) -> DataFrame:
    """Add every load in ``hits`` that ``table`` lacks, oldest first, and return all revisions.

    ``hits`` may be the whole log or the newest loads alone. The last load held
    is added again, since it may have stopped halfway. A load older than that
    which is not held raises ValueError: revisions already published would
    have to change. ``scratch`` is a new folder for the sums per load.
    """
    spark = hits.sparkSession
    hits_by_load(hits).write.partitionBy("load_date").parquet(scratch)
    sums = spark.read.schema("load_date date, date date, campaign_id long, added long").parquet(scratch)
    for name in ("counts", "revisions"):
        spark.createDataFrame([], COUNTS).write.mode("append").partitionBy("load_date").parquet(f"{table}/{name}")
    # Loads and the dates they touch are calendar days, so these lists stay short.
    held = {r["load_date"] for r in read_counts(spark, f"{table}/counts").select("load_date").distinct().collect()}
    last = max(held, default=dt.date.min)
    by_load = sums.groupBy("load_date").agg(F.sort_array(F.collect_set("date")).alias("dates"))
    loads = sorted((r["load_date"], r["dates"]) for r in by_load.collect())
    missed = [str(day) for day, _ in loads if day < last and day not in held]
    if missed:
        raise ValueError(f"loads {missed} are older than the last load held, {last}")
    for day, dates in loads:
        if day >= last:
            add_load(spark, sums.where(F.col("load_date") == F.lit(day)), day, dates, table)
    return read_counts(spark, f"{table}/revisions").select(*REVISION).distinct()


def hit_count_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every revision of the daily hit counts, from the loads of the whole log in order."""
    folder = new_run_dir(spark, "hit_count_revisions")
    return add_loads(Tables(spark, root).ad_hits, f"{folder}/published", f"{folder}/sums")
