"""Continuously updated ad-tag hit counts per day and campaign.

Hits arrive as a stream of files. A hit counts when it was logged at most
``lateness`` after it was shown; later hits are dropped and counted
separately. Both times stand in the hit's own row, so neither the order of the
files nor the way rows are spread over them matters. Every micro-batch keeps
its hits in a table by date and counts the dates that it touched anew, repeats
of a hit_id once. The stream's checkpoint and one folder per batch make a
restarted query resume where it stopped, without losing or counting any hit
twice; counts of earlier batches stay readable meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LATENESS_HOURS = 48


def judged_hits(hits: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Distinct (hit_id, campaign_id, on_time, date), date being the calendar date of ``ts``."""
    late_after = F.col("ts") + F.make_interval(hours=F.lit(lateness_hours))
    return hits.select(
        "hit_id", "campaign_id", (F.col("received_ts") <= late_after).alias("on_time"), F.to_date("ts").alias("date")
    ).distinct()


def count_hits(judged: DataFrame) -> DataFrame:
    """Per date and campaign the hits that count and those that came too late."""
    return judged.groupBy("date", "campaign_id").agg(
        F.count_distinct(F.when(F.col("on_time"), F.col("hit_id"))).alias("hits"),
        F.count_distinct(F.when(~F.col("on_time"), F.col("hit_id"))).alias("late_dropped"),
    )


def settled_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest counts of each date that has at least one counted hit."""
    counts = spark.read.parquet(f"{table_path}/counts")
    newest = counts.groupBy("date").agg(F.max("batch").alias("batch"))
    return counts.join(newest, on=["date", "batch"]).where("hits > 0").select("date", "campaign_id", "hits", "late_dropped")


def run_hit_counts(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table_path: str,
    checkpoint: str,
    files_per_trigger: int = 100,
    lateness_hours: int = LATENESS_HOURS,
) -> DataFrame:
    """Process every file available under ``source`` and return the settled counts.

    The query runs with an available-now trigger and stops when the backlog is
    done, so a scheduler can run it repeatedly. ``source`` is a folder or a
    pattern.
    """

    def settle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        own = f"{table_path}/hits/batch={batch_id}"
        judged_hits(batch, lateness_hours).write.mode("overwrite").partitionBy("date").parquet(own)
        # One value per calendar date of the batch; it prunes the table to the dates touched.
        dates = [r["date"] for r in session.read.parquet(own).select("date").distinct().collect()]
        if dates:
            touched = session.read.parquet(f"{table_path}/hits").where(F.col("date").isin(dates))
            count_hits(touched).write.mode("overwrite").parquet(f"{table_path}/counts/batch={batch_id}")

    query = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
        .writeStream.foreachBatch(settle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return settled_counts(spark, table_path)
