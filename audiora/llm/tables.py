"""Reading corpus tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiora.session import new_run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(frame: DataFrame, job: str) -> DataFrame:
    """The same rows, read back from a new table in the shared folder.

    Later reads survive the loss of executors and do not repeat the work, and
    the table's known size lets Spark decide whether to broadcast it.
    """
    path = new_run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def small_slices(batches: Iterator, rows: int = 256) -> Iterator:
    """Cut the Arrow columns that a function gets into short stretches, so that its results don't pile up in memory."""
    for columns in batches:
        several = isinstance(columns, tuple)
        for at in range(0, len(columns[0] if several else columns), rows):
            yield tuple(c.slice(at, rows) for c in columns) if several else columns.slice(at, rows)


def broadcast_if_small(table: DataFrame, cells: Column | int = 1, max_cells: int = 2_000_000) -> DataFrame:
    """Mark a written table for a broadcast join if it holds few enough values; else Spark shuffles both sides.

    ``cells`` says how many values a row holds. Joining long texts with a small
    table this way keeps the texts where they are.
    """
    total = table.agg(F.sum(F.lit(cells) if isinstance(cells, int) else cells)).first()[0] or 0
    return F.broadcast(table) if total <= max_cells else table
