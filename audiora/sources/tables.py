"""Readers for the panel, media, survey and search tables.

Every table is a Parquet file or folder named after the table under one root.
Readers stay lazy, so later projections and filters reach the scan
(``ReadSchema`` and ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "panel_days",
    "media_sessions",
    "media_catalog",
    "airings",
    "ad_hits",
    "survey_answers",
    "survey_weights",
    "survey_projects",
    "survey_options",
    "search_activity",
    "search_socdem",
    "search_brands",
    "web_hits",
    "media_rules",
)


# Rows of a table whose people one task holds; sorting and adding up their viewing takes about 2 KB a row at most.
TASK_ROWS = 250_000


def parts_by_person(rows: DataFrame) -> int:
    """Parts into which rows are dealt by person: as many as the session sets for shuffles, more for many rows.

    So a task holds equally much however many people are measured. Parquet
    files know their number of rows, so counting a stored table reads no values.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-rows.count() // TASK_ROWS))


def table_path(root: str, name: str) -> str:
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one root: ``Tables(spark, root).panel_days``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        # One reader per table and job: files are listed and footers read once, however often a job refers to it.
        frames = self.__dict__.setdefault("_frames", {})
        if name not in frames:
            frames[name] = read_table(self.spark, self.root, name)
        return frames[name]

    @cached_property
    def person_parts(self) -> int:
        """Parts into which the sessions are dealt by person; they are counted once per job."""
        return parts_by_person(self.media_sessions)

    def path(self, name: str) -> str:
        return table_path(self.root, name)
