"""Report sinks and partitioned stores.

Reports are written as delimited text with their request parameters beside
them. Stores are Parquet folders partitioned by a key; a reload replaces
only the partitions present in the new data (dynamic partition overwrite),
so a rerun after a stop leaves the same table and never doubles rows.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from audiora.session import new_run_dir

# Text comes back as it was: no trimming, quotes doubled, line breaks inside
# quotes, and null told apart from the empty text.
TEXT_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": r"\N",
    "lineSep": "\n",
}


def write_request(spark: SparkSession, path: str, request: dict[str, Any]) -> None:
    """The request parameters as one JSON line in ``<path>/request``."""
    text = json.dumps(request, sort_keys=True, default=str, ensure_ascii=False)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/request")


def read_request(spark: SparkSession, path: str) -> dict[str, Any]:
    row = spark.read.text(f"{path}/request").first()
    return json.loads(row["value"]) if row else {}


def export_report(
    df: DataFrame,
    path: str,
    request: dict[str, Any],
    sep: str = ",",
    max_records_per_file: int | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as delimited text under ``<path>/data`` and the request beside it.

    ``max_records_per_file`` caps each file (for spreadsheet limits);
    ``partition_by`` splits the files by value. Array columns are joined with
    '|' since text has no list type.
    """
    out = df
    for field in df.schema.fields:
        if field.dataType.typeName() == "array":
            out = out.withColumn(field.name, F.array_join(F.col(field.name), "|"))
    writer = out.write.mode("overwrite").options(**TEXT_FORMAT, sep=sep)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(f"{path}/data")
    write_request(df.sparkSession, path, request)
    return path


def saved_report(rows: DataFrame, job: str, request: dict[str, Any]) -> DataFrame:
    """Compute a report once, write it as text with its request in a new folder of the job, and return its rows."""
    spark = rows.sparkSession
    folder = new_run_dir(spark, job)
    rows.write.parquet(f"{folder}/rows")
    kept = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    export_report(kept, folder, request, sep=";")
    return kept


def read_report(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read the rows of an exported report back."""
    return spark.read.options(**TEXT_FORMAT, sep=sep, multiLine=True).schema(schema).csv(f"{path}/data")


def replace_partitions(df: DataFrame, path: str, key: str | list[str]) -> bool:
    """Replace the partitions of ``key`` present in ``df``; keep all others.

    An empty source changes nothing. Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    keys = [key] if isinstance(key, str) else list(key)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )
    return True


def replace_table(df: DataFrame, path: str) -> bool:
    """Full refresh of a table; an empty source leaves the old data."""
    if df.isEmpty():
        return False
    df.write.mode("overwrite").parquet(path)
    return True
