"""Delivered files: CSV tables, ZIP and tar.gz archives of CSV members, and the delivery inventory.

Archives are read with the ``binaryFile`` source, one archive per row, and
unpacked on the executors by ``mapInPandas``; every member becomes rows with
all columns as text, cast to the declared schema by Spark afterwards. Files
are never read on the driver.
"""

from __future__ import annotations

import io
import re
import tarfile
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# File names of monthly deliveries: <kind>_<month YYYY-MM-01>-<stamp YYYYMMDD_HHMMSS>.<ext>
DELIVERY_NAME = r"([A-Za-z_]+?)_(\d{4}-\d{2}-\d{2})-(\d{8}_\d{6})\.[A-Za-z.]+$"


def scan_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Read delivered CSV (plain or gzip) with a header and a declared schema."""
    return spark.read.option("header", True).option("sep", sep).option("encoding", encoding).schema(schema).csv(path)


def _members(name: str, content: bytes, pattern: re.Pattern) -> Iterator[tuple[str, bytes]]:
    lower = name.lower()
    if lower.endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            for info in z.infolist():
                if not info.is_dir() and pattern.search(info.filename):
                    yield info.filename, z.read(info)
    elif lower.endswith((".tar.gz", ".tgz", ".tar")):
        with tarfile.open(fileobj=io.BytesIO(content), mode="r:*") as t:
            for m in t.getmembers():
                if m.isfile() and pattern.search(m.name):
                    f = t.extractfile(m)
                    if f is not None:
                        yield m.name, f.read()


def scan_archives(
    spark: SparkSession,
    path: str,
    schema: StructType,
    encoding: str = "cp1251",
    sep: str = ";",
    member_pattern: str = r"\.csv$",
) -> DataFrame:
    """Rows of the CSV members of ZIP and tar.gz archives under ``path``, cast to ``schema``.

    Adds ``source_file`` and ``member``. Column names are matched to the
    schema case-insensitively; columns the member lacks are null.
    """
    names = [f.name for f in schema.fields]
    text = StructType([StructField(n, StringType()) for n in names] + [
        StructField("source_file", StringType()), StructField("member", StringType())
    ])
    pattern_text = member_pattern

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pattern = re.compile(pattern_text, re.IGNORECASE)
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for member, data in _members(file_path, bytes(content), pattern):
                    frame = pd.read_csv(io.BytesIO(data), sep=sep, encoding=encoding, dtype=str, keep_default_na=False)
                    lookup = {c.strip().lower(): c for c in frame.columns}
                    out = pd.DataFrame({n: frame[lookup[n.lower()]] if n.lower() in lookup else None for n in names})
                    out = out.replace({"": None})
                    out["source_file"] = file_path
                    out["member"] = member
                    yield out[[f.name for f in text.fields]]

    files = spark.read.format("binaryFile").load(path)
    rows = files.select("path", "content").mapInPandas(unpack, text)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], "source_file", "member")


def delivery_inventory(spark: SparkSession, path: str, kinds: list[str]) -> DataFrame:
    """Deliveries found under ``path`` by kind and month with their stamps, and the kinds missing per month.

    Only file metadata is read (names), never contents.
    """
    files = spark.read.format("binaryFile").load(path).select("path")
    parsed = files.select(
        "path",
        F.regexp_extract("path", DELIVERY_NAME, 1).alias("kind"),
        F.to_date(F.regexp_extract("path", DELIVERY_NAME, 2)).alias("month"),
        F.to_timestamp_ntz(F.regexp_extract("path", DELIVERY_NAME, 3), F.lit("yyyyMMdd_HHmmss")).alias("delivered_at"),
    ).where(F.col("kind") != "")
    per = parsed.groupBy("kind", "month").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("delivered_at").alias("newest_delivered_at"),
        F.max_by("path", "delivered_at").alias("newest_path"),
    )
    grid = parsed.select("month").distinct().withColumn("kind", F.explode(F.array(*[F.lit(k) for k in kinds])))
    return grid.join(per, on=["kind", "month"], how="left").select(
        "kind", "month", F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
        "newest_delivered_at", "newest_path", F.col("deliveries").isNull().alias("missing"),
    )
