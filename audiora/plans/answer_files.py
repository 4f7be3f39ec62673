"""Load survey answers delivered as compressed CSV files, some lines of which may be damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiora.sources.sinks import replace_partitions

ANSWER_FIELDS = (
    "project_id long, resp_id long, property_id long, property_option_id long, "
    "category_id long, brand_id long, answer int, boost boolean"
)
DAMAGED = "damaged_line"


def read_answer_files(spark: SparkSession, files: str) -> DataFrame:
    """All lines of the files under a folder, with their ``file``; ``damaged_line`` holds a line as delivered if it can't be read.

    A line can be read if it has all fields and each fits its type. An empty field is null.
    """
    options = {"header": True, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": DAMAGED, "recursiveFileLookup": True}
    # Without this option Spark would look only at the fields that a query uses, and miss damage in the others.
    rows = spark.read.options(**options, columnPruning=False).schema(f"{ANSWER_FIELDS}, {DAMAGED} string").csv(files)
    return rows.select("*", F.col("_metadata.file_path").alias("file"))


def load_answer_files(spark: SparkSession, files: str, store: str) -> DataFrame:
    """Load a delivery of CSV files into ``store`` and return the audit per project.

    Each file holds one project. Good lines replace the projects that they
    bring in ``<store>/answers``, so loading a delivery again changes nothing.
    ``<store>/quarantine`` holds the damaged lines of the latest delivery with
    their files. Files are unpacked once; the audit comes from the two tables.
    """
    staged = f"{store.rstrip('/')}/lines"
    lines = read_answer_files(spark, files)
    lines.write.mode("overwrite").parquet(staged)
    lines = spark.read.schema(lines.schema).parquet(staged)
    good = lines.where(F.col(DAMAGED).isNull()).drop(DAMAGED, "file")
    replace_partitions(good, f"{store}/answers", "project_id")
    damaged = lines.where(F.col(DAMAGED).isNotNull()).select("file", F.col(DAMAGED).alias("line"))
    damaged.write.mode("overwrite").parquet(f"{store}/quarantine")

    # A damaged line may have lost its project, but not its file.
    counts = lines.groupBy("file").agg(
        F.max(F.when(F.col(DAMAGED).isNull(), F.col("project_id"))).alias("project_id"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(DAMAGED).isNull()).alias("loaded"),
    )
    counts = counts.groupBy("project_id").agg(F.sum("lines").alias("lines"), F.sum("loaded").alias("loaded"))
    people = good.groupBy("project_id").agg(F.count_distinct("resp_id").alias("respondents"), F.sum("answer").alias("answer_sum"))
    return counts.join(people, counts["project_id"].eqNullSafe(people["project_id"]), "left").select(
        counts["project_id"],
        "lines",
        "loaded",
        (F.col("lines") - F.col("loaded")).alias("set_aside"),
        F.coalesce("respondents", F.lit(0)).alias("respondents"),
        "answer_sum",
    )
