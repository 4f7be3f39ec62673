"""Survey deliveries: load into a project-partitioned store with an audit, and delete projects.

A delivery holds answers (boost and non-boost), weights and the project and
option dictionaries. Answers go to 'answer' (boost false) and
'boost_answer' (boost true), weights to 'weight', each partitioned by
project_id; a project delivered again is replaced in full, other projects
stay, and an empty delivery changes nothing. The dictionaries are replaced
in full when delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiora.session import new_run_dir
from audiora.sources.store import PartitionedStore
from audiora.sources.tables import Tables

FACT_TABLES = ("answer", "boost_answer", "weight")
DELETE_WAVE = 1


def delivery_parts(answers: DataFrame, weights: DataFrame) -> dict[str, DataFrame]:
    return {
        "answer": answers.where(~F.col("boost")),
        "boost_answer": answers.where(F.col("boost")),
        "weight": weights,
    }


def load_delivery(
    store: PartitionedStore, answers: DataFrame, weights: DataFrame, projects: DataFrame, options: DataFrame
) -> DataFrame:
    """Load one delivery into ``store`` and return the audit per target table and delivered project.

    The audit's ``before_rows`` are checkpointed before anything is written,
    so they are not re-read from the replaced partitions.
    """
    spark = store.spark
    audits = []
    for table, source in delivery_parts(answers, weights).items():
        src = source.groupBy("project_id").agg(F.count(F.lit(1)).alias("source_rows"))
        before = store.counts(table).withColumnRenamed("rows", "before_rows").checkpoint()
        store.replace_partitions(table, source)
        after = store.counts(table).withColumnRenamed("rows", "after_rows")
        audit = (
            src.join(before, on="project_id", how="left")
            .join(after, on="project_id", how="left")
            .select(
                F.lit(table).alias("target_table"),
                "project_id",
                F.col("source_rows").cast("long"),
                F.coalesce("before_rows", F.lit(0)).cast("long").alias("before_rows"),
                F.coalesce("after_rows", F.lit(0)).cast("long").alias("after_rows"),
            )
        )
        audits.append(audit.checkpoint())
    store.replace_table("projects", projects)
    store.replace_table("options", options)
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    return out.select(
        "*",
        (F.col("after_rows") - F.col("before_rows")).alias("net_change"),
        (F.col("after_rows") != F.col("source_rows")).alias("mismatch"),
    )


def new_store(spark: SparkSession, job: str) -> PartitionedStore:
    """An empty store in a new folder of the shared location."""
    return PartitionedStore(spark, new_run_dir(spark, job))


def survey_delivery_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the survey delivery under ``root`` into an empty store and return the load audit."""
    t = Tables(spark, root)
    store = new_store(spark, "survey_store")
    return load_delivery(store, t.survey_answers, t.survey_weights, t.survey_projects, t.survey_options)


def delete_projects(store: PartitionedStore, project_ids: list[int]) -> DataFrame:
    """Let go of the projects' partitions in all three fact tables; return rows held per table and project."""
    for table in FACT_TABLES:
        store.drop_partitions(table, project_ids)
    held = [
        store.counts(table).select(F.lit(table).alias("target_table"), "project_id", F.col("rows").cast("long"))
        for table in FACT_TABLES
    ]
    out = held[0]
    for h in held[1:]:
        out = out.unionByName(h)
    return out


def survey_project_delete(spark: SparkSession, root: str, wave: int = DELETE_WAVE) -> DataFrame:
    """Load the delivery into a fresh store, then delete every project of ``wave``."""
    t = Tables(spark, root)
    store = new_store(spark, "survey_store")
    load_delivery(store, t.survey_answers, t.survey_weights, t.survey_projects, t.survey_options).count()
    # The ids come from the project dictionary, one row per project.
    ids = [r["project_id"] for r in store.table("projects").where(F.col("wave_id") == wave).select("project_id").collect()]
    return delete_projects(store, ids)
