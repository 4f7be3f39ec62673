"""Small frame helpers shared by the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_attach_key"


def attach(df: DataFrame, small: DataFrame) -> DataFrame:
    """Every row of ``df`` with every row of ``small``, a frame of a few rows (totals, value lists).

    ``small`` is broadcast and matched on a generated constant key, so the
    plan is a broadcast hash join rather than a nested-loop join.
    """
    key = F.explode(F.array(F.lit(1)))
    return df.withColumn(_KEY, key).join(F.broadcast(small.withColumn(_KEY, key)), on=_KEY, how="inner").drop(_KEY)


def one_row(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with distinct columns into one row."""
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in merged.columns])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used where one intermediate feeds several branches of a job: the input is
    read once, and the written copy cuts the lineage, so a lost executor
    recomputes from the checkpoint instead of from the raw tables.
    """
    from audiora.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stack_reports(named: dict[str, DataFrame], label: str = "report") -> DataFrame:
    """Append labelled reports whose columns differ; missing columns are null."""
    out = None
    for name, df in named.items():
        part = df.withColumn(label, F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def unpivot_report(df: DataFrame, ids: list[str], stats: list[str], name: str = "statistic", value: str = "value") -> DataFrame:
    """Move statistic columns to rows: one row per id and statistic."""
    return df.select(*ids, *[F.col(s).cast("double").alias(s) for s in stats]).unpivot(ids, stats, name, value)
