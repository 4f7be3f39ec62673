"""Weighted reach, frequency bands and ratings from respondent-grain rows.

Reach never adds up across days, media or groups, so each total is computed
again from respondent grain: reduce to one row per (cell, person) first, then
attach the person's weight and sum. Weighted distinct sums are exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiora.operators.panel import with_targets


def reached_people(totals: DataFrame, cell: list[str], measure: str = "secs", threshold: float = 60) -> DataFrame:
    """``(resp_id, *cell)`` of people whose summed ``measure`` reaches ``threshold``."""
    summed = totals.groupBy("resp_id", *cell).agg(F.sum(measure).alias("_m"))
    return summed.where(F.col("_m") >= threshold).select("resp_id", *cell)


def weighted_reach(
    reached: DataFrame,
    base_rows: DataFrame,
    targets: Mapping[str, Column],
    cell: list[str],
    on: list[str] | None = None,
) -> DataFrame:
    """Per cell and target: summed base weight (``reach``) and head count (``unw``).

    ``base_rows`` supplies the weight and the demography used for the target
    (the base day's panel rows); people absent from it do not count.
    """
    keys = on or ["resp_id"]
    joined = with_targets(reached.join(base_rows, on=keys, how="inner"), targets)
    return joined.groupBy(*cell, "target").agg(
        F.sum("weight").alias("reach"), F.count(F.lit(1)).alias("unw")
    )


def base_universe(base_rows: DataFrame, targets: Mapping[str, Column], by: list[str] | None = None) -> DataFrame:
    keys = ["target", *(by or [])]
    return with_targets(base_rows, targets).groupBy(*keys).agg(
        F.sum("weight").alias("universe"), F.count(F.lit(1)).alias("sample")
    )


def band_labels(value: Column, bands: Sequence[tuple[str, float | None, float | None]], closed: bool = True) -> Column:
    """Array of the labels of every band holding ``value``; bands may overlap.

    A band is ``(label, lo, hi)`` with either end optional. Closed bands
    include both ends; otherwise the upper end is excluded.
    """
    labels = []
    for label, lo, hi in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (value >= lo)
        if hi is not None:
            cond = cond & ((value <= hi) if closed else (value < hi))
        labels.append(F.when(cond, F.lit(label)))
    return F.filter(F.array(*labels), lambda x: x.isNotNull())


def band_grid(df: DataFrame, bands: Sequence[tuple[str, float | None, float | None]], column: str = "band") -> DataFrame:
    """Every row once per band label (for zero-filled band outputs)."""
    return df.withColumn(column, F.explode(F.array(*[F.lit(b[0]) for b in bands])))
