"""Share-of-search operators over labelled search activity.

Input rows are search queries: ``month, category3_id, brand, subject_id,
resource_type, weight`` (see :func:`audiora.sources.deliveries.labelled_activity`).
All volumes are sums of panel weights; every row is one query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiora.functions.stats import pct

CELL = ["month", "category3_id"]
BRAND_CELL = ["month", "category3_id", "brand"]

SEARCH_ENGINES = "search engines"
ALL_ECOMMERCE = "all e-commerce"


def query_volume(rows: DataFrame, by: list[str]) -> DataFrame:
    """``qcnt000``: summed weight over 1000 per cell of ``by``."""
    return rows.groupBy(*by).agg((F.sum("weight") / 1000.0).alias("qcnt000"))


def resource_class(resource_type) -> F.Column:
    """Everything other than search engines is one e-commerce class."""
    resource_type = F.col(resource_type) if isinstance(resource_type, str) else resource_type
    return F.when(resource_type == SEARCH_ENGINES, F.lit(SEARCH_ENGINES)).otherwise(F.lit(ALL_ECOMMERCE))


def resource_mix(rows: DataFrame, by: list[str] = BRAND_CELL) -> DataFrame:
    """Percent of each cell's weight per resource class; adds to 100 per cell."""
    per_class = rows.groupBy(*by, resource_class("resource_type").alias("resource_class")).agg(
        F.sum("weight").alias("w")
    )
    total = F.sum("w").over(Window.partitionBy(*by))
    return per_class.select(*by, "resource_class", pct(F.col("w"), total).alias("share_pct"))


def brand_share(rows: DataFrame, by: list[str] = CELL) -> DataFrame:
    """Brand weight and its share of the whole cell's weight.

    The denominator is computed over every brand of the cell before any
    brand is filtered out, so restricting the output changes no share.
    The window runs over rows already reduced to one per brand and cell.
    """
    per_brand = rows.groupBy(*by, "brand").agg(F.sum("weight").alias("w"))
    total = F.sum("w").over(Window.partitionBy(*by))
    return per_brand.select(
        *by,
        "brand",
        (F.col("w") / 1000.0).alias("qcnt000"),
        pct(F.col("w"), total).alias("sos_pct"),
        F.col("w"),
    )


def monthly_sample(rows: DataFrame, by: list[str] = BRAND_CELL, subject: str = "subject_id") -> DataFrame:
    """Exact distinct panelists per cell."""
    return rows.groupBy(*by).agg(F.count_distinct(subject).alias("sample"))


def rolling_sample_gate(
    samples: DataFrame,
    series: list[str] = ["category3_id", "brand"],
    order: str = "month",
    rows: int = 3,
    minimum: float = 20,
) -> DataFrame:
    """Keep cells whose mean sample over a full window of ``rows`` rows reaches ``minimum``.

    The window counts rows of the series, not calendar months, so a month
    without data is skipped; the first ``rows - 1`` rows of a series have no
    full window and never pass. The window runs on one row per cell.
    """
    w = Window.partitionBy(*series).orderBy(order).rowsBetween(-(rows - 1), 0)
    scored = samples.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn(
        "mean_sample", F.avg("sample").over(w)
    )
    return scored.where((F.col("_n") == rows) & (F.col("mean_sample") >= minimum)).drop("_n")


def pool_label(labels: F.Column, limit: int = 5, overflow: str = "brand group >5") -> F.Column:
    """Sorted distinct member labels joined with ', ', or a fixed label above ``limit`` members."""
    members = F.sort_array(F.array_distinct(labels))
    return F.when(F.size(members) > limit, F.lit(overflow)).otherwise(F.array_join(members, ", "))


def pooled_share(rows: DataFrame, in_pool: F.Column, by: list[str] = CELL) -> DataFrame:
    """Share of search of a set of brands treated as one, with a label built per cell."""
    flagged = rows.withColumn("_pool", in_pool)
    agg = flagged.groupBy(*by).agg(
        F.sum(F.when(F.col("_pool"), F.col("weight"))).alias("pool_w"),
        F.sum("weight").alias("all_w"),
        F.collect_set(F.when(F.col("_pool"), F.col("brand"))).alias("labels"),
        F.count_distinct(F.when(F.col("_pool"), F.col("subject_id"))).alias("sample"),
        F.max(F.col("_pool").cast("int")).alias("_has"),
    )
    return agg.where(F.col("_has") == 1).select(
        *by,
        pool_label(F.col("labels")).alias("pool_label"),
        (F.col("pool_w") / 1000.0).alias("qcnt000"),
        pct(F.col("pool_w"), F.col("all_w")).alias("sos_pct"),
        F.col("sample").cast("long").alias("sample"),
    )


def pivot_report(
    df: DataFrame, index: list[str], column: str, values: list, stats: list[str], fill=None
) -> DataFrame:
    """Wide table: one column per value of ``column`` and statistic, named ``<value>_<stat>``.

    The pivot values are passed in, so Spark needs no extra job to find them.
    """
    aggs = [F.first(s, ignorenulls=True).alias(s) for s in stats]
    wide = df.groupBy(*index).pivot(column, values).agg(*aggs)
    if len(stats) == 1:
        wide = wide.select(*index, *[F.col(f"`{v}`").alias(f"{v}_{stats[0]}") for v in values])
    if fill is not None:
        wide = wide.fillna(fill)
    return wide
