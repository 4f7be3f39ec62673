"""Monthly deliveries and versioned dictionaries.

A month may be delivered more than once; the newest delivery replaces the
older ones in full. Dictionaries come in versions; the newest version that
lists an id gives its label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_stamps(df: DataFrame, key: str = "month", stamp: str = "delivered_at") -> DataFrame:
    """One row per ``key`` with its newest ``stamp``; as many rows as there are months."""
    return df.groupBy(key).agg(F.max(stamp).alias(stamp))


def current_rows(df: DataFrame, key: str = "month", stamp: str = "delivered_at") -> DataFrame:
    """Rows of each month's newest delivery.

    The newest stamp per month is a map-side-combined aggregate whose size is
    the number of months, so it is broadcast into a semi-join and the large
    side is never shuffled.
    """
    return df.join(F.broadcast(newest_stamps(df, key, stamp)), on=[key, stamp], how="left_semi")


def brand_labels(brands: DataFrame) -> DataFrame:
    """brand_id -> label of the newest dictionary version listing it, trimmed, case kept."""
    newest = brands.groupBy("brand_id").agg(
        F.max_by(F.struct("brand", "master_brand_id"), "dict_version").alias("v")
    )
    return newest.select(
        "brand_id",
        F.trim(F.col("v.brand")).alias("brand"),
        F.col("v.master_brand_id").alias("master_brand_id"),
    )


def newest_version_brands(brands: DataFrame) -> DataFrame:
    """brand_id and trimmed label of every row of the newest dictionary version."""
    latest = brands.agg(F.max("dict_version").alias("dict_version"))
    return (
        brands.join(F.broadcast(latest), on="dict_version", how="left_semi")
        .select("brand_id", F.trim("brand").alias("brand"))
        .dropDuplicates(["brand_id"])
    )


def labelled_activity(activity: DataFrame, brands: DataFrame, with_master: bool = False) -> DataFrame:
    """Current activity rows that have a brand label, with the label as ``brand``.

    Repeated rows stay: each is a query. Rows whose brand_id no dictionary
    version lists are dropped by the inner join.
    """
    labels = brand_labels(brands)
    if not with_master:
        labels = labels.drop("master_brand_id")
    return current_rows(activity).join(labels, on="brand_id", how="inner")


def current_socdem(socdem: DataFrame) -> DataFrame:
    """One demographic row per subject and month, from the month's newest delivery."""
    return current_rows(socdem).dropDuplicates(["month", "subject_id"])
