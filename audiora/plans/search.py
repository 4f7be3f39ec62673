"""Share-of-search reports from monthly search deliveries.

Each job takes ``(spark, root)``, where ``root`` holds ``search_activity``,
``search_socdem`` and ``search_brands``, and returns a lazy DataFrame. Only
each month's newest delivery counts; brand labels come from the newest
dictionary version listing a brand_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiora.functions.calendar import add_months, months_between
from audiora.functions.stats import pct
from audiora.operators import search as ops
from audiora.session import job_dir, new_run_dir
from audiora.sources import deliveries
from audiora.sources.sinks import export_report, read_report, replace_partitions
from audiora.sources.tables import Tables

REPORT_FIRST_MONTH = dt.date(2025, 10, 1)
REPORT_LAST_MONTH = dt.date(2026, 3, 1)
GATE_ROWS = 3
GATE_MINIMUM = 20
# Brand ids treated as one pooled brand in the pooled share report.
POOL_FIRST_BRAND_ID = 70000
POOL_LAST_BRAND_ID = 70090


def _labelled(spark: SparkSession, root: str, months: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    t = Tables(spark, root)
    activity = t.search_activity
    if months is not None:
        activity = activity.where(F.col("month").between(F.lit(months[0]), F.lit(months[1])))
    return deliveries.labelled_activity(activity, t.search_brands)


def category_query_volume(spark: SparkSession, root: str) -> DataFrame:
    """Monthly weighted search volume per category, in thousands."""
    return ops.query_volume(_labelled(spark, root), ops.CELL)


def brand_query_volume(spark: SparkSession, root: str) -> DataFrame:
    """Monthly weighted search volume per category and brand label, in thousands."""
    return ops.query_volume(_labelled(spark, root), ops.BRAND_CELL)


def resource_mix(spark: SparkSession, root: str) -> DataFrame:
    """Percent of a brand's monthly category queries going to search engines vs e-commerce."""
    return ops.resource_mix(_labelled(spark, root))


def share_of_search(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's share of its category's monthly weighted search volume."""
    return ops.brand_share(_labelled(spark, root)).drop("w")


def _gate(rows: DataFrame) -> DataFrame:
    return ops.rolling_sample_gate(ops.monthly_sample(rows), rows=GATE_ROWS, minimum=GATE_MINIMUM)


def search_sample_gate(spark: SparkSession, root: str) -> DataFrame:
    """Brand-months whose rolling three-row mean of distinct panelists reaches 20."""
    return _gate(_labelled(spark, root)).select(
        "month", "category3_id", "brand", F.col("sample").cast("long"), "mean_sample"
    )


def _joined_demography(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    socdem = deliveries.current_socdem(t.search_socdem).select(
        "month", "subject_id", "sex", "age_group", "income", "region"
    )
    return _labelled(spark, root).join(socdem, on=["month", "subject_id"], how="inner")


def search_demography_volume(spark: SparkSession, root: str) -> DataFrame:
    """Split of each gated brand-month's search volume by panelist age group."""
    rows = _joined_demography(spark, root)
    passing = _gate(rows).select(*ops.BRAND_CELL)
    kept = rows.join(passing, on=ops.BRAND_CELL, how="left_semi")
    per_group = kept.groupBy(*ops.BRAND_CELL, "age_group").agg(F.sum("weight").alias("w"))
    total = F.sum("w").over(Window.partitionBy(*ops.BRAND_CELL))
    return per_group.select(
        *ops.BRAND_CELL, "age_group", (F.col("w") / 1000.0).alias("qcnt000"), pct(F.col("w"), total).alias("pct")
    )


def search_demography_share(spark: SparkSession, root: str) -> DataFrame:
    """Each gated brand's share of category search volume within each panelist region."""
    rows = _joined_demography(spark, root)
    passing = _gate(rows).select(*ops.BRAND_CELL)
    shares = ops.brand_share(rows, by=["month", "category3_id", "region"])
    return shares.join(passing, on=ops.BRAND_CELL, how="left_semi").select(
        "month", "category3_id", "region", "brand", "sos_pct"
    )


def search_audience_profile(spark: SparkSession, root: str) -> DataFrame:
    """Search volume, structure and share of search of each gated brand-month by sex, age, income and region."""
    rows = _joined_demography(spark, root)
    passing = _gate(rows).select(*ops.BRAND_CELL)
    attributes = ["sex", "age_group", "income", "region"]
    # Queries are added up per crossed cell first, so that only these few rows are repeated per attribute.
    crossed = rows.groupBy(*ops.BRAND_CELL, *attributes).agg(F.sum("weight").alias("w"))
    split = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes])
    cells = (
        crossed.select(*ops.BRAND_CELL, "w", F.explode(split).alias("cell"))
        .where(F.col("cell.value").isNotNull())
        .groupBy(*ops.BRAND_CELL, "cell.attribute", "cell.value")
        .agg(F.sum("w").alias("w"))
    )
    of_brand = F.sum("w").over(Window.partitionBy(*ops.BRAND_CELL, "attribute"))
    of_value = F.sum("w").over(Window.partitionBy(*ops.CELL, "attribute", "value"))
    return cells.select(
        *ops.BRAND_CELL,
        "attribute",
        "value",
        (F.col("w") / 1000.0).alias("qcnt000"),
        pct(F.col("w"), of_brand).alias("pct"),
        pct(F.col("w"), of_value).alias("sos_pct"),
    ).join(passing, on=ops.BRAND_CELL, how="left_semi")


def pooled_brand_share(
    spark: SparkSession, root: str, first_id: int = POOL_FIRST_BRAND_ID, last_id: int = POOL_LAST_BRAND_ID
) -> DataFrame:
    """Share of search of a set of brand ids treated as one brand, labelled by its members."""
    rows = _labelled(spark, root)
    return ops.pooled_share(rows, F.col("brand_id").between(first_id, last_id))


def missing_search_brands(
    spark: SparkSession, root: str, first: dt.date = REPORT_FIRST_MONTH, last: dt.date = REPORT_LAST_MONTH
) -> DataFrame:
    """Brands of the newest dictionary version with no search data in the period."""
    t = Tables(spark, root)
    requested = deliveries.newest_version_brands(t.search_brands)
    active = deliveries.current_rows(
        t.search_activity.where(F.col("month").between(F.lit(first), F.lit(last)))
    ).select("brand_id")
    return requested.join(active, on="brand_id", how="left_anti")


def share_of_search_report_frame(
    spark: SparkSession, root: str, first: dt.date = REPORT_FIRST_MONTH, last: dt.date = REPORT_LAST_MONTH
) -> DataFrame:
    """The gated monthly share-of-search table of the period.

    Only the period's months and the two before it are read (the filter
    reaches the Parquet scan); the earlier months feed the sample gate only.
    """
    lookback = add_months(first, -(GATE_ROWS - 1))
    rows = _labelled(spark, root, (lookback, last))
    samples = ops.monthly_sample(rows)
    passing = ops.rolling_sample_gate(samples, rows=GATE_ROWS, minimum=GATE_MINIMUM)
    shares = ops.brand_share(rows).drop("w")
    return (
        shares.join(passing.select(*ops.BRAND_CELL, F.col("sample").cast("long")), on=ops.BRAND_CELL, how="inner")
        .where(F.col("month").between(F.lit(first), F.lit(last)))
        .select(*ops.BRAND_CELL, "qcnt000", "sos_pct", "sample")
    )


def share_of_search_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the monthly share-of-search report with its request, and return it."""
    first, last = REPORT_FIRST_MONTH, REPORT_LAST_MONTH
    report = share_of_search_report_frame(spark, root, first, last)
    out = new_run_dir(spark, "share_of_search_report")
    request = {
        "report": "share_of_search",
        "months": [str(m) for m in months_between(first, last)],
        "gate_rows": GATE_ROWS,
        "gate_minimum": GATE_MINIMUM,
        "source": root,
    }
    export_report(report, out, request, sep=";")
    return read_report(spark, out, report.schema, sep=";")


def search_delivery_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries by kind and month with their stamps; months where a kind is missing are flagged."""
    t = Tables(spark, root)
    kinds = {"activity": t.search_activity, "socdem": t.search_socdem}
    stats = None
    months = None
    for kind, df in kinds.items():
        per_stamp = df.groupBy("month", "delivered_at").agg(F.count(F.lit(1)).alias("rows"))
        per_month = per_stamp.groupBy("month").agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.max("delivered_at").alias("newest_delivered_at"),
            F.max_by("rows", "delivered_at").alias("current_rows"),
        ).withColumn("kind", F.lit(kind))
        stats = per_month if stats is None else stats.unionByName(per_month)
        m = df.select("month").distinct()
        months = m if months is None else months.union(m)
    grid = months.distinct().withColumn("kind", F.explode(F.array(*[F.lit(k) for k in kinds])))
    return grid.join(stats, on=["kind", "month"], how="left").select(
        "kind",
        "month",
        F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
        "newest_delivered_at",
        F.coalesce("current_rows", F.lit(0)).cast("long").alias("current_rows"),
        F.col("deliveries").isNull().alias("missing"),
    )


LOAD_COLUMNS = [
    "month", "subject_id", "category1_id", "category2_id", "category3_id", "brand_id", "master_brand_id",
    "brand", "resource_type", "weight", "delivered_at", "sex", "age_group", "income", "region",
]


def search_table_rows(activity: DataFrame, socdem: DataFrame, brands: DataFrame) -> DataFrame:
    """Current labelled activity with the subject's current demography of the month."""
    rows = deliveries.labelled_activity(activity, brands, with_master=True)
    demo = deliveries.current_socdem(socdem).select("month", "subject_id", "sex", "age_group", "income", "region")
    return rows.join(demo, on=["month", "subject_id"], how="left").select(*LOAD_COLUMNS)


def load_search_deliveries(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Load the deliveries under ``root`` into the month-partitioned table at ``target``.

    Each month present in the input is replaced in full; other months keep
    what the table held. Rerunning on the same input gives the same table.
    """
    t = Tables(spark, root)
    rows = search_table_rows(t.search_activity, t.search_socdem, t.search_brands)
    replace_partitions(rows, target, "month")
    return spark.read.parquet(target).select(*LOAD_COLUMNS)


def search_delivery_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the search deliveries into the shared folder's search table and return it."""
    return load_search_deliveries(spark, root, f"{job_dir(spark, 'search_table', root)}/search")


def pivot_report(spark: SparkSession, root: str) -> DataFrame:
    """Share of search as a wide table: one row per category and brand, columns per month and statistic."""
    rows = _labelled(spark, root, (REPORT_FIRST_MONTH, REPORT_LAST_MONTH))
    long = ops.brand_share(rows).withColumn("m", F.date_format("month", "yyyy-MM"))
    values = [m.strftime("%Y-%m") for m in months_between(REPORT_FIRST_MONTH, REPORT_LAST_MONTH)]
    return ops.pivot_report(long, ["category3_id", "brand"], "m", values, ["qcnt000", "sos_pct"])
