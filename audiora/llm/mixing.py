"""Mixing sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiora.llm.tables import written

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Seed of the hash that decides about a document's extra copy.
COPY_SEED = 20_011

# Columns that the mix adds to the documents.
ADDED = ("size", "source_size", "target", "copies")


def word_count(text: str = "text"):
    """Number of words of a text; none for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: float) -> DataFrame:
    """Target size of each source.

    ``sizes`` has one row per source (source, source_size), ``weights`` has
    (source, weight). The total size is shared out by weight. A source stops
    at ``max_repeats`` times its own size; what it can't take is shared by
    weight among the others until none is above its limit. The limit of a
    source is reached in order of limit / weight, so running sums over the
    sources in that order give the final level directly.

    The windows run over one row per source.
    """
    weights = weights.select(F.col("source").alias("weighted_source"), "weight")
    limited = (
        sizes.join(weights, F.col("source").eqNullSafe(F.col("weighted_source")), "left")
        .select("source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight"))
        .withColumn("limit", F.when(F.col("weight") > 0, F.lit(float(max_repeats)) * F.col("source_size")).otherwise(0.0))
        .withColumn("full_at", F.coalesce(F.try_divide("limit", "weight"), F.lit(0.0)))
    )
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    levels = limited.select(
        "*",
        F.row_number().over(order).alias("place"),
        F.try_divide(
            F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)),
            F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)),
        ).alias("level"),
    )
    # The first source that stays within its limit sets the level of all that follow; those before it are full.
    is_open = F.col("level") * F.col("weight") <= F.col("limit")
    open_level = F.min(F.when(is_open & (F.col("weight") > 0), F.struct("place", "level"))).over(everything)["level"]
    return levels.select(
        "source",
        "source_size",
        F.coalesce(F.least("limit", open_level * F.col("weight")), "limit").alias("target"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, max_repeats: float = 3.0, size=None) -> DataFrame:
    """Add how often each document enters the mix: size, source_size, target and copies.

    Sizes are summed per source, and target / source size is the source's
    repetition rate. Each document enters floor(rate) times, and once more if
    a hash of its doc_id, read as a number from 0 to 1, is below the rate's
    fraction. Reruns agree. Rows that share a doc_id decide alike; documents
    with a null source form a source of their own; documents without words
    have size 0 and are taken like others. Columns of the four names stay under
    names that begin with ``_kept_``, and ``emit_copies`` gives them back.

    ``weights`` has one row per source: (source, weight); a source without
    a weight gets the target 0.
    """
    size = word_count() if size is None else size
    kept = {c: f"_kept_{c}" for c in ADDED if c in docs.columns}
    sized = docs.withColumn("_size", size).withColumnsRenamed(kept).withColumnRenamed("_size", "size")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # The written table holds one row per source, so Spark knows its size and joins accordingly.
    targets = written(source_targets(sizes, weights, max_repeats), "source-targets")
    targets = targets.withColumnRenamed("source", "_mixed_source")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(COPY_SEED), "doc_id"), 11) * F.lit(2.0**-53)
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_mixed_source")))
        .drop("_mixed_source")
        .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"))
    )


def emit_copies(mixed: DataFrame) -> DataFrame:
    """One row per copy in the mix, with the documents' own columns; documents with no copy are left out."""
    copies = mixed.filter("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return copies.drop("_copy", *ADDED).withColumnsRenamed({f"_kept_{c}": c for c in ADDED})


def cycled_weights(docs: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Give the sources, sorted by code point with null last, the weights in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*map(F.lit, weights))[(rank % len(weights)).cast("int")]
    return docs.select("source").distinct().select("source", turn.alias("weight"))
