"""Quartile bucket digests: short fingerprints whose difference follows that of the texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from audiora.llm.tables import written

BUCKETS = 256
# Long texts are counted in stretches of this many bytes.
STRETCH = 1 << 20
# Two unrelated texts differ by 1.25 a bucket on average, as two independent
# draws from 0 to 3 do; from there on texts count as wholly different.
MAX_DIFFERENCE = 1.25 * BUCKETS
# Each doubling of the length adds as much as four buckets off by one.
LENGTH_STEPS = 4


def digest(data: bytes) -> str:
    """Hexadecimal digest: two digits for the length, then two bits per bucket.

    Every three neighbouring bytes are hashed into one of 256 buckets. A
    bucket's code says in which quarter of all buckets its count lies. The
    length counts in steps of a quarter of a power of two. Texts of one or two
    bytes count as a single triplet filled up with zeros.
    """
    counts = np.zeros(BUCKETS, np.int64)
    padded = data + b"\0" * (3 - len(data)) if 0 < len(data) < 3 else data
    for start in range(0, max(len(padded) - 2, 0), STRETCH):
        part = np.frombuffer(padded, np.uint8, min(STRETCH + 2, len(padded) - start), start).astype(np.uint32)
        triplets = part[:-2] | part[1:-1] << 8 | part[2:] << 16
        counts += np.bincount((triplets * np.uint32(0x9E3779B1)) >> 24, minlength=BUCKETS)
    quartiles = np.partition(counts, (63, 127, 191))[[63, 127, 191]]
    codes = (counts[:, None] > quartiles).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    length = min(255, round(LENGTH_STEPS * np.log2(len(data) + 1)))
    return f"{length:02x}{packed.tobytes().hex()}"


@F.arrow_udf(StringType())
def text_digest(texts: pa.Array) -> pa.Array:
    """Digest of each text's UTF-8 bytes; a null text counts as empty."""
    return pa.array([digest((t.as_py() or "").encode()) for t in texts], pa.string())


def _codes(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests.to_pylist())), np.uint8).reshape(len(digests), -1)
    return raw[:, 0].astype(np.int16), np.stack([raw[:, 1:] >> s & 3 for s in (0, 2, 4, 6)]).astype(np.int8)


@F.arrow_udf(DoubleType())
def digest_likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """1 for equal digests down to 0 from the difference of unrelated texts on."""
    (left_length, left_codes), (right_length, right_codes) = _codes(left), _codes(right)
    difference = np.abs(left_codes - right_codes).sum(axis=(0, 2), dtype=np.int64)
    difference = difference + np.abs(left_length - right_length)
    return pa.array(1 - np.minimum(difference, MAX_DIFFERENCE) / MAX_DIFFERENCE)


def slice_rows(rows: DataFrame, key: str, rows_per_slice: int = 2000, max_slices: int = 10_000) -> DataFrame:
    """Cut rows into slices of neighbouring keys, for ``follow``.

    Each slice also gets a copy of the first row of the slice that follows it
    in descending order, marked ``_copy``; the last slice gets the very first
    row. So no task has to order the whole table. Keys are integers.
    """
    total = rows.count()
    slices = max(1, min(max_slices, total // rows_per_slice))
    steps = [i / slices for i in range(1, slices)]
    borders = rows.agg(F.percentile_approx(key, F.array(*map(F.lit, steps)), F.lit(20 * slices))).first()[0] if steps else []
    splits = [float("-inf"), *sorted(set(map(float, borders or [0]))), float("inf")]
    sliced = (
        Bucketizer(splits=splits, inputCol="_place", outputCol="_slice", handleInvalid="keep")
        .transform(rows.withColumn("_place", F.col(key).cast("double")))
        .drop("_place")
    )
    down = Window.orderBy(F.col("_slice").desc())
    heads = sliced.groupBy("_slice").agg(F.max(key).alias("_head"))
    following = heads.select(
        F.coalesce(F.lead("_head").over(down), F.first("_head").over(down)).alias("_head"), F.col("_slice").alias("_before")
    )
    copies = rows.join(written(following, "slice-heads"), F.col(key) == F.col("_head"))
    return sliced.withColumn("_copy", F.lit(False)).unionByName(
        copies.withColumn("_slice", F.col("_before")).withColumn("_copy", F.lit(True)).drop("_head", "_before")
    )


def follow(sliced: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller key; after the smallest comes the largest.

    Of rows that share a key, each follows another in no set order.
    """
    down = Window.partitionBy("_slice").orderBy("_copy", F.col(key).desc())
    return (
        sliced.select("*", *(F.lead(c).over(down).alias(f"next_{c}") for c in columns))
        .filter(~F.col("_copy"))
        .drop("_slice", "_copy")
    )


def spliced(text: Column, other: Column) -> Column:
    """The text with its last third, rounded down, replaced by as much of the other's beginning."""
    third = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - third), F.substring(other, F.lit(1), third))
