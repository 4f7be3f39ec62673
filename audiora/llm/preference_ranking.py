"""Text quality learned from preference pairs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from audiora.llm.tables import written

FEATURES = 20
# A text scores this much when it lies exactly at the learned threshold.
THRESHOLD_SCORE = 0.3
_CLASSES = (
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:'\"", b"!?", b"|", b"#$%&*+<=>@\\^_`{}~/()[]-")
)
_CLASS_OF = np.full(256, len(_CLASSES), np.uint8)
for _number, _bytes in enumerate(_CLASSES):
    _CLASS_OF[list(_bytes)] = _number
_SENTENCE_END = re.compile(r"[.!?]\s")


def describe(text: str) -> np.ndarray:
    """Figures of a whole text: shares of kinds of characters, words, repetition and layout."""
    data = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(_CLASS_OF[data], minlength=len(_CLASSES) + 1) / max(len(data), 1)
    words = text.split()
    count = max(len(words), 1)
    lengths = np.array([len(w) for w in words] or [0])
    lines = [line for line in text.split("\n") if line.strip()]
    repeated = sum(a == b for a, b in zip(words, words[1:])) / count
    return np.array(
        [
            *np.sqrt(shares),
            np.log1p(len(words)),
            np.log1p(len(set(words))) / np.log1p(count),
            np.sqrt(repeated),
            np.log1p(lengths.mean()),
            np.log1p(lengths.std()),
            np.log1p(lengths.max()),
            np.log1p(len(lines)) / np.log1p(count),
            len(set(lines)) / max(len(lines), 1),
            np.log1p(len(_SENTENCE_END.findall(text))) / np.log1p(count),
            float(not words),
        ],
        np.float32,
    )


@F.arrow_udf(ArrayType(FloatType()))
def text_features(texts: pa.Array) -> pa.Array:
    """The figures of each whole text; a null text counts as empty."""
    values = [describe(t.as_py() or "") for t in texts]
    flat = np.concatenate(values) if values else np.zeros(0, np.float32)
    return pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, FEATURES, dtype=np.int32), flat)


@dataclass(frozen=True)
class Ranking:
    """A linear score of standardised features, and the score that separates the labels."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1, rising with strength; THRESHOLD_SCORE or more means at or above the threshold."""
        shift = np.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE))
        return 1 / (1 + np.exp(-np.clip(self.strength(features) - self.threshold + shift, -30, 30)))


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).astype(np.float64)


def _added_up(rows: DataFrame, figures: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``figures`` over all rows, which hold one array each; every task sends one row of sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(figures(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"figures": [total.tolist()]})

    return np.sum([row[0] for row in rows.mapInArrow(add, "figures array<double>").collect()], axis=0)


def preference_pairs(labelled: DataFrame, good: int, bad: int, pairs: int = 100_000) -> DataFrame:
    """Feature differences of pairs of a text with label 1 and one with label 0; every text is in a pair.

    The texts of each label are numbered in hash order. Each text of the more
    frequent label meets as many of the other, one after another, as it takes
    to reach ``pairs``, but one at least and each once at most.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1024))
    texts = labelled.withColumn("part", part)
    of_label = Window.partitionBy("label").orderBy("part")
    ahead = texts.groupBy("label", "part").agg(F.count(F.lit(1)).alias("texts"))
    ahead = ahead.select("label", "part", (F.sum("texts").over(of_label) - F.col("texts")).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("label", "part").orderBy("doc_id", "features"))
    placed = texts.withColumn("place", within - 1).join(F.broadcast(ahead), on=["label", "part"])
    placed = placed.select("label", "features", (F.col("place") + F.col("ahead")).alias("place"))
    many, few, sign = (1, bad, 1.0) if good >= bad else (0, good, -1.0)
    partners = min(few, -(-pairs // max(good, bad)))
    meets = F.explode(F.sequence(F.lit(0), F.lit(partners - 1)))
    ones = placed.filter(F.col("label") == many).select("features", "place", meets.alias("next"))
    ones = ones.select("features", ((F.col("place") + F.col("next")) % few).alias("place"))
    others = placed.filter(F.col("label") != many).select(F.col("features").alias("other"), "place")
    return ones.join(others, on="place").select(F.zip_with("features", "other", lambda x, y: (x - y) * F.lit(sign)).alias("difference"))


def _value_at(values: DataFrame, column: str, rank: int) -> float:
    """The value that has ``rank`` others before it in order, found by counting in ever narrower ranges."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        place = F.least(F.floor((F.col(column) - low) / (high - low) * 1000), F.lit(999)).alias("place")
        inside = values.filter(F.col(column).between(low, high)).groupBy(place)
        for found in sorted(inside.agg(F.count(F.lit(1)), F.min(column), F.max(column)).collect()):
            if rank < found[1]:
                low, high = found[2:]
                break
            rank -= found[1]
    return low


def learn_ranking(labelled: DataFrame, penalty: float = 1e-3) -> Ranking | None:
    """Fit on all labelled rows (doc_id, features, label); None without any.

    Bradley-Terry: the chance that one text is preferred is the logistic
    function of the strengths' difference. Newton steps minimise the logistic
    loss over the preference pairs; Spark adds up each step. The threshold is
    the quantile of all strengths that leaves as many texts below it as carry
    label 0. Without texts of both labels every text scores alike.
    """
    rows = written(labelled.filter("label in (0, 1) and features is not null").select("doc_id", "features", "label"), "labelled-texts")
    counts = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good + bad:
        return None
    features = rows.select("features")
    mean, squares = _added_up(features, lambda x: np.stack([x.sum(axis=0), (x * x).sum(axis=0)]).ravel()).reshape(2, -1) / (good + bad)
    scale = np.maximum(np.sqrt(np.maximum(squares - mean * mean, 0)), 1e-3)
    weights = np.zeros(len(mean))
    if not good or not bad:
        return Ranking(mean, scale, weights, 0.0)
    differences = written(preference_pairs(rows, good, bad), "preference-pairs")

    def slopes(difference: np.ndarray) -> np.ndarray:
        standard = difference / scale
        lost = 1 / (1 + np.exp(np.clip(standard @ weights, -30, 30)))
        curve = (standard * (lost * (1 - lost))[:, None]).T @ standard
        return np.concatenate([[len(standard)], standard.T @ lost, curve.ravel()])

    for _ in range(25):
        sums = _added_up(differences, slopes)
        slope, curve = np.split(sums[1:] / sums[0], [len(weights)])
        move = np.linalg.solve(curve.reshape(len(weights), -1) + penalty * np.eye(len(weights)), slope - penalty * weights)
        weights = weights + move
        if np.abs(move).max() < 1e-6:
            break
    unshifted = Ranking(mean, scale, weights, 0.0)
    strength = F.arrow_udf(lambda rows: pa.array(unshifted.strength(_matrix(rows))), "double")
    strengths = written(features.select(strength("features").alias("strength")), "text-strengths")
    below = _value_at(strengths, "strength", bad - 1)
    return Ranking(mean, scale, weights, (below + _value_at(strengths, "strength", bad)) / 2)


def ranked_score(features: Column, ranking: Ranking | None) -> Column:
    """Score of each text from its features; 0.5 where nothing was learned."""
    if ranking is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(ranking.score(_matrix(rows)))

    return score(features)


def is_held_out(doc_id: Column, parts: int = 5, part: int = 0) -> Column:
    """Rows that no model learns from: one part of the ids by checksum."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts == part
