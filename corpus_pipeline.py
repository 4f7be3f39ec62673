"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written
and read again as the next stage's documents. ``root`` is the folder of the
corpus tables. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiora.llm import byte_bpe, mixing, passages, preference_ranking, queries, simhash
from audiora.llm.tables import read_table, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    features = preference_ranking.text_features("text")
    ranking = queries.quality_ranking(spark, root, docs.select("doc_id", features.alias("features")))
    scored = docs.withColumn("_score", preference_ranking.ranked_score(features, ranking))
    return scored.filter(F.col("_score") >= preference_ranking.THRESHOLD_SCORE).drop("_score")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.keep_one_each(docs, shingle_words=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return passages.cut_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and thin documents until the sources' shares of words follow their weights."""
    weights = mixing.cycled_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.emit_copies(mixing.mix_sources(docs, weights, queries.MAX_REPEATS))


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every text; the ids are packed as little-endian unsigned 32-bit integers."""
    return byte_bpe.encode_texts(docs, queries.rank_file()).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"corpus-{name}")
    return docs
