"""Jobs over the corpus tables: each applies one operator to a whole table.

Every job takes the session and the folder of the tables and returns one row
per input row (nearest vectors: per query and rank), keyed by its id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiora.llm import (
    byte_bpe,
    language_spans,
    mixing,
    nearest_vectors,
    passages,
    preference_ranking,
    quartile_digest,
    sharding,
    simhash,
    url_rules,
    warc,
)
from audiora.llm.tables import read_table, written

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3.0
URL_RULES = [
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
]


def rank_file(folder: str | None = None) -> str:
    """Path of the vocabulary; its folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every text, decode the ids again, and return the count and digests of both."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    tokens = byte_bpe.encode_texts(docs, rank_file()).drop("text")
    return byte_bpe.decode_ids(tokens, rank_file()).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents out to sixteen shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare it with that version and its neighbour.

    The edited version ends in the beginning of the document with the next
    smaller id, so it stays close to the text while the neighbour does not.
    """
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = quartile_digest.slice_rows(docs, "doc_id").withColumn("fingerprint", quartile_digest.text_digest("text"))
    pairs = quartile_digest.follow(printed, "doc_id", ("text", "fingerprint"))
    edited = pairs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        "fingerprint",
        "next_fingerprint",
        quartile_digest.spliced(F.col("text"), F.col("next_text")).alias("edited"),
    )
    return edited.withColumn("edited_fingerprint", quartile_digest.text_digest("edited")).select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        quartile_digest.digest_likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        quartile_digest.digest_likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the longest host and path rule that fits its URL."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents so that the sources' shares of words follow their weights."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    docs = docs.withColumn("size", mixing.word_count()).drop("text")
    weights = mixing.cycled_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, MAX_REPEATS, F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def quality_ranking(spark: SparkSession, root: str, features: DataFrame) -> preference_ranking.Ranking | None:
    """Learn from the labelled documents (doc_id, features) that are not held out."""
    labels = read_table(spark, root, "labels").select(F.col("doc_id").alias("labelled_id"), F.col("quality").alias("label"))
    known = features.filter(~preference_ranking.is_held_out(F.col("doc_id")))
    return preference_ranking.learn_ranking(known.join(labels, F.col("doc_id") == F.col("labelled_id")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality and predict its label."""
    docs = read_table(spark, root, "documents")
    features = written(docs.select("doc_id", preference_ranking.text_features("text").alias("features")), "quality-features")
    score = preference_ranking.ranked_score(F.col("features"), quality_ranking(spark, root, features))
    return features.select("doc_id", preference_ranking.is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= preference_ranking.THRESHOLD_SCORE).cast("int")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the main language of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = preference_ranking.is_held_out(F.col("doc_id"), 4, 2)
    model = language_spans.learn_languages(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_spans.language_labels(F.col("text"), model).alias("label")).select(
        "doc_id", "held_out", F.col("label.language").alias("lang_pred"), F.col("label.share").alias("score")
    )


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and name the group of near-duplicates that it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def best_products(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector the ten others with the highest inner product."""
    vectors = nearest_vectors.whole_number_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return nearest_vectors.top_products(vectors, vectors.filter("id % 100 = 0"), k=10)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of fifty words or more that a document shares with an earlier one."""
    return passages.shared_passages(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, repeated payloads as revisits, and read the records back."""
    pages = warc.with_revisits(read_table(spark, root, "pages").select("page_id", "url", "html"), "page_id", "html")
    archives = warc.normalise_archives(warc.write_archives(pages, "page_id", "url", "html"))
    return warc.read_records(archives, with_payload=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
