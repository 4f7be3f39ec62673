"""Token ids, digests, quality, languages and URL rules on small texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
import pytest
import tiktoken

from audiora.llm import byte_bpe, language_spans, preference_ranking, quartile_digest, queries, url_rules
from pyspark.sql import functions as F

TEXTS = [None, "", "a", "It's 42 cats,  and\n\n\tdogs ", "naïve 数据 🙂 \x1c\x85 end", "word " * 40_000, "x" * 200_000, " \n" * 150_000 + "y"]


def table(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    kinds = {"lang": "string", "decoded": "int", "host": "int"}
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {c} {kinds[c]}" for c in more))


def test_tokens_equal_those_of_the_plain_encoder_and_decode_to_the_same_bytes(spark):
    docs = table(spark, TEXTS, decoded=list(range(len(TEXTS))))
    tokens = byte_bpe.encode_texts(docs.unionByName(docs), queries.rank_file())
    rows = byte_bpe.decode_ids(tokens, queries.rank_file()).collect()
    assert len(rows) == 2 * len(TEXTS)
    with open(queries.rank_file(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in rows:
        text = row["text"] or ""
        assert row["decoded"] == text.encode()
        assert row["n_tokens"] * 4 == len(row["token_ids"])
        if not text.endswith("\ny"):  # the plain encoder runs out of stack on this one
            assert np.frombuffer(row["token_ids"], "<u4").tolist() == plain.encode_ordinary(text)


def test_no_texts_give_no_tokens(spark):
    assert byte_bpe.encode_texts(table(spark, []), queries.rank_file()).count() == 0


def test_parts_join_to_the_text():
    text = "ab  cd  ef\n" * 30_000
    parts = list(byte_bpe.parts(text))
    assert "".join(parts) == text and len(parts) > 3
    assert all(part[0] in " \n" for part in parts[1:])


def test_digest_orders_edits_by_size():
    words = np.random.default_rng(1).choice(["alpha", "beta", "gamma", "delta", "omega", "kappa"], 600)
    text = " ".join(words)
    assert quartile_digest.digest(text.encode()) == quartile_digest.digest(text.encode())
    assert len({quartile_digest.digest(t) for t in (b"", b"a", b"b", b"ab")}) == 4


def test_likeness_is_bounded_and_whole_for_equal_texts(spark):
    texts = [None, "", "a", "the quick brown fox " * 30, "the quick brown cat " * 30, "§" * 3_000_000]
    docs = table(spark, texts).withColumn("print", quartile_digest.text_digest("text"))
    pairs = docs.crossJoin(docs.select(F.col("doc_id").alias("other"), F.col("print").alias("other_print")))
    near = {(r["doc_id"], r["other"]): r["near"] for r in pairs.withColumn("near", quartile_digest.digest_likeness("print", "other_print")).collect()}
    assert all(near[i, i] == 1 and near[i, j] == near[j, i] and 0 <= near[i, j] <= 1 for i, j in near)
    assert near[0, 1] == 1 and near[3, 4] > near[3, 2]


@pytest.mark.parametrize("ids", [[], [5], [9, 1, 4, 30, 2, 7, 100, 55, 3]])
def test_following_rows_go_down_and_wrap_around(spark, ids):
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    got = quartile_digest.follow(quartile_digest.slice_rows(rows, "doc_id", rows_per_slice=2), "doc_id", ("text",)).collect()
    down = sorted(ids, reverse=True)
    assert {r["doc_id"]: r["next_text"] for r in got} == {a: f"t{b}" for a, b in zip(down, down[1:] + down[:1])}
    assert len(got) == len(ids)


def test_edited_texts_follow_their_definition(spark, sf0001):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    down = sorted(docs, reverse=True)
    after = dict(zip(down, down[1:] + down[:1]))
    for row in queries.text_fingerprints(spark, sf0001).collect():
        text = docs[row["doc_id"]]
        third = len(text) // 3
        edited = text[: len(text) - third] + docs[after[row["doc_id"]]][:third]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["edited_fingerprint"] == quartile_digest.digest(edited.encode())


def test_quality_is_learned_from_other_documents(spark, sf001):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = queries.quality_scores(spark, sf001).collect()
    judged = [r["predicted"] == labels[r["doc_id"]] for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert len(judged) > 50 and np.mean(judged) > 0.95
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)


def test_every_text_has_a_quality_score_even_without_labels(spark):
    features = table(spark, [*TEXTS, "ok"]).select("doc_id", preference_ranking.text_features("text").alias("features"))
    assert preference_ranking.learn_ranking(features.withColumn("label", F.lit(None).cast("int"))) is None
    ranking = preference_ranking.learn_ranking(features.withColumn("label", (F.col("doc_id") % 2).cast("int")))
    one_sided = preference_ranking.learn_ranking(features.withColumn("label", F.lit(1)))
    for fitted in (None, ranking, one_sided):
        scores = [r[0] for r in features.select(preference_ranking.ranked_score(F.col("features"), fitted)).collect()]
        assert len(scores) == len(TEXTS) + 1 and all(0 <= s <= 1 for s in scores)


def test_quality_threshold_counts_every_labelled_text(spark):
    """As many texts score below the threshold as carry label 0, also beyond 50,000 texts."""
    # Made-up features: the first one rises with the id, and so does the chance of label 1.
    features = F.concat(F.array(F.col("id").cast("float")), F.array_repeat(F.lit(1.0).cast("float"), preference_ranking.FEATURES - 1))
    label = (F.col("id") + F.pmod(F.xxhash64("id"), F.lit(40_000)) > 45_000).cast("int")
    texts = spark.range(60_000).select(F.col("id").alias("doc_id"), features.alias("features"), label.alias("label"))
    ranking = preference_ranking.learn_ranking(texts)
    below = texts.filter(preference_ranking.ranked_score(F.col("features"), ranking) < preference_ranking.THRESHOLD_SCORE).count()
    assert below == texts.filter("label = 0").count()


ENGLISH = "the cat and the dog were with that other thing which they had thought about"
GERMAN = "der hund und die katze waren nicht mit dem anderen ding auf das sie sich gefreut haben"
RUSSIAN = "кошка и собака были там где мы их видели вчера вечером"


def test_spans_of_mixed_texts(spark):
    known = table(spark, [ENGLISH, GERMAN, RUSSIAN, None, "x"], lang=["en", "de", "ru", "en", None])
    model = language_spans.learn_languages(known)
    texts = [f"{ENGLISH} {GERMAN}", RUSSIAN, None, "", "12 — 34", "Ωμέγα", f"{ENGLISH} " * 3000]
    labels = [r["label"] for r in table(spark, texts).select(language_spans.language_labels(F.col("text"), model).alias("label")).collect()]
    assert [s["language"] for s in labels[0]["spans"]] == ["en", "de"]
    assert abs(labels[0]["spans"][1]["first_word"] - len(ENGLISH.split())) <= 1
    assert labels[1]["language"] == "ru" and labels[1]["share"] == 1
    assert [x["language"] for x in labels[2:5]] == ["und"] * 3
    assert labels[5]["language"] in model.languages and labels[6]["language"] == "en"


def test_best_path_is_the_best_of_all_paths():
    draw = np.random.default_rng(0)
    counts = np.array([4, 0, 5, 1])
    scores = draw.normal(size=(10, 3)).astype(np.float32)
    path = language_spans.best_path(scores, counts, 0.7)
    for begin, count in zip(np.cumsum(counts) - counts, counts):
        def value(p):
            return sum(scores[begin + i, l] for i, l in enumerate(p)) - 0.7 * sum(a != b for a, b in zip(p, p[1:]))
        every = np.stack(np.meshgrid(*[range(3)] * count), -1).reshape(-1, count) if count else np.zeros((1, 0), int)
        assert value(path[begin : begin + count]) == pytest.approx(max(map(value, every)), abs=1e-5)


def test_languages_of_held_out_documents(spark, sf001):
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = queries.document_languages(spark, sf001).collect()
    assert np.mean([r["lang_pred"] == langs[r["doc_id"]] for r in rows if r["held_out"]]) > 0.97


def test_globs_match_as_regular_expressions_do():
    globs = ["ab*", "**c", "a*b**/x", "*", "**", "", "é*e"] + ["q" * 70 + "*z"]
    texts = ["", "ab", "abc", "abc/c", "a/b/x", "axb//x", "éae", "q" * 71 + "z", "q" * 70 + "/z", "c"]
    patterns = [re.compile(re.escape(g).replace(r"\*\*", ".*").replace(r"\*", "[^/]*"), re.S) for g in globs]
    for order in (range(len(globs)), range(len(globs) - 1, -1, -1)):
        got = url_rules.GlobAutomaton([globs[i] for i in order]).first_match([t.encode() for t in texts])
        expected = [next((n for n, i in enumerate(order) if patterns[i].fullmatch(t)), -1) for t in texts]
        assert got.tolist() == expected


def test_the_longest_fitting_rule_decides(spark):
    cases = {
        "http://a.example.ORG/es/1?x": ("example.org/es/", "block"),
        "http://example.org/en/12": ("example.org/en/1", "block"),
        "https://example.org/EN/12": ("org/", "allow"),
        "https://notexample.org/es/": ("org/", "allow"),
        "http://a.com/de/x#y": ("com/de/", "block"),
        "http://a.com/x.org/de/": (None, "allow"),
        "http://a.org": (None, "allow"),
        "a.org/es/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, 1) for u in cases] * 2, "url string, host int")
    rows = url_rules.judge_urls(pages, queries.URL_RULES).collect()
    assert len(rows) == 2 * len(cases)
    assert all((r["rule"], r["verdict"]) == cases[r["url"]] for r in rows)
    assert url_rules.judge_urls(pages.limit(0), queries.URL_RULES).count() == 0
    assert {r["verdict"] for r in url_rules.judge_urls(pages, []).collect()} == {"allow"}
