"""The corpus pipeline on a small table made up for the tests, and input columns that operators must keep."""

from __future__ import annotations

from collections import Counter

import numpy as np

import corpus_pipeline
from audiora.llm import language_spans, mixing, sharding

WORDS = np.array([f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in "rstxz"])


def made_up(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


def test_pipeline_on_odd_documents(spark, tmp_path):
    # Good texts are made-up sentences, bad ones runs of signs; 3 copies 2, 5 holds a passage of 4, the rest is odd.
    passage = made_up(1, 80)
    texts = {i: f"{made_up(10 + i, 150).capitalize()}." for i in range(6, 60)}
    texts |= {i: "$$ 99 ## !! " * 40 + str(i) for i in range(60, 90)}
    texts |= {2: made_up(3, 200), 3: made_up(3, 200), 4: f"{made_up(4, 90)} {passage}", 5: f"{made_up(5, 90)} {passage} {made_up(6, 20)}", 90: None, 91: "", 92: " \n"}
    rows = [(i, text, "en", ["web", "books", None][i % 3], None if text is None else len(text), i, "x", 1.5) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size long, copies string, target double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in texts if i < 90], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for name in list(stages)[:-1]:
        stages[name](spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "copies", "target"], name
        left = Counter(r["doc_id"] for r in docs.collect())
        assert not any(60 <= i < 90 for i in left)
        if name == "near_duplicates":
            assert 2 in left and 3 not in left and set(range(4, 60)) <= set(left)
        if name == "repeated_passages":
            kept = {r["doc_id"]: r for r in docs.collect()}
            assert passage in kept[4]["text"] and len(kept[5]["text"].split()) <= 115 and kept[5]["n_chars"] == len(kept[5]["text"])
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert tokens and {r["doc_id"] for r in tokens} <= set(texts) - {3, *range(60, 90)}
    assert {r["size"] == r["doc_id"] and r["copies"] == "x" for r in tokens} == {True}


def test_input_columns_survive(spark):
    rows = [(i, "a b", "s", i, i, "x", 2.5, i, i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, offset long, copy long, copies string, target double, size long, source_size long")
    mixed = mixing.emit_copies(mixing.mix_sources(docs, mixing.cycled_weights(docs, (1,))))
    assert mixed.columns == docs.columns and sorted(map(tuple, mixed.collect())) == rows
    sharded = sharding.assign_shards(docs, 4)
    assert set(sharded.columns) == {*docs.columns, "shard", "slot"}
    assert sorted(tuple(r) for r in sharded.select(*docs.columns).collect()) == rows


def test_two_hundred_languages():
    # One made-up letter pair per language: the best path must name languages beyond the first 127 too.
    languages = tuple(f"l{i:03d}" for i in range(200))
    scores = np.full((200, 200), -5.0, np.float32)
    scores[np.arange(200), np.arange(200)] = 20.0
    path = language_spans.best_path(scores, np.full(200, 1), 1.0)
    assert [languages[i] for i in path] == list(languages)
    assert language_spans.best_path(np.repeat(scores[150:151], 9, axis=0), np.array([9]), 1.0).tolist() == [150] * 9
