"""Shards, source mixes, near-duplicate groups, shared passages and vector search against plain versions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import xxhash

from audiora.llm import components, mixing, nearest_vectors, passages, queries, sharding, simhash
from pyspark.sql import functions as F


@pytest.mark.parametrize("rows", [0, 1, 15, 16, 1003])
def test_shards_are_even_and_slots_gapless(spark, rows):
    ids = [*range(rows - 1), None] if rows else []
    keys = spark.createDataFrame([(i, 1, "x") for i in ids], "doc_id long, shard int, _note string")
    got = sharding.assign_shards(keys, 16).collect()
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == rows
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(slots.get(s, [])) in (rows // 16, -(-rows // 16)) for s in range(16))


def test_one_key_in_a_third_of_the_rows_and_another_shard(spark):
    keys = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("doc_id"))
    assert set(Counter(r["shard"] for r in sharding.assign_shards(keys, 16).collect()).values()) <= {187, 188}
    before, after = (
        {r["doc_id"]: r["shard"] for r in sharding.assign_shards(spark.range(3000).toDF("doc_id"), n).collect()} for n in (16, 17)
    )
    assert sum(before[i] != after[i] for i in before) < 3000 * 0.3


def filled(sizes: dict, weights: dict, repeats: float) -> dict:
    """Share out the total by weight, stop sources at their limit, and share the excess again."""
    total, full = sum(sizes.values()), {}
    while True:
        open_weight = sum(w for s, w in weights.items() if s not in full)
        level = (total - sum(full.values())) / open_weight if open_weight else 0
        over = {s: repeats * sizes[s] for s in sizes if s not in full and level * weights[s] > repeats * sizes[s]}
        if not over:
            return {s: full.get(s, level * weights[s]) for s in sizes}
        full |= over


def test_targets_share_the_excess_again(spark):
    sizes = {"a": 10, "b": 2000, "c": 70, None: 5, "d": 0, "e": 900}
    weights = {"a": 5, "b": 2, "c": 1, None: 5, "d": 2, "e": 1}
    got = mixing.source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size long"),
        spark.createDataFrame(list(weights.items()), "source string, weight int"),
        3.0,
    ).collect()
    assert {r["source"]: pytest.approx(r["target"]) for r in got} == filled(sizes, weights, 3.0)


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rows = [(i, ["a", "b", None][min(i % 6, 2)], "w " * (i % 7), 1) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    weights = mixing.cycled_weights(docs, (5, 2, 1))
    mixed = mixing.mix_sources(docs, weights).collect()
    again = mixing.mix_sources(docs.repartition(7), weights).collect()
    assert {r["doc_id"]: r["copies"] for r in mixed} == {r["doc_id"]: r["copies"] for r in again}
    for source in ("a", "b", None):
        own = [r for r in mixed if r["source"] == source]
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0]["target"], rel=0.05)
        assert max(r["copies"] for r in own) <= 3
    emitted = mixing.emit_copies(mixing.mix_sources(docs.drop("copies"), weights))
    assert emitted.columns == ["doc_id", "source", "text"]
    assert Counter(r["doc_id"] for r in emitted.collect()) == Counter({r["doc_id"]: r["copies"] for r in mixed if r["copies"]})


def test_mix_of_nothing_and_of_texts_without_words(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (2, "a", " \n")], "doc_id long, source string, text string")
    assert [r["copies"] for r in mixing.mix_sources(docs, mixing.cycled_weights(docs, (5, 2, 1))).collect()] == [0, 0, 0]
    assert mixing.mix_sources(docs.limit(0), mixing.cycled_weights(docs.limit(0), (5, 2, 1))).count() == 0


def plain_print(text: str, n: int) -> int:
    words = [w for w in text.translate({i: i + 32 for i in range(65, 91)}).replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(ids, linked) -> dict:
    root = {i: i for i in ids}
    while True:
        now = {i: min(root[j] for j in ids if linked(i, j)) for i in ids}
        if now == root:
            return root
        root = now


def test_fingerprints_follow_their_definition():
    for text in ["", " \n", "One", "one TWO", "É é A a b c d a b c\n d", "a " * 70_000]:
        got = simhash.fingerprint(text, 3)
        assert got % 2**64 == plain_print(text if len(text) < 999 else "a a a", 3)


def test_near_prints_meet_in_some_leaf_of_either_half():
    draw = np.random.default_rng(3)
    prints = draw.integers(0, 1 << 63, 3000).astype(np.uint64)
    near = prints ^ sum(np.uint64(1) << draw.integers(0, 64, 3000).astype(np.uint64) for _ in range(3))
    together = np.zeros(3000, bool)
    for left, right in zip(simhash._halves(prints), simhash._halves(near)):
        tree = simhash.plant(left[:500], 5, 1)
        leaves = [set(zip(*map(np.ndarray.tolist, tree.leaves(half)))) for half in (left, right)]
        together[[row for row, _ in leaves[0] & leaves[1]]] = True
    assert together[np.bitwise_count(prints ^ near) <= 3].all()


def test_groups_equal_those_of_all_pairs(spark):
    draw = np.random.default_rng(9)
    base = [int(x) for x in draw.integers(0, 1 << 62, 40)]
    prints = [base[i % 40] ^ (1 << int(draw.integers(0, 63))) ^ (1 << int(draw.integers(0, 63))) for i in range(900)]
    ids = draw.permutation(900).tolist()
    first = {p: i for i, p in sorted(zip(ids, prints), reverse=True)}
    classes = spark.createDataFrame([(i, p) for p, i in first.items()], "id long, print long")
    roots = {r["node"]: r["root"] for r in components.component_roots(simhash.near_links(classes, 3, rows_per_leaf=50)).collect()}
    by_id = {i: p for p, i in first.items()}
    expected = plain_roots(sorted(by_id), lambda i, j: (by_id[i] ^ by_id[j]).bit_count() <= 3)
    assert {i: roots.get(i, i) for i in by_id} == expected


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (5, 5), (None, 3)], "node long, root long")
    roots = {r["node"]: r["root"] for r in components.component_roots(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 61)}, 101: 100}
    assert components.component_roots(links.limit(0)).count() == 0


WORDS = np.array([f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in "rstxz"])


def made_up(seed: int, words: int) -> list[str]:
    return np.random.default_rng(seed).choice(WORDS, words).tolist()


def test_one_of_each_near_group_stays(spark):
    text = made_up(1, 900)
    rows = [(3, " ".join(text)), (8, " ".join(text)), (5, " ".join(text[:450] + ["zz"] + text[451:])), (9, " ".join(made_up(2, 50))), (4, None), (6, ""), (None, "x")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, print int")
    assert sorted((r["doc_id"] or 0) for r in simhash.keep_one_each(docs).collect()) == [0, 3, 4, 9]
    assert simhash.keep_one_each(docs.limit(0)).count() == 0


def test_rows_with_one_id_are_judged_by_their_texts(spark):
    first, second, third = (" ".join(made_up(i, 40)) for i in (11, 12, 13))
    rows = [(1, first), (1, first), (1, first), (1, second), (0, second), (2, third), (None, third), (7, None), (7, None)]
    kept = simhash.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, first), (0, second), (2, third), (None, third), (7, None)], key=str)


def shared_rows() -> list[tuple]:
    """Made-up documents: 10 to 39 share a passage with some words changed, 40 is a long copy of 41, the rest is odd."""
    passage = made_up(5, 80)
    rows = []
    for i in range(10, 40):
        own = list(passage)
        own[i % 60 + 8] = f"other{i}"
        rows.append((i, " ".join(made_up(100 + i, 60) + own[: 40] + own[40 + i % 2 :] + made_up(200 + i, 30))))
    long = made_up(6, 9000)
    rows += [(41, " ".join(long)), (40, "\n".join(long).upper())]
    rows += [(i, " ".join(made_up(300 + i, 400))) for i in range(50, 60)]
    return rows + [(70, None), (71, ""), (72, "no " * 3000), (None, " ".join(passage)), (73, " ".join(passage[:30]))]


def test_shared_passages_are_found_and_others_left_alone(spark):
    docs = spark.createDataFrame([(*r, 1) for r in shared_rows()], "doc_id long, text string, at int")
    rows = passages.shared_passages(docs).collect()
    by_doc = {}
    for r in rows:
        assert r["earlier_doc_id"] < r["doc_id"] and r["n_words"] >= 50 and r["equal_share"] >= 0.8
        by_doc.setdefault(r["doc_id"], []).append(r)
    assert set(by_doc) == {*range(11, 40), 41}
    for doc in range(11, 40):
        found = {w for r in by_doc[doc] for w in range(r["start_word"], r["start_word"] + r["n_words"])}
        assert len(found & set(range(60, 139))) >= 75 and len(found) <= 84
    assert [(r["start_word"], r["n_words"], r["equal_share"]) for r in by_doc[41]] == [(0, 9000, 1.0)]
    assert passages.shared_passages(docs.limit(0)).count() == 0


def test_cutting_keeps_the_first_passage_and_all_other_words(spark):
    docs = spark.createDataFrame([(*r, 1) for r in shared_rows()], "doc_id long, text string, cuts int")
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    after = {r["doc_id"]: r["text"] for r in passages.cut_passages(docs).collect()}
    assert set(before) - set(after) == {41}
    assert all(after[i] == before[i] for i in (10, 40, 50, 70, 71, 72, None))
    for i in range(11, 40):
        assert 85 <= len(after[i].split()) <= 96
        assert after[i].split()[:57] == before[i].split()[:57] and after[i].split()[-27:] == before[i].split()[-27:]


def test_a_passage_is_found_though_other_documents_hold_its_halves(spark):
    # Made-up texts: 10 and 20 share x and y in a row, all others only one of the two.
    x, y = made_up(21, 30), made_up(22, 30)
    parts = {1: x, 2: y, 10: x + y, 20: x + y, 98: x, 99: y}
    docs = spark.createDataFrame([(i, " ".join(made_up(400 + i, 70) + p + made_up(500 + i, 70))) for i, p in parts.items()], "doc_id long, text string")
    rows = passages.shared_passages(docs).collect()
    assert {(r["doc_id"], r["earlier_doc_id"]) for r in rows} == {(20, 10)}
    assert any(r["start_word"] <= 70 and r["start_word"] + r["n_words"] >= 130 for r in rows)
    assert len({r["doc_id"]: r["text"] for r in passages.cut_passages(docs).collect()}[20].split()) <= 140


def test_repeated_words_and_lines_are_shared_passages(spark):
    # Made-up texts of one word or one line over and over, the later ones longer, shifted or inside other text.
    line = made_up(31, 7)
    texts = {1: ["no"] * 3000, 2: ["no"] * 3000, 3: made_up(32, 40) + ["no"] * 4000, 11: line * 500, 12: line * 500, 13: made_up(33, 40) + line[3:] + line * 600}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    covered = {}
    for r in passages.shared_passages(docs).collect():
        assert r["equal_share"] >= 0.8 and (r["doc_id"] > 10) == (r["earlier_doc_id"] > 10)
        covered.setdefault(r["doc_id"], set()).update(range(r["start_word"], r["start_word"] + r["n_words"]))
    assert set(covered) == {2, 3, 12, 13}
    assert len(covered[2]) == 3000 and len(covered[12]) == 3500
    assert covered[3] >= set(range(40, 4040)) and covered[13] >= set(range(40, 4244))


@pytest.mark.parametrize("changed", [range(25, 35), range(5, 50, 5), [7, 9, 10, 17, 22, 30, 31, 38, 44, 50]])
def test_stretches_may_have_their_changes_anywhere(changed):
    matched = np.zeros(160, bool)
    matched[50:110] = True
    matched[[50 + i for i in changed]] = False
    assert passages.good_stretches(matched, 50, 0.8) == [(50, 110)]


def test_passages_with_many_changed_words_are_found(spark):
    # Made-up pairs of texts that share a passage of 50 words, of which 10, 5 or 2 are changed.
    draw, texts = np.random.default_rng(9), []
    for i in range(90):
        passage = made_up(600 + i, 50)
        other = list(passage)
        changed = range(4, 49, 5) if i < 10 else 1 + draw.choice(48, (10, 5, 2)[i % 3], replace=False)
        for at in changed:
            other[at] = f"other{at}"
        texts += [made_up(700 + i, 40) + passage + made_up(800 + i, 40), made_up(900 + i, 60) + other + made_up(1000 + i, 20)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(r["earlier_doc_id"], r["doc_id"]) for r in passages.shared_passages(docs).collect()} >= {(2 * i, 2 * i + 1) for i in range(90)}


def test_chaining_prefers_runs_in_order():
    runs = np.array([[0, 100, 20], [30, 131, 25], [32, 5, 10], [400, 900, 3]])
    assert [c.tolist() for c in passages.chain_runs(runs)] == [runs[:2].tolist(), [runs[2].tolist()], [runs[3].tolist()]]


@pytest.mark.parametrize("rows_per_block", [16, 5000])
def test_best_products_equal_those_of_all_pairs(spark, rows_per_block):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 8)) * 4
    data = [(i, (centres[i % 6] + draw.normal(size=8) * 0.3).tolist()) for i in range(600)]
    data += [(600 + i, centres[0].tolist()) for i in range(300)]  # a third is one vector
    odd = [(2000, None), (2100, [1.0, None]), (2200, [float("nan")] * 8), (2300, [float("inf")] * 8), (2400, [0.5, -0.5]), (None, [1.0])]
    rows = spark.createDataFrame([(*r, 1) for r in data + odd], "vec_id long, embedding array<double>, id int")
    vectors = nearest_vectors.whole_number_vectors(rows, "vec_id", "embedding")
    whole = {i: np.floor(1024 * np.pad(np.array(v), (0, 8 - len(v)))).astype(int) for i, v in [*data, odd[4]]}
    expected = set()
    for q in [i for i in whole if i % 20 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    got = nearest_vectors.top_products(vectors, vectors.filter("id % 20 = 0"), 10, rows_per_block, max_pivots=16)
    assert set(map(tuple, got.collect())) == expected


def test_repeated_queries_are_answered_once(spark):
    vectors = spark.createDataFrame([(0, [3]), (0, [3]), (1, [2]), (2, [1])], "id long, v array<long>")
    best = nearest_vectors.top_products(vectors, vectors.filter("id = 0"))
    assert [tuple(r) for r in best.orderBy("rank").collect()] == [(0, 1, 1, 6), (0, 2, 2, 3)]


def test_few_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0])], "id long, e array<double>")
    vectors = nearest_vectors.whole_number_vectors(rows, "id", "e")
    assert [tuple(r)[1:3] for r in nearest_vectors.top_products(vectors, vectors.filter("id = 0")).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest_vectors.top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_queries_return_one_row_per_document(spark, sf0001):
    total = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    for query in (queries.balanced_shards, queries.source_mix, queries.fingerprint_groups, queries.token_digests):
        assert query(spark, sf0001).select("doc_id").distinct().count() == total


def few_words(seed: int, words: int) -> list[str]:
    return np.random.default_rng(seed).choice(WORDS[:10], words).tolist()


def shares_passage(one: list[str], other: list[str], min_words: int = 50, min_share: float = 0.8) -> bool:
    """Whether two texts have equal words at one distance over a long enough stretch, by trying all distances."""
    a, b = np.array(one), np.array(other)
    for shift in range(min_words - len(a), len(b) - min_words + 1):
        low, high = max(0, -shift), min(len(a), len(b) - shift)
        if high - low >= min_words and passages.good_stretches(a[low:high] == b[low + shift : high + shift], min_words, min_share):
            return True
    return False


def test_changed_passages_are_found_among_unrelated_texts(spark):
    # Made-up texts of ten words only, so that unrelated ones share many short runs. Forty pairs share a passage
    # of sixty words with 3, 6 or 12 of them changed; eight hundred other texts stand before and after them.
    draw, texts = np.random.default_rng(12), {i if i < 400 else 1000 + i: few_words(5000 + i, 300) for i in range(800)}
    for i in range(40):
        passage = few_words(6000 + i, 60)
        other = list(passage)
        for at in draw.choice(60, (3, 6, 12)[i % 3], replace=False):
            other[at] = WORDS[10 + at]
        texts[500 + 2 * i] = few_words(7000 + i, 40) + passage + few_words(7100 + i, 40)
        texts[501 + 2 * i] = few_words(7200 + i, 60) + other + few_words(7300 + i, 20)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {(r["earlier_doc_id"], r["doc_id"]) for r in passages.shared_passages(docs).collect()}
    for part in range(3):
        pairs = {(500 + 2 * i, 501 + 2 * i) for i in range(part, 40, 3)}
        real = {p for p in pairs if shares_passage(texts[p[1]], texts[p[0]])}
        assert len(real) >= 12 and len(real & found) >= 0.9 * len(real)
    assert all(shares_passage(texts[b], texts[a]) for a, b in found)


def test_an_exact_repeat_is_found_though_others_hold_overlapping_parts(spark):
    # Made-up texts: 10 and 20 share sixty words; 1 and 2 hold the first and the last forty of them.
    passage = made_up(41, 60)
    parts = {1: passage[:40], 2: passage[20:], 10: passage, 20: passage}
    docs = spark.createDataFrame([(i, " ".join(made_up(420 + i, 70) + p + made_up(520 + i, 70))) for i, p in parts.items()], "doc_id long, text string")
    assert {(r["earlier_doc_id"], r["doc_id"]) for r in passages.shared_passages(docs).collect()} == {(10, 20)}
