"""The Merkle manifest against a plain tree over the same rows, all made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from audiora.llm import merkle
from pyspark.sql import functions as F


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_digest(values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str], at: int, fanout: int) -> tuple[str, list[str]]:
    """Root of the nodes and the siblings of the one at a place, level by level."""
    siblings = []
    while len(nodes) > 1:
        first = at - at % fanout
        siblings += nodes[first:at] + nodes[at + 1 : first + fanout]
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
        at //= fanout
    return nodes[0], siblings


def plain_manifest(rows, fanout):
    groups = {}
    for key, lang, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, plain_digest(r))):
        groups.setdefault(lang, []).append((key, lang, text))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [plain_digest(r) for r in groups[lang]] for lang in order}
    subroots = [climb(leaves[lang], 0, fanout)[0] for lang in order]
    out = []
    for place, lang in enumerate(order):
        root, above = climb(subroots, place, fanout)
        for at, row in enumerate(groups[lang]):
            subroot, siblings = climb(leaves[lang], at, fanout)
            out.append((row[0], leaves[lang][at], subroot, root, "".join(siblings + above)))
    return sorted(out, key=str)


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_the_plain_tree(spark, monkeypatch, fanout):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", 4)
    rows = [(i, ["en", "é", None, "z"][min(i % 9, 3)], f"text {i}") for i in range(57)]
    rows += [(3, None, None), (5, "en", ""), (5, "en", ""), (None, "en", "x"), (900, "alone", "y")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, text string, leaf int")
    leaf = merkle.row_digest("doc_id", "lang", "text")
    forged = F.when(F.col("doc_id") % 5 == 0, merkle.row_digest("doc_id", "lang", F.concat("text", F.lit("!"))))
    got = merkle.manifest(table, "doc_id", "lang", leaf, forged, fanout).collect()
    assert sorted(((r["key"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got), key=str) == plain_manifest(rows, fanout)
    assert all((r["folded_root"] == r["root"]) == (r["key"] is None or r["key"] % 5 != 0) for r in got)


def test_a_folded_root_is_that_of_the_changed_table(spark):
    rows = [(i, "en" if i % 3 else "de", f"text {i}") for i in range(20)]
    changed = [(i, lang, "other" if i == 7 else text) for i, lang, text in rows]
    old, new = (spark.createDataFrame(r, "doc_id long, lang string, text string") for r in (rows, changed))
    leaf = merkle.row_digest("doc_id", "lang", "text")
    candidate = F.when(F.col("doc_id") == 7, merkle.row_digest("doc_id", "lang", F.lit("other")))
    folded = merkle.manifest(old, "doc_id", "lang", leaf, candidate).filter("key = 7").first()["folded_root"]
    assert folded == merkle.manifest(new, "doc_id", "lang", leaf).first()["root"]


def test_an_empty_table_and_a_single_row(spark):
    table = spark.createDataFrame([(1, None, "x")], "doc_id long, lang string, text string")
    leaf = merkle.row_digest("doc_id", "lang", "text")
    only = merkle.manifest(table, "doc_id", "lang", leaf).first()
    assert only["leaf"] == only["subroot"] == only["root"] == only["folded_root"] and only["proof"] == ""
    assert merkle.manifest(table.limit(0), "doc_id", "lang", leaf).count() == 0
