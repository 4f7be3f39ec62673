"""SimHash near-duplicates, found with vantage-point trees."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiora.llm.components import component_roots
from audiora.llm.tables import broadcast_if_small, written

HASH_SEED = 42
HALF_BITS = 32
# Shingles whose bits are counted at a time.
STRETCH = 1 << 15
# Rows compared directly with each other.
SMALL = 512
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash as a signed integer.

    Every run of ``shingle_words`` words, joined by single spaces and with A to
    Z in lower case, is hashed by XXH64. A bit is 1 if it is set in over half of
    the hashes. A text with fewer words is hashed as one shingle; a text
    without words gets 0. Words are separated by ASCII white space.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    begins, ends = begins[: len(words) - last].tolist(), ends[last:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(begins), STRETCH):
        hashes = b"".join(
            [xxhash.xxh64_digest(joined[a:b], HASH_SEED) for a, b in zip(begins[at : at + STRETCH], ends[at : at + STRETCH])]
        )
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(begins)).tobytes(), "big", signed=True)


def text_fingerprint(text: Column, shingle_words: int) -> Column:
    """Fingerprint of each whole text; a null text counts as empty."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or "", shingle_words) for t in texts], pa.int64())

    return hashed(text)


@dataclass(frozen=True)
class VantageTree:
    """A complete tree over 32-bit strings; node n has the children 2n + 1 (near) and 2n + 2 (far).

    Strings at a distance of up to limit + radius from the node's vantage
    string go to the near child, those beyond limit go to the far child, and
    those between go to both. By the triangle inequality any two strings within
    the radius then meet in at least one leaf.
    """

    vantage: np.ndarray
    limit: np.ndarray
    depth: int
    radius: int

    def leaves(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaves; rows near a border occur several times."""
        rows, nodes = np.arange(len(strings)), np.zeros(len(strings), np.int64)
        for _ in range(self.depth):
            distance = np.bitwise_count(strings[rows] ^ self.vantage[nodes])
            near, far = distance <= self.limit[nodes] + self.radius, distance > self.limit[nodes]
            rows = np.concatenate((rows[near], rows[far]))
            nodes = np.concatenate((2 * nodes[near] + 1, 2 * nodes[far] + 2))
        return rows, nodes


def plant(sample: np.ndarray, depth: int, radius: int, seed: int = 1) -> VantageTree:
    """Fit a tree on a sample so that the children of each node get about equally many strings."""
    draw = np.random.default_rng(seed)
    size = (1 << depth) - 1
    vantage, limit = np.zeros(size, np.uint32), np.full(size, HALF_BITS // 2, np.int64)
    members = {0: sample}
    for node in range(size):
        own = members.pop(node)
        if len(own):
            vantage[node] = draw.choice(own)
            distance = np.bitwise_count(own ^ vantage[node])
            limit[node] = _even_limit(distance, radius)
            members[2 * node + 1], members[2 * node + 2] = own[distance <= limit[node] + radius], own[distance > limit[node]]
        else:
            members[2 * node + 1] = members[2 * node + 2] = own
    return VantageTree(vantage, limit, depth, radius)


def _even_limit(distance: np.ndarray, radius: int) -> int:
    counts = np.cumsum(np.bincount(distance, minlength=65 + radius))
    limits = np.arange(64)
    return int(np.argmin(np.maximum(counts[limits + radius], counts[-1] - counts[limits])))


def close_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``max_bits`` of each other, as row numbers (row, earlier row).

    Not every close pair is listed, but any two are joined by a chain of links,
    so a dense group of n fingerprints gives about n links. Large sets are
    divided by vantage points first, as in the tree above.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = [np.arange(len(prints))]
    draw = np.random.default_rng(2)
    while waiting:
        rows = waiting.pop()
        if len(rows) > SMALL:
            distance = np.bitwise_count(prints[rows] ^ prints[draw.choice(rows)])
            limit = _even_limit(distance, max_bits)
            near, far = rows[distance <= limit + max_bits], rows[distance > limit]
            if max(len(near), len(far)) < 0.9 * len(rows):
                waiting += [near, far]
                continue
        found += _compare(prints, rows, max_bits)
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _compare(prints: np.ndarray, rows: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compare rows with each other, a block at a time; each unreached row in turn gathers what it reaches directly."""
    own = prints[rows]
    has_partner = np.zeros(len(rows), bool)
    for at in range(0, len(rows), SMALL):
        close = np.bitwise_count(own[at : at + SMALL, None] ^ own[None, :]) <= max_bits
        has_partner[at : at + SMALL] = close.sum(axis=1) > 1
    rows, own = rows[has_partner], own[has_partner]
    links = []
    open_rows = np.ones(len(rows), bool)
    # A breadth-first walk compares every row once with those not yet reached.
    while open_rows.any():
        first = int(np.argmax(open_rows))
        open_rows[first] = False
        front = [first]
        while front:
            left = np.flatnonzero(open_rows)
            at = front.pop()
            reached = left[np.bitwise_count(own[left] ^ own[at]) <= max_bits]
            open_rows[reached] = False
            front += reached.tolist()
            links.append((rows[reached], np.full(len(reached), rows[at])))
    return links


def _halves(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (prints >> np.uint64(HALF_BITS)).astype(np.uint32), prints.astype(np.uint32)


def near_links(classes: DataFrame, max_bits: int, rows_per_leaf: int = 4096, max_depth: int = 12) -> DataFrame:
    """Links (node, root) between the ids of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``classes`` has one row (id, print) per distinct fingerprint. Of two such
    fingerprints, the left or the right halves differ in at most half as many
    bits. So the rows are dealt out twice, by a vantage-point tree over either
    half, which prunes far better than one over all bits. Each leaf is searched
    on its own, with all bits. The trees are fitted on a sample; every row
    passes through them.
    """
    total = classes.count()
    depth = min(max_depth, max(0, int(np.ceil(np.log2(max(total, 1) / rows_per_leaf)))))
    sample = classes.orderBy(F.xxhash64("print")).limit(64 << depth).select("print").toArrow()["print"].to_numpy().view(np.uint64)
    trees = [plant(half, depth, max_bits // 2) for half in _halves(sample)]

    def deal(batches):
        for batch in batches:
            prints = batch["print"].to_numpy().view(np.uint64)
            for number, (tree, half) in enumerate(zip(trees, _halves(prints))):
                rows, leaves = tree.leaves(half)
                yield pa.RecordBatch.from_pydict(
                    {"leaf": leaves * 2 + number, "id": batch["id"].to_numpy()[rows], "print": prints[rows].view(np.int64)}
                )

    def search(leaf: pa.Table) -> pa.Table:
        ids = leaf["id"].to_numpy()
        nodes, roots = close_links(leaf["print"].to_numpy().view(np.uint64), max_bits)
        return pa.table({"node": ids[nodes], "root": ids[roots]})

    dealt = classes.select("id", "print").mapInArrow(deal, "leaf long, id long, print long")
    return dealt.groupBy("leaf").applyInArrow(search, "node long, root long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row (doc_id, print, component_id) per document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; component_id is the smallest doc_id that a chain of links reaches.
    Texts without words have fingerprint 0 and are linked like any other. Rows
    that share a doc_id count one by one. Rows with a null doc_id can't name
    a group; they get the smallest known id among their fingerprint's links, if any.
    """
    return _grouped(docs.select("doc_id", text_fingerprint(F.col("text"), shingle_words).alias("print")), max_bits)


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """Add component_id to rows with doc_id and print."""
    prints = written(prints, "fingerprints")
    classes = written(prints.groupBy("print").agg(F.min("doc_id").alias("id")), "fingerprint-classes")
    roots = component_roots(near_links(classes.filter("id is not null"), max_bits))
    groups = classes.join(roots, F.col("id") == F.col("node"), "left").select(
        F.col("print").alias("class_print"), F.coalesce("root", "id").alias("component_id")
    )
    return prints.join(groups, F.col("print") == F.col("class_print")).drop("class_print")


def keep_one_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id.

    Rows that share a doc_id are judged one by one, by their texts; of rows with
    the same doc_id and text one stays. Rows with a null doc_id stay.
    """
    mark = F.xxhash64("text")
    prints = docs.select("doc_id", mark.alias("mark"), text_fingerprint(F.col("text"), shingle_words).alias("print"))
    texts = written(
        _grouped(prints, max_bits)
        .filter("doc_id is not null")
        .groupBy("doc_id", "mark", "component_id")
        .agg(F.count(F.lit(1)).alias("copies")),
        "grouped-texts",
    )
    # Several texts of the smallest doc_id may lie in one group; the least mark decides between them.
    heads = texts.filter("doc_id = component_id").groupBy("doc_id").agg(F.min("mark").alias("head"))
    others = texts.filter("doc_id != component_id").select("doc_id", "mark").unionByName(
        texts.filter("doc_id = component_id").join(heads, "doc_id").filter("mark != head").select("doc_id", "mark")
    )
    dropped = written(others.select(F.col("doc_id").alias("_dropped_id"), F.col("mark").alias("_dropped_mark")), "near-duplicates")
    kept = docs.join(
        broadcast_if_small(dropped, 2), (F.col("doc_id") == F.col("_dropped_id")) & (mark == F.col("_dropped_mark")), "left_anti"
    )
    repeated = written(texts.filter("copies > 1").select(F.col("doc_id").alias("_repeated_id")).distinct(), "repeated-rows")
    if repeated.isEmpty():
        return kept
    same_id = F.col("doc_id") == F.col("_repeated_id")
    return kept.join(repeated, same_id, "left_anti").unionByName(
        kept.join(repeated, same_id, "left_semi").dropDuplicates(["doc_id", "text"])
    )
