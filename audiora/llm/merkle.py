"""Merkle manifest of a dataset: one root for all rows, and a proof for each.

Rows are leaves of one tree per group (a language, say), and the groups' roots
are leaves of the tree above them. A parent is the SHA-256 of its children's
digests one after another. It keeps a copy of the hash state before each child,
so replacing a child resumes that state and reads only what stands to the right.

Trees are built in blocks of neighbouring leaves, each a subtree of full height,
then over the blocks' roots in the same way. No step holds a whole tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiora.llm.tables import broadcast_if_small, small_slices, written

# Leaves of a block, about; exactly the largest power of the fan-out up to this.
BLOCK_LEAVES = 1024


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 in hex of a row's values, each with its length in bytes before it, so that no two rows read alike."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class StateTree:
    """Tree over some digests that keeps the hash state before each child."""

    def __init__(self, leaves: list[bytes], fanout: int, height: int | None = None):
        """With a ``height``, single nodes are hashed on until the tree has it; else a single node is the root."""
        self.fanout = fanout
        self.levels, self.states = [leaves], []
        while len(self.states) < height if height is not None else len(self.levels[-1]) > 1:
            parents, before = [], []
            for at in range(0, len(self.levels[-1]), fanout):
                state = hashlib.sha256()
                for child in self.levels[-1][at : at + fanout]:
                    before.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.states.append(before)
            self.levels.append(parents)
        self.root = self.levels[-1][0]

    def siblings(self, at: int) -> list[tuple[bytes, bytes]]:
        """Digests left and right of a leaf and of each of its ancestors below the root."""
        found = []
        for level in self.levels[:-1]:
            first = at - at % self.fanout
            found.append((b"".join(level[first:at]), b"".join(level[at + 1 : first + self.fanout])))
            at //= self.fanout
        return found

    def fold(self, at: int, leaf: bytes) -> bytes:
        """The root if ``leaf`` stood at this place."""
        for level, before in zip(self.levels, self.states):
            state = before[at].copy()
            state.update(leaf + b"".join(level[at + 1 : at - at % self.fanout + self.fanout]))
            leaf = state.hexdigest().encode()
            at //= self.fanout
        return leaf


def _numbered(leaves: DataFrame) -> DataFrame:
    """Number the trees by their group, and the leaves of each by key; no group has to fit in one task."""
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("leaf"), F.col("row")]
    dealt = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = written(dealt.withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)), "merkle-order")
    # One row per task and group.
    runs = dealt.groupBy("task", "group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("group").orderBy("task")) - F.col("n")
    runs = written(
        runs.select(
            F.col("task").alias("run_task"),
            F.col("group").alias("run_group"),
            (before - F.col("first")).alias("shift"),
            F.sum("n").over(Window.partitionBy("group")).alias("size"),
            F.dense_rank().over(Window.orderBy(F.col("group").asc_nulls_first())).alias("tree"),
        ),
        "merkle-runs",
    )
    same = (F.col("task") == F.col("run_task")) & F.col("group").eqNullSafe(F.col("run_group"))
    return dealt.join(broadcast_if_small(runs), same).select(
        F.col("tree").cast("long"), (F.col("at") + F.col("shift")).alias("place"), "size", F.struct("key", "leaf", "candidate").alias("own")
    )


def _height(fanout: int) -> int:
    height = 1
    while fanout ** (height + 1) <= BLOCK_LEAVES:
        height += 1
    return height


STEPS = "array<struct<left: string, right: string>>"


def _blocks(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    """Pack neighbouring nodes (tree, place, size, own) and add the root of their subtree."""
    width = fanout**height
    packed = nodes.groupBy("tree", F.floor(F.col("place") / width).alias("block")).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", "own"))).alias("members")
    )

    @F.arrow_udf("string")
    def root(digests: pa.Array, whole: pa.Array) -> pa.Array:
        pairs = zip(digests.to_pylist(), whole.to_pylist())
        return pa.array([StateTree([d.encode() for d in own], fanout, None if one else height).root.decode() for own, one in pairs], pa.string())

    return packed.withColumn("block_root", root(F.col("members.own.leaf"), F.col("size") <= width))


def _with_paths(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    """Blocks of the nodes, with the siblings on the way up from each block (``above``) and the tree's ``root``."""
    width = fanout**height
    blocks = written(_blocks(nodes, fanout, height), "merkle-blocks")
    if not blocks.filter(F.col("size") > width).limit(1).count():
        return blocks.withColumns({"above": F.array().cast(STEPS), "root": F.col("block_root")})
    upper = blocks.select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"), F.struct(F.col("block_root").alias("leaf")).alias("own")
    )
    paths = _member_paths(_with_paths(upper, fanout, height), fanout, height)
    paths = paths.select(F.col("tree").alias("path_tree"), F.col("place").alias("path_place"), "above", "root")
    return blocks.join(paths, (F.col("tree") == F.col("path_tree")) & (F.col("block") == F.col("path_place"))).drop("path_tree", "path_place")


def _member_paths(blocks: DataFrame, fanout: int, height: int) -> DataFrame:
    """The siblings on the way from each member of a block to the root: (tree, place, above, root)."""
    width = fanout**height

    @F.arrow_udf(f"array<{STEPS}>")
    def inside(digests: pa.Array, whole: pa.Array) -> pa.Array:
        trees = [StateTree([d.encode() for d in own], fanout, None if one else height) for own, one in zip(digests.to_pylist(), whole.to_pylist())]
        steps = [[[{"left": a.decode(), "right": b.decode()} for a, b in t.siblings(i)] for i in range(len(t.levels[0]))] for t in trees]
        return pa.array(steps, pa.list_(pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))))

    found = blocks.select("tree", "above", "root", F.explode(F.arrays_zip(F.col("members.place").alias("place"), inside(F.col("members.own.leaf"), F.col("size") <= width).alias("steps"))).alias("one"))
    return found.select("tree", F.col("one.place").alias("place"), F.concat("one.steps", "above").alias("above"), "root")


def _prove(fanout: int, height: int):
    width = fanout**height
    text = pa.string()

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, 16):
            for block in batch.to_pylist():
                members = [m["own"] for m in block["members"]]
                tree = StateTree([m["leaf"].encode() for m in members], fanout, None if block["size"] <= width else height)
                above = [(step["left"].encode(), step["right"].encode()) for step in block["above"]]
                rest = b"".join(left + right for left, right in above)
                # The states before this block's ancestors are made once and resumed for each member.
                states = [(hashlib.sha256(left), right) for left, right in above]
                proofs, folded = [], []
                for at, member in enumerate(members):
                    proofs.append(b"".join(a + b for a, b in tree.siblings(at)) + rest)
                    node = tree.fold(at, (member["candidate"] or member["leaf"]).encode())
                    for before, right in states:
                        state = before.copy()
                        state.update(node + right)
                        node = state.hexdigest().encode()
                    folded.append(node)
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": pa.array([m["key"] for m in members], pa.int64()),
                        "leaf": pa.array([m["leaf"] for m in members], text),
                        "subroot": pa.array([block["subroot"]] * len(members), text),
                        "root": pa.array([block["root"]] * len(members), text),
                        "proof": pa.array([p.decode() for p in proofs], text),
                        "folded_root": pa.array([f.decode() for f in folded], text),
                    }
                )

    return prove


def manifest(rows: DataFrame, key: str, group: str, leaf: Column, candidate: Column | None = None, fanout: int = 2) -> DataFrame:
    """Root, proof and folded root of every row: (key, leaf, subroot, root, proof, folded_root).

    ``leaf`` is the row's digest in hex (see ``row_digest``). Rows of one
    ``group`` are the leaves of one tree in the order of ``key``, a whole number;
    the groups' roots, null first and then by their bytes, make the tree on top.
    Every ``fanout`` neighbours have a parent, the last ones also if they are
    fewer; a single node of a tree is its root. ``proof`` holds the digests of
    the siblings from the leaf up, left to right. ``folded_root`` is the root
    that follows from the proof and the row's ``candidate`` digest, such as that
    of a copy to be checked; without one it follows from the leaf itself. A row
    is unchanged if it equals ``root``.

    Null keys come first. Rows that share a key are ordered by digest. An empty
    table gives an empty result. Other columns are not carried along.
    """
    height = _height(fanout)
    leaves = rows.select(
        F.col(group).cast("string").alias("group"),
        F.col(key).cast("long").alias("key"),
        leaf.alias("leaf"),
        (F.lit(None).cast("string") if candidate is None else candidate).alias("candidate"),
        F.monotonically_increasing_id().alias("row"),
    )
    blocks = _with_paths(_numbered(written(leaves, "merkle-leaves")), fanout, height).withColumnRenamed("root", "subroot")
    roots = written(blocks.groupBy("tree").agg(F.first("subroot").alias("leaf")), "merkle-subroots")
    tops = roots.select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(roots.count()).cast("long").alias("size"), F.struct("leaf").alias("own")
    )
    top = _member_paths(_with_paths(tops, fanout, height), fanout, height)
    top = top.select((F.col("place") + 1).alias("top_tree"), F.col("above").alias("top_above"), "root")
    return (
        blocks.join(top, F.col("tree") == F.col("top_tree"))
        .select("size", "members", F.concat("above", "top_above").alias("above"), "subroot", "root")
        .mapInArrow(_prove(fanout, height), "key long, leaf string, subroot string, root string, proof string, folded_root string")
    )
