"""The trie of conversation prefixes: which conversations begin alike, and what sharing those beginnings saves.

A node is a distinct sequence of first turns. Totals of subtrees are passed
upwards by time-forward processing: nodes are sorted by falling depth, and each
sends its totals to its parent through a priority queue that hands them out
when the parent's turn comes and spills to disk when it grows too large.

The trie is cut into shards that tasks process on their own. A shard holds the
nodes below one root whose numbers of conversations are of the same order of
magnitude, so no shard grows with the data. Shard roots then pass their totals
on to the next order, up to the root of the trie.
"""

from __future__ import annotations

import hashlib
import heapq
import struct
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiora.llm.tables import written

# Nodes with up to this many conversations belong to the first shards, those with up to its square to the next ones.
ORDER = 1000
# Messages that a queue holds in memory.
QUEUE_SIZE = 200_000
# Ids joined to one piece of text before the digest of a node's last turns.
IDS_PER_PIECE = 4096
TOP = bytes(16)


class SpillingQueue:
    """Priority queue of messages (key, values) that spills sorted runs to unnamed scratch files.

    A run's file belongs to the task and vanishes with it, so a task that is
    repeated elsewhere starts anew.
    """

    _RECORD = struct.Struct(">i16sqqq")

    def __init__(self, limit: int = QUEUE_SIZE):
        self._limit, self._heap, self._runs = limit, [], []

    def push(self, depth: int, node: bytes, leaves: int, saved: int, children: int) -> None:
        """Messages come out by falling depth and then by node."""
        heapq.heappush(self._heap, (-depth, node, leaves, saved, children))
        if len(self._heap) > self._limit:
            run = tempfile.TemporaryFile()
            run.writelines(self._RECORD.pack(*message) for message in sorted(self._heap))
            run.seek(0)
            self._heap = []
            self._next(run)

    def _next(self, run) -> None:
        data = run.read(self._RECORD.size)
        if data:
            heapq.heappush(self._runs, (self._RECORD.unpack(data), id(run), run))
        else:
            run.close()

    def take(self, depth: int, node: bytes) -> tuple[int, int, int]:
        """Sum of all messages to a node."""
        leaves = saved = children = 0
        key = (-depth, node)
        while True:
            if self._heap and self._heap[0][:2] == key:
                message = heapq.heappop(self._heap)
            elif self._runs and self._runs[0][0][:2] == key:
                message, _, run = heapq.heappop(self._runs)
                self._next(run)
            else:
                return leaves, saved, children
            leaves, saved, children = leaves + message[2], saved + message[3], children + message[4]


TURNS = "conv_id long, depth int, node binary, parent binary, words long, is_last boolean"


def _emit_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each prefix of each conversation by a digest of its turns; rows come sorted by conversation and turn."""
    names = [f.split()[0] for f in TURNS.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    held = None
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            rows = []
            for turn in batch.slice(at, 4096).to_pylist():
                if held is None or held[0] != turn["conv_id"]:
                    if held is not None:
                        rows.append((*held, True))
                    held = (turn["conv_id"], 0, TOP, None, 0)
                if turn["is_turn"]:
                    rows.append((*held, False))
                    role, text = (turn["role"] or "").encode(), (turn["text"] or "").encode()
                    node = hashlib.blake2b(held[2] + struct.pack(">q", len(role)) + role + text, digest_size=16).digest()
                    held = (held[0], held[1] + 1, node, held[2], len(text.split()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    if held is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((*held, True), kinds)], names)


NODES = (
    "node binary, parent binary, depth int, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, is_shard_root boolean"
)


def _pass_upwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of each node of whole shards; nodes come by falling depth, with what other shards sent to them."""
    names = [f.split()[0] for f in NODES.split(", ")]
    kinds = [pa.binary(), pa.binary(), pa.int32(), *[pa.int64()] * 6, pa.bool_()]
    queue = SpillingQueue()
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            rows = []
            for n in batch.slice(at, 4096).to_pylist():
                leaves, saved, children = queue.take(n["depth"], n["node"])
                leaves, children = leaves + n["sent_leaves"], children + n["sent_children"]
                saved += n["sent_saved"] + (n["n_convs"] - 1) * n["words"]
                leaves = leaves or 1
                is_root = n["node"] == n["shard"]
                if not is_root:
                    queue.push(n["depth"] - 1, n["parent"], leaves, saved, 1)
                rows.append((n["node"], n["parent"], n["depth"], n["conv_id"], n["parent_conv_id"], n["n_convs"], children, leaves, saved, is_root))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _emit_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the pieces of each node, joined by commas; pieces come in order."""
    node, state = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["node"] != node:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = row["node"], hashlib.sha256(row["ids"].encode())
            else:
                state.update(f",{row['ids']}".encode())
        if done:
            yield pa.RecordBatch.from_pydict({"end_node": pa.array([d[0] for d in done], pa.binary()), "digest": [d[1] for d in done]})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"end_node": pa.array([node], pa.binary()), "digest": [state.hexdigest()]})


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids in order, joined by commas."""
    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = prefixes.filter("is_last").groupBy("node", piece).agg(F.array_join(ids, ",").alias("ids"))
    return pieces.repartition("node").sortWithinPartitions("node", "piece").mapInArrow(_emit_digests, "end_node binary, digest string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role, text), the empty one included.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``,
    null first, and then by role and text; a null role or text counts as empty.
    ``conversations`` may name further ids (conv_id), which have no turns. Rows
    with a null conv_id take no part; no conversations give no rows. Other
    columns are ignored.

    conv_id: the smallest conversation that begins so; depth: number of turns;
    parent_conv_id: conv_id of the node one turn up; n_convs: conversations that
    begin so; n_children, n_leaves: next nodes, and childless nodes below or
    here; saved_tokens: words that need not be processed again if each prefix
    below or here is processed once; ends_sha256: digest of the conversations
    that end here. Equal depth and conv_id name one node.
    """
    rows = turns.select("conv_id", "turn", "role", "text", F.lit(True).alias("is_turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("is_turn")), allowMissingColumns=True)
    texts = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    ordered = rows.filter("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), *texts)
    prefixes = written(ordered.mapInArrow(_emit_prefixes, TURNS), "trie-prefixes")

    sizes = prefixes.groupBy(F.col("node").alias("counted")).agg(F.min("conv_id").alias("first_conv"), F.count(F.lit(1)).alias("n_convs"))
    sizes = written(sizes, "trie-sizes")
    most = sizes.agg(F.max("n_convs")).first()[0]
    limits = [ORDER]
    while limits[-1] < (most or 0):
        limits.append(limits[-1] * ORDER)
    stage = sum((F.col("n_convs") > limit).cast("int") for limit in limits)
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    nodes = (
        prefixes.join(sizes, F.col("node") == F.col("counted"))
        .withColumn("stage", stage)
        .withColumn("parent_conv_id", F.lag("first_conv").over(by_depth))
        # Along a conversation the stage never rises, so a stage's first node is the root of its shard.
        .withColumn("shard", F.first("node").over(Window.partitionBy("conv_id", "stage").orderBy("depth")))
        .filter("conv_id = first_conv")
        .select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "words", "stage", "shard")
    )
    nodes = written(nodes, "trie-nodes")
    done = []
    for number in range(len(limits)):
        own = nodes.filter(F.col("stage") == number)
        if done:
            sent = done[0]
            for more in done[1:]:
                sent = sent.unionByName(more)
            sent = sent.filter("is_shard_root and parent is not null").groupBy(F.col("parent").alias("receiver")).agg(
                F.sum("n_leaves").alias("sent_leaves"), F.sum("saved_tokens").alias("sent_saved"), F.count(F.lit(1)).alias("sent_children")
            )
            own = own.join(sent, F.col("node") == F.col("receiver"), "left").fillna(0, ["sent_leaves", "sent_saved", "sent_children"])
        else:
            own = own.withColumns({c: F.lit(0).cast("long") for c in ("sent_leaves", "sent_saved", "sent_children")})
        shards = own.repartition("shard").sortWithinPartitions(F.col("depth").desc(), "node")
        done.append(written(shards.mapInArrow(_pass_upwards, NODES), "trie-totals"))
    totals = done[0]
    for more in done[1:]:
        totals = totals.unionByName(more)
    return totals.join(_end_digests(prefixes), F.col("node") == F.col("end_node"), "left").select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
