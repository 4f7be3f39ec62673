"""Balanced shards by consistent hashing with bounded loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiora.llm.tables import written

# The ring is cut into this many equal cells; virtual nodes sit at cell borders.
CELLS = 1 << 14
# The rows of a cell are numbered in so many parts, so that one key's rows don't meet in one task.
PARTS = 16
KEY_SEED = 7
NODE_SEED = 11


def _cell(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 50).cast("int")


def _dealt(arcs: DataFrame, shards: int) -> DataFrame:
    """Walk the ring and deal out its keys: one row per run of keys (start, shard, slot).

    ``arcs`` has one row per virtual node in ring order (place, shard, keys):
    the keys on the arc that ends at the node. Each shard may hold total /
    shards keys, the first total % shards shards one more. A full shard's keys
    continue clockwise to the next node whose shard has room; two turns place
    all. Keys leave the queue in ring order, so every run is an interval of
    ring ranks. The state is as small as the ring, whatever the data.
    """
    nodes = arcs.agg(
        F.array_sort(F.collect_list(F.struct("place", "shard", "keys"))).alias("nodes"), F.sum("keys").alias("total")
    )
    second = F.transform("nodes", lambda n: F.struct(n["place"], n["shard"], F.lit(0).cast("long").alias("keys")))
    room = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.floor(F.col("total") / shards) + F.when(s < F.col("total") % shards, 1).otherwise(0),
    )
    no_runs = F.filter(
        F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))),
        lambda _: F.lit(False),
    )
    start = F.struct(
        F.lit(0).cast("long").alias("waiting"),
        F.lit(0).cast("long").alias("placed"),
        F.transform(room, lambda r: r.cast("long")).alias("room"),
        F.transform(room, lambda r: F.lit(0).cast("long")).alias("held"),
        no_runs.alias("runs"),
    )

    def visit(state: Column, node: Column) -> Column:
        queue = state["waiting"] + node["keys"]
        free = F.get(state["room"], node["shard"])
        taken = F.least(queue, free)
        run = F.struct(state["placed"].alias("start"), node["shard"].alias("shard"), F.get(state["held"], node["shard"]).alias("slot"))
        return F.struct(
            (queue - taken).alias("waiting"),
            (state["placed"] + taken).alias("placed"),
            F.transform(state["room"], lambda r, i: r - F.when(i == node["shard"], taken).otherwise(0)).alias("room"),
            F.transform(state["held"], lambda h, i: h + F.when(i == node["shard"], taken).otherwise(0)).alias("held"),
            F.when(taken > 0, F.concat(state["runs"], F.array(run))).otherwise(state["runs"]).alias("runs"),
        )

    return nodes.select(F.inline(F.aggregate(F.concat("nodes", second), start, visit)["runs"]))


def assign_shards(keys: DataFrame, shards: int, key: str = "doc_id", nodes_per_shard: int = 64) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within a shard).

    Each shard has ``nodes_per_shard`` virtual nodes on a hash ring. A key goes
    to the next node clockwise whose shard is not full. Shards hold equally many
    rows, or one more, whatever the keys; only keys beyond a shard's share leave
    their home, and another shard moves few rows. A null key is a key like any
    other. Rows that share a key count one by one. An empty table gives an empty
    result. Columns named shard or slot are replaced; carry only the columns
    needed, since rows are shuffled once.
    """
    hashed = F.xxhash64(F.lit(KEY_SEED), key)
    others = sorted(c for c, kind in keys.dtypes if c not in (key, "shard", "slot") and not kind.startswith("map"))
    part = F.pmod(F.xxhash64(F.lit(KEY_SEED), key, *others), F.lit(PARTS)).cast("int")
    placed = keys.drop("shard", "slot").withColumns({"_hash": hashed, "_cell": _cell(hashed), "_part": part})
    parts = written(placed.groupBy("_cell", "_part").agg(F.count(F.lit(1)).alias("keys")), "ring-cells")
    counts = parts.groupBy("_cell").agg(F.sum("keys").alias("keys"))
    spark = keys.sparkSession
    nodes = (
        spark.range(shards * nodes_per_shard)
        .select((F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("copy"))
        .select("shard", _cell(F.xxhash64(F.lit(NODE_SEED), "shard", "copy")).alias("place"))
        .groupBy("place")
        .agg(F.min("shard").alias("shard"))
    )
    # One row per cell and node, so windows without partitions see at most the ring.
    ring = Window.orderBy("place", "node")
    cells = counts.select(F.col("_cell").alias("place"), F.lit(0).alias("node"), F.lit(None).cast("int").alias("shard"), "keys")
    marks = cells.unionByName(nodes.select("place", F.lit(1).alias("node"), "shard", F.lit(0).cast("long").alias("keys")))
    ahead = F.first(F.when(F.col("node") == 1, F.struct("place", "shard")), ignorenulls=True)
    owner = F.coalesce(
        ahead.over(ring.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        F.struct(F.lit(CELLS).alias("place"), F.lit(None).cast("int").alias("shard")),
    )
    first_shard = F.min(F.when(F.col("node") == 1, F.struct("place", "shard"))).over(Window.partitionBy())["shard"]
    arcs = (
        marks.select(owner.alias("owner"), first_shard.alias("first_shard"), "keys")
        .groupBy(F.col("owner.place").alias("place"), F.coalesce("owner.shard", "first_shard").alias("shard"))
        .agg(F.sum("keys").alias("keys"))
    )
    runs = _dealt(arcs, shards)
    # Cut the runs at the cells, so that a key finds its run by cell and rank within the cell.
    cell_starts = counts.select(
        (F.sum("keys").over(Window.orderBy("_cell")) - F.col("keys")).alias("start"), "_cell", F.lit(0).alias("is_cell")
    )
    by_start = Window.orderBy("start", "is_cell")
    points = cell_starts.select("start", F.lit(1).alias("is_cell"), "_cell", F.lit(None).cast("struct<start:bigint,shard:int,slot:bigint>").alias("run"))
    points = points.unionByName(
        runs.select("start", F.lit(0).alias("is_cell"), F.lit(None).cast("int").alias("_cell"), F.struct("start", "shard", "slot").alias("run"))
    )
    filled = points.select(
        "start",
        F.last("_cell", ignorenulls=True).over(by_start).alias("_cell"),
        F.last("run", ignorenulls=True).over(by_start).alias("run"),
        F.last(F.when(F.col("is_cell") == 1, F.col("start")), ignorenulls=True).over(by_start).alias("cell_start"),
        F.lead("start").over(by_start).alias("next"),
    )
    pieces = written(
        filled.filter("next is null or next > start").select(
            F.col("_cell").alias("_piece_cell"),
            (F.col("start") - F.col("cell_start")).alias("_piece_from"),
            (F.coalesce(F.col("next"), F.lit((1 << 63) - 1)) - F.col("cell_start")).alias("_piece_to"),
            F.col("run.shard").alias("shard"),
            (F.col("run.slot") - F.col("run.start") + F.col("cell_start")).alias("_slot_from"),
        ),
        "ring-runs",
    )
    before = F.sum("keys").over(Window.partitionBy("_cell").orderBy("_part")) - F.col("keys")
    offsets = written(
        parts.select(F.col("_cell").alias("_offset_cell"), F.col("_part").alias("_offset_part"), before.alias("_offset")), "ring-parts"
    )
    within = F.row_number().over(Window.partitionBy("_cell", "_part").orderBy("_hash", key, *others)) - 1
    return (
        placed.withColumn("_within", within)
        .join(offsets, (F.col("_cell") == F.col("_offset_cell")) & (F.col("_part") == F.col("_offset_part")))
        .withColumn("_rank", F.col("_offset") + F.col("_within"))
        .join(pieces, (F.col("_cell") == F.col("_piece_cell")) & (F.col("_rank") >= F.col("_piece_from")) & (F.col("_rank") < F.col("_piece_to")))
        .withColumn("slot", F.col("_slot_from") + F.col("_rank"))
        .drop("_hash", "_cell", "_part", "_within", "_rank", "_offset_cell", "_offset_part", "_offset")
        .drop("_piece_cell", "_piece_from", "_piece_to", "_slot_from")
    )
