"""Exact top-k inner-product search by a join of Voronoi cells."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiora.llm.tables import written

SCALE = 1024
# The number of blocks while their size lies between these two.
BLOCKS = 24
LEAST_ROWS, MOST_ROWS = 4096, 1 << 18


def whole_number_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v): each component x as floor(1024 * x). Vectors with null or non-finite components, and null ones, are left out."""
    values = F.col(vector)
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.filter(values.isNotNull() & ~bad & F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.transform(values, lambda x: F.floor(x.cast("double") * SCALE)).alias("v")
    )


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; missing components count as 0."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), width), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    matrix[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return matrix


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products; in floating point where that is exact, which is much faster."""
    bound = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * max(left.shape[1], 1)
    if bound < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def _nearest_pivot(matrix: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell of each row, and the distance to its pivot."""
    rows, centres = matrix.astype(np.float64), pivots.astype(np.float64)
    squares = (rows**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * rows @ centres.T
    cell = squares.argmin(axis=1)
    return cell, np.sqrt(((rows - centres[cell]) ** 2).sum(axis=1))


def _group_cells(centres: np.ndarray, count: np.ndarray, rows: int) -> np.ndarray:
    """Number of the group of each cell: neighbours along the longest axis of the pivots, together ``rows`` vectors at most."""
    middle = centres - centres.sum(axis=0) / max(len(centres), 1)
    axis = np.linalg.svd(middle, full_matrices=False)[2][:1] if middle.size else np.zeros((1, centres.shape[1]))
    group, number, held = np.zeros(len(count), np.int64), 0, 0
    for cell in np.argsort((middle @ axis.T).ravel(), kind="stable"):
        if held and held + count[cell] > rows:
            number, held = number + 1, 0
        group[cell] = number
        held += count[cell]
    return group


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, rows_per_block: int | None = None, max_pivots: int = 512
) -> DataFrame:
    """The k highest inner products of each query with all vectors but its own: (query_id, rank, vec_id, score).

    Both inputs have rows (id, v) of whole numbers. Ties go to the smaller id;
    a query with fewer partners gets them all. Shorter vectors are filled up
    with zeros. Vectors that share an id count one by one; of queries that
    share an id the one with the smallest vector is asked.

    A bounded sample of the vectors serves as pivots; every vector joins the
    cell of its nearest pivot. Of each cell only its size and radius are kept.
    For a query q and a cell around c with radius r, no product exceeds
    q.c + |q| r. The k-th best product with the pivots themselves, or with the
    worst cases of the best cells, is a floor for the k-th best result, so a
    query visits only cells that can reach it. Neighbouring cells make a block,
    which gets each query once, and crowded cells are cut into several. Each
    block is solved on its own; at most k rows per query and block go on.

    Unless ``rows_per_block`` says otherwise, blocks grow with the data up to
    what a task can hold, so that the copies of queries stay in proportion.
    """
    vectors = written(vectors, "vectors")
    largest = F.max(F.array_max(F.transform("v", lambda x: F.greatest(x, -x))))
    total, width, most = vectors.agg(F.count(F.lit(1)), F.max(F.size("v")), largest).first()
    kind = "int" if max(most or 0, queries.agg(largest).first()[0] or 0) < 2**31 else "long"
    rows_per_block = rows_per_block or min(max(total // BLOCKS, LEAST_ROWS), MOST_ROWS)
    wanted = int(min(max_pivots, max(1, total // min(rows_per_block, LEAST_ROWS))))
    known = vectors.orderBy(F.xxhash64("id"), "id").limit(4 * max_pivots).toArrow()
    width = width or 0
    seen_ids, seen = known["id"].to_numpy(), _matrix(known["v"], width)
    pivots = np.unique(seen, axis=0)
    pivots = pivots[np.random.default_rng(4).permutation(len(pivots))[:wanted]]
    if not total:
        pivots = np.zeros((1, width), np.int64)

    def place(batches):
        for batch in batches:
            cell, distance = _nearest_pivot(_matrix(batch["v"], width), pivots)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["v"], pa.array(cell, pa.int32()), pa.array(distance)], ["id", "v", "cell", "distance"]
            )

    packed = vectors.select("id", F.col("v").cast(f"array<{kind}>").alias("v"))
    placed = packed.mapInArrow(place, f"id long, v array<{kind}>, cell int, distance double")
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).toArrow()
    number, count, radius = (cells[c].to_numpy() for c in ("cell", "n", "radius"))
    centres = pivots[number].astype(np.float64)
    group = _group_cells(centres, count, rows_per_block)
    blocks = np.maximum(1, -(-np.bincount(group, count).astype(np.int64) // rows_per_block))

    def route(batches):
        for batch in batches:
            ids, own = batch["id"].to_numpy(), _matrix(batch["v"], width)
            length = np.sqrt((own.astype(np.float64) ** 2).sum(axis=1))[:, None]
            middle, reach = own @ centres.T, length * radius
            floor = _worst_case(middle - reach, count, k)
            if len(seen) > k:
                products = np.where(ids[:, None] == seen_ids, np.iinfo(np.int64).min, _products(own, seen))
                floor = np.maximum(floor, np.partition(products, -k, axis=1)[:, -k])
            slack = 1e-9 * (np.abs(middle) + reach) + 1e-6
            row, cell = np.nonzero(middle + reach + slack >= floor[:, None])
            row, visited = np.divmod(np.unique(row * len(blocks) + group[cell]), max(len(blocks), 1))
            copies = blocks[visited]
            row, visited = np.repeat(row, copies), np.repeat(visited, copies)
            block = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
            for at in range(0, len(row), 4096):
                some = slice(at, at + 4096)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row[some]]), batch["v"].take(pa.array(row[some])), pa.array(visited[some], pa.int32()), pa.array(block[some], pa.int32())],
                    ["id", "v", "cells", "block"],
                )

    def solve(rows: pa.Table, asked: pa.Table) -> pa.Table:
        ids, data, out = rows["id"].to_numpy(), rows["v"].combine_chunks(), []
        for at in range(0, len(asked) if len(ids) else 0, 256):
            some = asked.slice(at, 256)
            own, wanted = some["id"].to_numpy(), _matrix(some["v"], width)
            # The best of each query so far, from one stretch of the block's vectors to the next.
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(own)
            for low in range(0, len(ids), LEAST_ROWS):
                near = ids[low : low + LEAST_ROWS]
                for query, scores in enumerate(_products(wanted, _matrix(data.slice(low, LEAST_ROWS), width))):
                    others = np.flatnonzero(near != own[query])
                    if len(others) > k:
                        others = others[scores[others] >= np.partition(scores[others], -k)[-k]]
                    found = np.concatenate((best[query][0], near[others])), np.concatenate((best[query][1], scores[others]))
                    order = np.lexsort((found[0], -found[1]))[:k]
                    best[query] = found[0][order], found[1][order]
            out += [(np.full(len(b[0]), query), *b) for query, b in zip(own, best)]
        parts = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), parts)))

    def of_cell(values: np.ndarray, missing: int):
        """The value of each vector's cell, from one value per cell."""
        known = dict(zip(number.tolist(), values.tolist()))
        return F.element_at(F.array(*(F.lit(known.get(cell, missing)) for cell in range(len(pivots)))), F.col("cell") + 1)

    block = F.pmod(F.xxhash64("id", "v"), of_cell(blocks[group], 1)).cast("int")
    stored = placed.select("id", "v", of_cell(group, 0).cast("int").alias("cells"), block.alias("block"))
    queries = queries.groupBy("id").agg(F.min("v").alias("v")).select("id", F.col("v").cast(f"array<{kind}>").alias("v"))
    asked = queries.mapInArrow(route, f"id long, v array<{kind}>, cells int, block int")
    best = stored.groupBy("cells", "block").cogroup(asked.groupBy("cells", "block")).applyInArrow(
        solve, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _worst_case(lowest: np.ndarray, count: np.ndarray, k: int) -> np.ndarray:
    """For each query the lowest product of the best cells that hold over k vectors together (one may be its own)."""
    order = np.argsort(-lowest, axis=1)
    enough = np.cumsum(count[order], axis=1) > k
    at = order[np.arange(len(lowest)), enough.argmax(axis=1)] if lowest.shape[1] else np.zeros(len(lowest), int)
    floor = lowest[np.arange(len(lowest)), at] if lowest.shape[1] else np.zeros(len(lowest))
    return np.where(enough.any(axis=1), floor, -np.inf) if lowest.shape[1] else np.full(len(lowest), -np.inf)
