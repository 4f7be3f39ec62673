"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiora.llm.tables import written


def _stars(links: DataFrame) -> DataFrame:
    """Each link (node, root) with the smallest neighbour of ``node`` as ``least``."""
    least = links.groupBy(F.col("node").alias("centre")).agg(F.min("root").alias("least"))
    return links.join(least, F.col("node") == F.col("centre")).drop("centre")


def component_roots(links: DataFrame) -> DataFrame:
    """One row (node, root) for each node that is not the smallest of its component.

    ``links`` has pairs (node, root) of linked ids, in any direction. In turn,
    every node hands its larger neighbours and its smaller neighbours over to
    its smallest neighbour, until each component is a star around its smallest
    node. The number of turns grows with the logarithm of the longest chain.
    Each turn is written to the shared folder. Null ids take no part.
    """
    ordered = links.filter("node != root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    ordered = written(ordered.distinct(), "links")
    state = None
    while True:
        both = ordered.unionByName(ordered.select(F.col("root").alias("node"), F.col("node").alias("root")))
        large = _stars(both).filter("root > node").select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
        small = _stars(large.distinct())
        ordered = small.select(F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("link"))
        ordered = written(ordered.select("link.*").filter("node != root").distinct(), "links")
        now = ordered.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return ordered
        state = now
