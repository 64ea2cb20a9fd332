"""Connected components of a graph whose edges are a DataFrame.

Each round first ties every node's larger neighbours to the smallest node
around it, then every node's smaller neighbours to the smallest of them. Edges
never become more, and the graph soon consists of stars around the smallest
node of each component. Every round is written to the checkpoint folder, so a
lost executor costs one round at most. Few edges are kept in few partitions: a round
shuffles several times, and every task of a shuffle leaves files of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.session import checkpoint_root

#: Edges that are worth a partition of their own.
PER_PARTITION = 100_000


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row for each node that has an edge to another: ``node`` and
    ``component``, the smallest node reachable from it. Null ends are ignored."""
    checkpoint_root(edges.sparkSession)
    edges = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct().checkpoint())
    before, now = None, _state(edges)
    cores = edges.sparkSession.sparkContext.defaultParallelism
    while now != before:
        parts = max(cores, now[0] // PER_PARTITION + 1)
        edges = edges.coalesce(parts)
        around = edges.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e"))
        lowest = around.groupBy("e.u").agg(F.min("e.v").alias("low"))
        tied = (edges.select(F.col("v").alias("u"), F.col("u").alias("v")).join(lowest, "u")
                .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).coalesce(parts))
        lowest = tied.groupBy("u").agg(F.min("v").alias("low"))
        edges = (tied.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).union(lowest)
                 .where(F.col("u") != F.col("v")).coalesce(parts).distinct().coalesce(parts).checkpoint())
        before, now = now, _state(edges)
    roots = edges.select(F.col("v").alias("u"), "v").distinct()
    return edges.union(roots).select(F.col("u").alias("node"), F.col("v").alias("component"))
