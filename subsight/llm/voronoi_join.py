"""Exact top-k search by inner product: a k-nearest-neighbour join over Voronoi cells.

A bounded sample of vectors serves as pivots. Every candidate belongs to the cell
of its closest pivot, and each cell is summed up by the distances of its closest
members. From these summaries follows, for each query, a score that its k-th best
candidate reaches at least; asking rows of a cell share the lowest such score and the
cell's radius. A candidate is sent only to the groups of cells in which it could
still reach that score, and each group is solved locally, in blocks of bounded
size, so that a cell with a large share of all rows spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.llm.inputs import finite_vector
from subsight.session import checkpoint_root

RESULT = "query_id bigint, rank int, vec_id bigint, score double"
GROUP_QUERIES = 2048
#: Bounds are widened by this share, far more than rounding can amount to.
SLACK = 1e-9


def matrix(vectors: np.ndarray, width: int) -> np.ndarray:
    """Rows in double precision; shorter vectors are padded with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (x ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _cell_members(rows: DataFrame, pivots: np.ndarray, keep: int) -> np.ndarray:
    """Distances of the ``keep`` closest members of each cell; infinite if it has fewer."""
    width = pivots.shape[1]

    def closest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.full((len(pivots), keep), np.inf)
        for batch in batches:
            distances = _distances(matrix(batch["v"].to_numpy(), width), pivots)
            cells = distances.argmin(1)
            for cell in np.unique(cells):
                own = np.concatenate([found[cell], distances[cells == cell, cell]])
                found[cell] = np.sort(own)[:keep]
        cell, place = np.nonzero(np.isfinite(found))
        yield pd.DataFrame({"cell": cell, "distance": found[cell, place]})

    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    summary = (rows.select("v").mapInPandas(closest, "cell int, distance double")
               .withColumn("place", rank).where(F.col("place") <= keep))
    out = np.full((len(pivots), keep), np.inf)
    for row in summary.collect():
        out[row["cell"], row["place"] - 1] = row["distance"]
    return out


def _place_asking(asking: DataFrame, pivots: np.ndarray, members: np.ndarray, k: int) -> DataFrame:
    """Adds to each query its cell, its distance from the pivot and the score
    that its k-th best candidate reaches at least. One member more than k is
    looked at, since one of them may be the query itself."""
    width = pivots.shape[1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = matrix(batch["v"].to_numpy(), width)
            distances, length = _distances(x, pivots), np.sqrt((x ** 2).sum(1))
            least = ((x @ pivots.T)[:, :, None] - length[:, None, None] * members).reshape(len(x), -1)
            least = np.sort(np.where(np.isnan(least), -np.inf, least), axis=1)
            floor = least[:, -k - 1] if least.shape[1] > k else np.full(len(x), -np.inf)
            floor = floor - SLACK * (1 + length * np.abs(pivots).sum(1).max())
            yield batch.assign(cell=distances.argmin(1), radius=distances.min(1), least=floor)

    return asking.mapInPandas(place, "id bigint, v array<double>, cell int, radius double, least double")


def _group_cells(sizes: np.ndarray, pivots: np.ndarray) -> list[list[int]]:
    """For each cell with asking rows the groups that they are dealt to: cells that
    lie close together share a group up to its size, a larger cell gets several."""
    centred = pivots - pivots.mean(0)
    along = centred @ np.linalg.svd(centred, full_matrices=False)[2][0]
    groups: list[list[int]] = [[] for _ in sizes]
    last, room = -1, 0
    for cell in np.argsort(along, kind="stable"):
        if not sizes[cell]:
            continue
        if sizes[cell] > room:
            n = -(-int(sizes[cell]) // GROUP_QUERIES)
            groups[cell] = list(range(last + 1, last + 1 + n))
            last, room = last + n, (GROUP_QUERIES - int(sizes[cell]) if n == 1 else 0)
        else:
            groups[cell], room = [last], room - int(sizes[cell])
    return groups


def best_products(asking: DataFrame, candidates: DataFrame, vec_id: str, vector: str, k: int = 5,
                  most_pivots: int = 64) -> DataFrame:
    """For each query the ``k`` candidates with the highest inner product, ties
    to the smaller id: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Candidates with the query's own id are left out; fewer than ``k`` others give
    fewer rows. Null ids, null vectors and vectors with null or non-finite
    components take no part; shorter vectors count as padded with zeros. A
    repeated query id asks once, with its smallest vector; repeated candidates
    are candidates each. Scores are exact for integer components as long as they
    stay below 2**53."""
    spark = candidates.sparkSession
    checkpoint_root(spark)
    part = lambda df: (df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
                       .where(F.col("id").isNotNull() & finite_vector(F.col("v"))))
    rows, asked = part(candidates), part(asking).groupBy("id").agg(F.min("v").alias("v"))
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    width = max(width, asked.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0], 1)
    if not n:
        return spark.createDataFrame([], RESULT)
    sample = rows.select("v").orderBy(F.xxhash64("id", "v")).limit(most_pivots).collect()
    pivots = np.unique(matrix([r["v"] for r in sample], width), axis=0)
    asked = _place_asking(asked, pivots, _cell_members(rows, pivots, k + 1), k).checkpoint()

    sizes, radius, least = np.zeros(len(pivots), int), np.zeros(len(pivots)), np.full(len(pivots), np.inf)
    for row in asked.groupBy("cell").agg(F.count("*").alias("n"), F.max("radius").alias("r"), F.min("least").alias("s")).collect():
        sizes[row["cell"]], radius[row["cell"]], least[row["cell"]] = row["n"], row["r"], row["s"]
    groups = _group_cells(sizes, pivots)
    in_group = np.zeros((len(pivots), 1 + max((g for own in groups for g in own), default=0)), np.float32)
    for cell, own in enumerate(groups):
        in_group[cell, own] = 1
    blocks = int(max(1, min(n // 2048, 64), n // 65536))

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = matrix(batch["v"].to_numpy(), width)
            length = np.sqrt((x ** 2).sum(1))[:, None]
            most = x @ pivots.T + (1 + SLACK) * length * radius + SLACK * (1 + length * np.abs(pivots).sum(1))
            row, group = np.nonzero((most >= least).astype(np.float32) @ in_group)
            yield batch.iloc[row].assign(group=group)

    own_groups = F.array(*[F.array(*map(F.lit, own)) if own else F.array(F.lit(0)) for own in groups])
    mine = F.get(own_groups, F.col("cell"))
    questions = asked.select(
        F.get(mine, F.pmod(F.xxhash64("id"), F.size(mine)).cast("int")).alias("group"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "id", "v")
    answers = (rows.mapInPandas(replicate, "id bigint, v array<double>, group int")
               .select("group", F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int").alias("block"),
                       F.lit(False).alias("asks"), "id", "v"))

    def solve(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy()
        left, right = block[asks], block[~asks].sort_values("id")
        ids, others, found = left["id"].to_numpy(), right["id"].to_numpy(), []
        against = matrix(right["v"].to_numpy(), width).T
        for start in range(0, len(left) if len(right) else 0, 256):
            own = ids[start:start + 256]
            scores = matrix(left["v"].to_numpy()[start:start + 256], width) @ against
            scores[own[:, None] == others] = -np.inf
            for _ in range(min(k, len(others))):
                best = scores.argmax(1)  # the first of equals, which has the smallest id
                top = scores[np.arange(len(own)), best]
                scores[np.arange(len(own)), best] = -np.inf
                found.append(pd.DataFrame({"query_id": own, "vec_id": others[best], "score": top})[np.isfinite(top)])
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    local = questions.union(answers).groupBy("group", "block").applyInPandas(solve, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
