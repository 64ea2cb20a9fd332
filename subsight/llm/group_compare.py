"""Comparing the rows of a group with each other in blocks of bounded size.

A group may hold any share of all rows. Its rows are dealt into blocks, and each
task compares one block with another, so no task ever holds a whole large group.
Within a task only counts and a spanning forest of the matches are kept; matching
pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Gets the payloads of left and right rows; returns which of them match.
Match = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _forest(matches: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each left and each right row reaches over matches."""
    i, j = np.nonzero(matches)
    left, right = left.copy(), right.copy()
    while True:
        old = left.copy(), right.copy()
        np.minimum.at(right, j, left[i])
        np.minimum.at(left, i, right[j])
        if (old[0] == left).all() and (old[1] == right).all():
            return left, right


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each cell, from batches sorted by cell."""
    open_rows: list[pd.DataFrame] = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        cuts = np.flatnonzero(cells[1:] != cells[:-1]) + 1
        if open_rows and len(cells) and open_rows[0]["cell"].iloc[0] != cells[0]:
            yield pd.concat(open_rows)
            open_rows = []
        start = 0
        for cut in cuts:
            open_rows.append(batch.iloc[start:cut])
            yield pd.concat(open_rows) if len(open_rows) > 1 else open_rows[0]
            open_rows, start = [], cut
        if len(batch):
            open_rows.append(batch.iloc[start:])
    if open_rows:
        yield pd.concat(open_rows)


def compare_in_groups(rows: DataFrame, match: Match, block_rows: int = 1024) -> DataFrame:
    """rows: ``group``, ``id`` (long), ``weight``, ``asks`` (whether the row is to
    be compared with its whole group) and ``payload``.

    Returns rows ``id``, ``other`` and ``links``: the sum of ``links`` over an
    asking row's id is the weight of all other rows of its groups that match it,
    and the edges id-other connect exactly the rows that matches connect. Groups
    without an asking row, or of a single row, cost one count."""
    sizes = (rows.groupBy("group").agg(F.sum(F.col("asks").cast("int")).alias("left_rows"), F.count("*").alias("all_rows"))
             .where("left_rows > 0 and all_rows > 1")
             .select("group", F.ceil(F.col("left_rows") / block_rows).alias("lefts"),
                     F.ceil(F.col("all_rows") / block_rows).alias("rights")))
    own_left = F.pmod(F.xxhash64(F.lit(1), "id"), "lefts")
    own_right = F.pmod(F.xxhash64(F.lit(2), "id"), "rights")
    cell = lambda i, j, left, right: F.struct(i.cast("long").alias("i"), j.cast("long").alias("j"),
                                              F.lit(left).alias("left"), F.lit(right).alias("right"))
    zero = F.lit(0)
    as_right = F.transform(F.sequence(F.lit(1), F.col("lefts")), lambda i: cell(i - 1, own_right, False, True))
    as_left = F.when(F.col("asks"), F.transform(F.sequence(F.lit(1), F.col("rights")),
                                                lambda j: cell(own_left, j - 1, True, False))).otherwise(F.array())
    one_cell = F.when(F.col("asks"), F.array(cell(zero, zero, True, True))).otherwise(F.array(cell(zero, zero, False, True)))
    whole = (F.col("lefts") == 1) & (F.col("rights") == 1)
    placed = (rows.join(sizes, "group")
              .select("id", "weight", "payload", "group",
                      F.explode(F.when(whole, one_cell).otherwise(F.concat(as_right, as_left))).alias("at"))
              .select(F.xxhash64("group", "at.i", "at.j").alias("cell"), "id", "weight", "payload", "at.left", "at.right"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _cells(batches):
            left, right = rows[rows["left"].to_numpy()], rows[rows["right"].to_numpy()]
            if not len(left) or not len(right):
                continue
            a, b = left["id"].to_numpy(), right["id"].to_numpy()
            matches = match(left["payload"].to_numpy(), right["payload"].to_numpy()) & (a[:, None] != b)
            if matches.any():
                to_left, to_right = _forest(matches, a, b)
                links = matches @ right["weight"].to_numpy()
                n = np.concatenate([links, np.zeros(len(b), links.dtype)])
                out = pd.DataFrame({"id": np.concatenate([a, b]), "other": np.concatenate([to_left, to_right]), "links": n})
                yield out[(out["links"] > 0) | (out["id"] != out["other"])]

    return (placed.repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(compare, "id bigint, other bigint, links bigint"))


def near_leader(sketches: DataFrame, close: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """sketches: ``group``, ``id`` and ``payload``, a row for each group that an
    id is in. Adds ``leader``, the group's smallest id, and ``near``: whether
    ``close`` finds the row near the leader. Rows alone in their group are left
    out. A large group of copies is thereby linked in one pass."""
    leaders = (sketches.groupBy("group").agg(F.count("*").alias("n"), F.min_by("payload", "id").alias("lead"),
                                             F.min("id").alias("leader")).where("n > 1").drop("n"))

    @F.pandas_udf("boolean")
    def near(payload: pd.Series, lead: pd.Series) -> pd.Series:
        return pd.Series(close(payload.to_numpy(), lead.to_numpy()) if len(payload) else [], dtype=bool)

    return sketches.join(leaders, "group").withColumn("near", near("payload", "lead")).drop("lead")


def candidate_edges(sketches: DataFrame, close: Callable[[np.ndarray, np.ndarray], np.ndarray], match: Match) -> DataFrame:
    """Edges ``id``-``other`` that connect all ids whose sketches match in a
    common group. Rows near their group's leader are tied to it; only the others
    are compared with the whole group."""
    tagged = near_leader(sketches, close)
    stars = tagged.where("near and id != leader").select("id", F.col("leader").alias("other"))
    rest = compare_in_groups(tagged.select("group", "id", F.lit(1).alias("weight"), (~F.col("near")).alias("asks"),
                                           "payload"), match)
    return stars.union(rest.select("id", "other")).distinct()
