"""Reproducible shuffling of rows into shards.

Rows are numbered in the order of their ids. A Feistel network permutes the
numbers: it is a bijection of a power of four, and a result beyond the number of
rows is permuted again until it falls within ("cycle walking"). Shard and slot of
any row follow from its number alone, and the row of any slot from the inverse,
without storing or sorting a shuffled order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.session import checkpoint_root

ROUNDS = 6
_ROW_BITS = 33  # monotonically_increasing_id: partition above, row within it below


@dataclass(frozen=True)
class RowShuffle:
    """A permutation of the numbers 0 to ``rows`` - 1, chosen by ``seed``."""
    rows: int
    seed: int = 0

    def _walk(self, numbers: np.ndarray, step: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        out = step(np.asarray(numbers).astype(np.uint64))
        while (outside := out >= self.rows).any():
            out[outside] = step(out[outside])
        return out.astype(np.int64)

    def _mixed(self, half: np.ndarray, turn: int) -> np.ndarray:
        key = (self.seed * ROUNDS + turn + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1
        x = (half + np.uint64(key)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return (x ^ (x >> np.uint64(32))) & np.uint64((1 << self._half_bits) - 1)

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.rows - 1).bit_length() + 1) // 2)

    def _forward(self, x: np.ndarray) -> np.ndarray:
        bits = np.uint64(self._half_bits)
        left, right = x >> bits, x & np.uint64((1 << self._half_bits) - 1)
        for turn in range(ROUNDS):
            left, right = right, left ^ self._mixed(right, turn)
        return left << bits | right

    def _backward(self, x: np.ndarray) -> np.ndarray:
        bits = np.uint64(self._half_bits)
        left, right = x >> bits, x & np.uint64((1 << self._half_bits) - 1)
        for turn in reversed(range(ROUNDS)):
            left, right = right ^ self._mixed(left, turn), left
        return left << bits | right

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Places of the given rows in the shuffled order."""
        return self._walk(row_numbers, self._forward)

    def row_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Rows at the given places of the shuffled order."""
        return self._walk(positions, self._backward)


def shuffle_into_shards(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Adds ``row_number`` (from 0, in the order of ``order``), ``shard`` and
    ``slot`` (from 0, without gaps) in place of columns of these names. Shards
    differ by one row at most, and the same rows and seed always give the same
    shards. Nulls come first; rows that are equal in ``order`` are numbered in
    any order, so pass columns that tell different rows apart."""
    checkpoint_root(df.sparkSession)
    kept = [c for c in df.columns if c not in ("row_number", "shard", "slot") or c in order]
    by = [*order, "_read"]  # the place in the input splits a value that very many rows share
    ranged = (df.select(*kept).withColumn("_read", F.monotonically_increasing_id())
              .repartitionByRange(*by).sortWithinPartitions(*by).drop("_read")
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    sizes = ranged.groupBy(F.shiftright("_at", _ROW_BITS).alias("part")).count().collect()
    counts = np.zeros(1 + max((r["part"] for r in sizes), default=0), np.int64)
    for row in sizes:
        counts[row["part"]] = row["count"]
    first = np.cumsum(counts) - counts
    shuffle = RowShuffle(int(counts.sum()), seed)

    @F.pandas_udf("row_number long, shard int, slot long")
    def place(at: pd.Series) -> pd.DataFrame:
        at = at.to_numpy()
        number = first[at >> _ROW_BITS] + (at & (1 << _ROW_BITS) - 1)
        position = shuffle.positions(number)
        return pd.DataFrame({"row_number": number, "shard": position % shards, "slot": position // shards})

    return ranged.withColumn("_place", place("_at")).select(
        *[c for c in kept if c not in ("row_number", "shard", "slot")], "_place.*")
