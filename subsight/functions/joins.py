"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_keeping_null_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi join on ``keys`` where NULL matches NULL (``<=>``), for joining
    aggregates whose NULL group is a group of its own. Key columns appear
    once, taken from the left side (from the right for rows only it has)."""
    r = right.select(*[right[c].alias(f"_r_{c}") if c in keys else right[c] for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    from pyspark.sql import functions as F
    key_cols = [F.coalesce(left[k], r[f"_r_{k}"]).alias(k) if how in ("full", "outer", "right") else left[k]
                for k in keys]
    others = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    return joined.select(*key_cols, *others)
