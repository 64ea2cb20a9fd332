"""Reading the document and vector tables, and the split into training and
held-out rows that every trained model here shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents that no model may learn from: those whose
    crc32 of the id as text is divisible by ``folds``. A null id is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True))


def sampled(doc_id: Column, share: Column, seed: int = 7) -> Column:
    """True for about ``share`` of all ids, always the same ones."""
    buckets = 1 << 20
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(buckets)) < share * buckets


def finite_vector(vector: Column) -> Column:
    """True for a vector that is not null and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                      F.lit(False))
