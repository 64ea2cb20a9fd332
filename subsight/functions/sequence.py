"""Predecessor and running totals of each row within a key, in a total
order, without putting a whole key into one task.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task; when one customer holds a large share of all orders that task holds
that share. Here the rows are range-partitioned on (key, order columns)
instead, which splits a hot key over several partitions. The lag is taken
within each (range partition, key) group, which is bounded by the partition
size. Only the first row of a partition can have its predecessor in an
earlier partition, and that predecessor is the last row of the nearest
non-empty earlier partition when it has the same key, so a table with one
row per partition closes the gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.session import checkpoint_root

PID = "_range_pid"


def with_predecessor(df: DataFrame, key: str, order: list[str], carry: list[str],
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for every column c in ``order`` + ``carry``: the values
    of the preceding row of the same ``key`` in ``order`` order (NULL for the
    first row of a key). ``order`` must make rows of a key unique."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [key, *order, *carry]
    ranged = (df.select(*cols).repartitionByRange(n, key, *order)
              .withColumn(PID, F.spark_partition_id())
              .checkpoint(eager=True))
    within = Window.partitionBy(PID, key).orderBy(*order)
    prev = [F.lag(c).over(within).alias(f"prev_{c}") for c in [*order, *carry]]
    first = F.row_number().over(within) == 1
    rows = ranged.select(*cols, PID, first.alias("_first"), *prev)

    # Last row of every non-empty partition, and the partition that follows it.
    last = (ranged.groupBy(PID)
            .agg(F.max_by(F.struct(*cols), F.struct(key, *order)).alias("_last"))
            .withColumn("_next_pid", F.lead(PID).over(Window.orderBy(PID)))
            .select(F.col("_next_pid").alias(PID),
                    *[F.col(f"_last.{c}").alias(f"_b_{c}") for c in cols]))
    fixed = (rows.filter(F.col("_first"))
             .join(F.broadcast(last), PID, "left")
             .withColumn("_same", F.col(f"_b_{key}") == F.col(key)))
    fixed = fixed.select(*cols, *[F.when(F.col("_same"), F.col(f"_b_{c}")).alias(f"prev_{c}")
                                  for c in [*order, *carry]])
    rest = rows.filter(~F.col("_first")).select(*cols, *[f"prev_{c}" for c in [*order, *carry]])
    return rest.unionByName(fixed)


def running_totals(df: DataFrame, key: str, order: list[str], values: list[str],
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``cum_<v>`` for every column v in ``values``: the sum of v over the
    rows of the same ``key`` up to and including this row in ``order`` order.
    Rows that tie on (key, order) land in one partition, but their relative
    order is arbitrary, so give tied rows zero values where that matters.

    Rows are range-partitioned on (key, order) as in ``with_predecessor``.
    A key can continue from earlier partitions only at the start of a
    partition, so its carried total is read from a table of one row per
    partition: the last key of that partition and its running total there."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, key, *order)
              .withColumn(PID, F.spark_partition_id())
              .checkpoint(eager=True))
    within = Window.partitionBy(PID, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = ranged.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"_run_{v}") for v in values])

    # Per non-empty partition: its first and last key and the last key's total in it.
    per_part = ranged.groupBy(PID).agg(F.min(key).alias("_first_key"), F.max(key).alias("_last_key"))
    tail = (ranged.join(F.broadcast(per_part), PID)
            .filter(F.col(key) == F.col("_last_key"))
            .groupBy(PID, "_first_key", "_last_key")
            .agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(f"_tail_{v}") for v in values]))
    # Total of a key over all partitions up to p, for the key that ends partition p.
    same_key = Window.partitionBy("_last_key").orderBy(PID).rowsBetween(Window.unboundedPreceding, 0)
    by_pid = Window.orderBy(PID)
    carried = tail.select(PID, "_first_key", "_last_key",
                          *[F.sum(f"_tail_{v}").over(same_key).alias(f"_upto_{v}") for v in values])
    carried = carried.select(
        PID, "_first_key",
        (F.lag("_last_key").over(by_pid) == F.col("_first_key")).alias("_continues"),
        *[F.lag(f"_upto_{v}").over(by_pid).alias(f"_carry_{v}") for v in values])
    offsets = carried.select(PID, "_first_key", *[
        F.when(F.col("_continues"), F.col(f"_carry_{v}")).otherwise(F.lit(0)).alias(f"_carry_{v}")
        for v in values])
    out = rows.join(F.broadcast(offsets), PID)
    first = F.col(key) == F.col("_first_key")
    return out.select(*df.columns, *[
        (F.col(f"_run_{v}") + F.when(first, F.col(f"_carry_{v}")).otherwise(F.lit(0))).alias(f"cum_{v}")
        for v in values])


def running_totals_at(df: DataFrame, wanted: Column, key: str, slot: str, order: list[str], values: list[str],
                      num_partitions: int | None = None) -> DataFrame:
    """The rows where ``wanted`` holds, with ``cum_<v>`` as in ``running_totals``.

    For a few wanted rows among many this is cheaper: all rows are shuffled once, by
    key and slot. ``slot`` is a whole number, never NULL, that grows with ``order`` (a month, say), so
    a hot key is split by it. Then only wanted rows and one total per slot go on."""
    if num_partitions:
        df = df.repartition(num_partitions, key, slot)
    within = Window.partitionBy(key, slot).orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    rows = df.select("*", F.lead(F.lit(True)).over(within).isNull().alias("_last"),
                     *[F.coalesce(F.sum(v).over(so_far), F.lit(0)).alias(f"_run_{v}") for v in values])
    few = rows.select(*df.columns, wanted.alias("_wanted"), "_last", *[f"_run_{v}" for v in values]).filter("_wanted or _last")
    earlier = Window.partitionBy(key).orderBy(slot).rangeBetween(Window.unboundedPreceding, -1)
    return few.select(*df.columns, "_wanted", *[
        (F.col(f"_run_{v}") + F.coalesce(F.sum(F.when(F.col("_last"), F.col(f"_run_{v}"))).over(earlier), F.lit(0))).alias(f"cum_{v}")
        for v in values]).filter("_wanted").drop("_wanted")
