"""Exact ranks and lower medians without a global single-task window.

``count_below`` gives, for every distinct value of a histogram (value,
weight), the total weight of smaller values. Values are split into
contiguous ranges at approximate quantiles of the distinct values; one
small table of range totals gives each range's offset and a window within
each range finishes the count. Because the histogram holds one row per
distinct value, a value shared by a third of all rows is still one row.

``lower_median`` reads the lower median (the value at rank ceil(n/2)) of
each group from a (group, value, count) histogram; histograms of whole-day
gaps are bounded by the number of distinct day counts, so the window per
group stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.session import checkpoint_root


def count_below(hist: DataFrame, value: str, weight: str, ranges: int = 64) -> DataFrame:
    """hist: one row per distinct ``value`` with its ``weight``. Adds ``below``:
    the total weight of rows with a smaller value."""
    checkpoint_root(hist.sparkSession)
    hist = hist.checkpoint(eager=True)
    probs = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(b for b in hist.approxQuantile(value, probs, 0.001) if b is not None))
    rng = F.lit(0)
    for b in bounds:
        rng = rng + (F.col(value) > F.lit(b)).cast("int")
    tagged = hist.withColumn("_range", rng)
    totals = tagged.groupBy("_range").agg(F.sum(weight).alias("_w"))
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_w").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).select("_range", "_offset")
    inside = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.join(F.broadcast(offsets), "_range")
            .withColumn("below", F.col("_offset") + F.coalesce(F.sum(weight).over(inside), F.lit(0)))
            .drop("_range", "_offset"))


def lower_median(hist: DataFrame, group: list[str], value: str, count: str) -> DataFrame:
    """One row per group: ``median`` = value at rank ceil(n/2) ascending and
    ``n`` = total count."""
    w_group = Window.partitionBy(*group)
    w_run = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (hist.withColumn("_n", F.sum(count).over(w_group))
              .withColumn("_cum", F.sum(count).over(w_run)))
    return (ranked.filter(F.col("_cum") >= F.ceil(F.col("_n") / 2))
            .groupBy(*group).agg(F.min(value).alias("median"), F.first("_n").alias("n")))
