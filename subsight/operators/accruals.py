"""Prepaid orders spread over the months that they pay for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.calendar import month_index, month_label
from subsight.functions.predicates import tag_contains
from subsight.operators.analytics import paid_orders
from subsight.params import PLAN_MONTHS
from subsight.sources.tables import Tables


def revenue_recognition_by_month(t: Tables) -> DataFrame:
    """Per region and month, in minor units: revenue billed by paid orders, the part
    of all revenue that the month has earned, and what is billed but still to be earned.

    An order is earned in even parts from its own month on, the last part taking the
    remainder; one-time packs and trials are earned at once. Orders of one region, month
    and length are added up first, so the spreading works on a few rows at any scale."""
    at_once = F.coalesce(tag_contains("otp", case_sensitive=False) | tag_contains("trial", case_sensitive=False), F.lit(False))
    months = F.lit(1)
    for plan, n in PLAN_MONTHS.items():
        months = F.when(F.col("planid") == plan, n).otherwise(months)
    price = F.coalesce("grandtotalprice", F.lit(0))
    orders = paid_orders(t).select("region", month_index(F.col("createdat")).alias("month"), price.alias("price"),
                                   F.when(at_once, 1).otherwise(months).alias("n"))
    part = ((F.col("price") - F.pmod("price", "n")) / F.col("n")).cast("long")  # rounded down
    billed = orders.groupBy("region", "month", "n").agg(F.sum("price").alias("billed"), F.sum(part).alias("part")).checkpoint()
    first, last = billed.agg(F.min("month"), F.max(F.col("month") + F.col("n") - 1)).first()

    nothing = F.lit(0).cast("long")
    step = billed.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("step"))
    is_last = F.col("step") == F.col("n") - 1
    rows = step.select("region", (F.col("month") + F.col("step")).alias("month"), F.when(F.col("step") == 0, F.col("billed")).otherwise(nothing).alias("billed"),
                       F.when(is_last, F.col("billed") - F.col("part") * F.col("step")).otherwise(F.col("part")).alias("earned"))
    if first is not None:
        rows = rows.union(billed.select("region").distinct().select(
            "region", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("month"), nothing, nothing))
    so_far = Window.partitionBy("region").orderBy("month")  # a row for each month
    return (rows.groupBy("region", "month").agg(F.sum("billed").alias("billed"), F.sum("earned").alias("earned"))
            .select(month_label(F.col("month")).alias("month"), "region", "billed", "earned",
                    F.sum(F.col("billed") - F.col("earned")).over(so_far).alias("deferred")))
