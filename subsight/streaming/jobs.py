"""Streaming jobs: hourly charged revenue, daily cancellations and running
credit balances, each exactly-once across restarts.

No watermark is set: the contract of these streams is to count every row,
however late. Dedup state therefore keeps every id seen, which the RocksDB
state store holds on executor disk and checkpoints to the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.functions.money import to_major
from subsight.sources.tables import read_table
from subsight.streaming.common import locations, read_stream, run_update_stream


def charge_stream_hourly_revenue(spark: SparkSession, root: str, output: str | None = None,
                                 checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly count and amount of SUCCESS charges per order region, each
    charge id counted once under its earliest createdat.

    The stream keeps one row per charge id. The hourly table is made from these
    rows and the orders known by then, so a charge that comes before its order
    is counted as soon as the order is there; it replaces ``<sink>/hourly``."""
    sink, ckpt = locations(spark, "charges_by_id", root, output, checkpoint)
    per_id = (read_stream(spark, root, "charge", max_files_per_trigger)
              .filter(F.col("status") == "SUCCESS")
              .groupBy("id").agg(F.min(F.struct("createdat", "orderid")).alias("e"))
              .select("id", F.col("e.createdat").alias("createdat"), F.col("e.orderid").alias("orderid")))
    charges = run_update_stream(per_id, sink, ["id"], ckpt, "charge_stream_hourly_revenue")
    orders = read_table(spark, root, "shop_order").select(F.col("id").alias("orderid"), "region", "grandtotalprice")
    hourly = (charges.join(orders, "orderid")
              .groupBy(F.date_format("createdat", "yyyy-MM-dd HH:00").alias("hour"), "region")
              .agg(F.count(F.lit(1)).alias("charges"),
                   to_major(F.coalesce(F.sum("grandtotalprice"), F.lit(0))).alias("net_amount")))
    hourly.write.mode("overwrite").parquet(f"{sink}/hourly")
    return spark.read.parquet(f"{sink}/hourly")


def cancellation_stream_daily(spark: SparkSession, root: str, output: str | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily cancellations by who cancelled, each cancellation id counted
    once under its earliest createdat.

    The stream keeps one row per cancellation id (earliest createdat and the
    canceller on that row); the daily counts are an aggregate over that
    keyed table, so a late row with an earlier time moves the id to its day."""
    sink, ckpt = locations(spark, "cancellation_stream_daily", root, output, checkpoint)
    who = F.lower(F.regexp_replace(F.col("usertype"), r"(?U)^\s+|\s+$", ""))
    who = F.when(who.isNull() | (who == ""), F.lit("unknown")).otherwise(who)
    per_id = (read_stream(spark, root, "cancellation", max_files_per_trigger)
              .select("id", F.struct("createdat", who.alias("who")).alias("e"))
              .groupBy("id").agg(F.min("e").alias("e"))
              .select("id", F.col("e.createdat").alias("createdat"), F.col("e.who").alias("who")))
    current = run_update_stream(per_id, sink, ["id"], ckpt, "cancellation_stream_daily")
    return (current.groupBy(F.date_format("createdat", "yyyy-MM-dd").alias("day"), "who")
            .agg(F.count(F.lit(1)).alias("cancellations")))


def credit_balance_stream(spark: SparkSession, root: str, output: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running ledger balance per customer, each ledger id counted once,
    upserted into a table keyed by customer."""
    sink, ckpt = locations(spark, "credit_balance_stream", root, output, checkpoint)
    v = F.col("valueadded")
    agg = (read_stream(spark, root, "credit_log", max_files_per_trigger)
           .filter(F.col("customerid").isNotNull())
           .select("id", "customerid", "valueadded", "createdat")
           .dropDuplicates(["id"])
           .groupBy(F.col("customerid").alias("customer_id"))
           .agg(F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0)).alias("granted"),
                F.coalesce(-F.sum(F.when(v < 0, v)), F.lit(0)).alias("used"),
                F.count(F.lit(1)).alias("entries"), F.max("createdat").alias("last_entry_at")))
    current = run_update_stream(agg, sink, ["customer_id"], ckpt, "credit_balance_stream")
    return current.select("customer_id", "granted", "used", (F.col("granted") - F.col("used")).alias("balance"),
                          "entries", "last_entry_at")
