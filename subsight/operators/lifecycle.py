"""Subscription lifecycle analytics: new subscriptions by plan, monthly
churn, renewals due, survival curves, plan transitions, pause-to-cancel
conversion and subscription/order reconciliation."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from subsight.functions.calendar import as_timestamp, month_index, month_label, month_text, ts_lit
from subsight.functions.joins import join_keeping_null_keys
from subsight.functions.ranking import lower_median
from subsight.functions.sequence import with_predecessor
from subsight.operators.analytics import whole_days
from subsight.params import RENEWABLE_SUBSCRIPTION_STATUSES
from subsight.sources.tables import Tables


def distinct_subscriptions(t: Tables) -> DataFrame:
    return t.subscription.dropDuplicates(["id"])


def first_cancellation(t: Tables) -> DataFrame:
    """Earliest cancellation time per subscription id."""
    return (t.cancellation.groupBy(F.col("customersubscriptionid").alias("id"))
            .agg(F.min("createdat").alias("cancelled_at")))


def new_subscriptions_by_plan_month(t: Tables) -> DataFrame:
    """New subscriptions per creation month and plan title, with how many are
    cancelled now and how many have any cancellation."""
    plans = t.catalog_plan.select(F.col("id").alias("planid"), "title")
    cancelled = t.cancellation.select(F.col("customersubscriptionid").alias("id")).distinct().withColumn("has_c", F.lit(True))
    rows = (distinct_subscriptions(t).join(plans, "planid", "left").join(cancelled, "id", "left")
            .withColumn("title", F.coalesce(F.col("title"), F.lit("Unknown"))))
    return (rows.groupBy(month_text(F.col("createdat")).alias("month"), "title")
            .agg(F.count(F.lit(1)).alias("subscriptions"), F.count_distinct("customerid").alias("customers"),
                 F.count(F.when(F.col("status") == "CANCELLED", F.lit(1))).alias("cancelled_now"),
                 F.count(F.when(F.col("has_c"), F.lit(1))).alias("with_cancellation")))


def monthly_churn_by_region(t: Tables) -> DataFrame:
    """Monthly cancellations per subscription region against the
    subscriptions open at the start of the month.

    A subscription is open in months c+1 .. x (creation month c, first
    cancellation month x, open-ended without cancellation), so the open
    count is a running sum of +1/-1 events per region over the month range;
    no subscription is joined to every month."""
    subs = distinct_subscriptions(t).select("id", "region", month_index(F.col("createdat")).alias("c"))
    canc = first_cancellation(t).select("id", month_index(F.col("cancelled_at")).alias("x"))
    rows = subs.join(canc, "id", "left")
    # Cancelled in (or before) its creation month: never open at a month start.
    ever_open = rows.filter(F.col("x").isNull() | (F.col("x") >= F.col("c") + 1))
    opens = ever_open.select("region", (F.col("c") + 1).alias("m"), F.lit(1).alias("d"))
    closes = (ever_open.filter(F.col("x").isNotNull())
              .select("region", (F.col("x") + 1).alias("m"), F.lit(-1).alias("d")))
    delta = opens.unionByName(closes).groupBy("region", "m").agg(F.sum("d").alias("d"))
    cancels = (rows.filter(F.col("x").isNotNull()).groupBy("region", F.col("x").alias("m"))
               .agg(F.count(F.lit(1)).alias("cancelled")))
    regions = (subs.groupBy("region").agg(F.min("c").alias("lo"), F.max("c").alias("hi"))
               .withColumn("lo", F.min("lo").over(Window.partitionBy()))
               .withColumn("hi", F.max("hi").over(Window.partitionBy())))
    # Every event month is after some creation month, so none falls before
    # the first month of the spine.
    spine = regions.select("region", F.explode(F.sequence("lo", "hi")).alias("m"))
    running = Window.partitionBy("region").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    out = (join_keeping_null_keys(join_keeping_null_keys(spine, delta, ["region", "m"], "left"),
                                  cancels, ["region", "m"], "left")
           .withColumn("open_at_start", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(running).cast("bigint"))
           .withColumn("cancelled", F.coalesce(F.col("cancelled"), F.lit(0)))
           .filter((F.col("open_at_start") > 0) | (F.col("cancelled") > 0)))
    return out.select(month_label(F.col("m")).alias("month"), "region", "open_at_start", "cancelled",
                      F.when(F.col("open_at_start") > 0, F.col("cancelled") / F.col("open_at_start")).alias("churn_rate"))


def renewals_due(t: Tables, as_of: datetime | date | str = "2024-06-15", horizon_days: int = 30) -> DataFrame:
    """Live subscriptions whose renewal is due before as_of + horizon (or is
    already overdue), with the customer's e-mail."""
    at = as_timestamp(as_of)
    subs = (distinct_subscriptions(t)
            .filter(F.col("status").isin(*RENEWABLE_SUBSCRIPTION_STATUSES) & F.col("nextrenewal").isNotNull()
                    & (F.col("nextrenewal") < ts_lit(at + timedelta(days=horizon_days)))))
    shoppers = t.shopper.select(F.col("id").alias("customerid"), "email")
    return (subs.join(shoppers, "customerid", "left")
            .select(F.col("id").alias("subscription_id"), F.col("customerid").alias("customer_id"), "email", "planid",
                    "status", "nextrenewal", (F.col("nextrenewal") < ts_lit(at)).alias("overdue"),
                    F.datediff(F.to_date("nextrenewal"), F.lit(at.date())).alias("days_until")))


def subscription_survival_by_plan(t: Tables, as_of: datetime | date | str = "2024-06-15",
                                  steps: int = 24) -> DataFrame:
    """Kaplan-Meier share of subscriptions still running after each 30-day
    step, per plan; cancellations after as_of are censored."""
    at = ts_lit(as_timestamp(as_of))
    subs = distinct_subscriptions(t).filter(F.col("createdat") <= at).select("id", "planid", "createdat")
    ends = first_cancellation(t).filter(F.col("cancelled_at") <= at)
    rows = subs.join(ends, "id", "left")
    stop = F.coalesce(F.col("cancelled_at"), at)
    dur = F.greatest(F.lit(0), whole_days(stop, F.col("createdat")))
    b = F.least(F.floor(dur / 30), F.lit(steps)).cast("int")
    hist = (rows.groupBy("planid", b.alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("cancelled_at").alias("e")))
    plans = hist.select("planid").distinct()
    spine = plans.select("planid", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("b"))
    full = join_keeping_null_keys(spine, hist, ["planid", "b"], "left").fillna(0, ["n", "e"])
    from_top = Window.partitionBy("planid").orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, 0)
    curve = full.withColumn("at_risk", F.sum("n").over(from_top)).filter(F.col("b") < steps)
    factor = F.when(F.col("at_risk") > 0, 1 - F.col("e") / F.col("at_risk")).otherwise(F.lit(1.0))
    upto = Window.partitionBy("planid").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    curve = curve.withColumn("_f", F.collect_list(factor).over(upto))
    return curve.select("planid", (F.col("b") + 1).alias("month_step"), "at_risk", F.col("e").alias("ended"),
                        F.aggregate("_f", F.lit(1.0), lambda acc, x: acc * x).alias("survival"))


def plan_transitions(t: Tables) -> DataFrame:
    """Counts of consecutive subscription pairs of a customer by previous and
    next plan, with the customers involved and the lower-median gap in days.
    Consecutive pairs come from ``with_predecessor``, which does not put a
    customer with very many subscriptions into one task."""
    subs = (distinct_subscriptions(t).filter(F.col("customerid").isNotNull() & F.col("createdat").isNotNull())
            .select("customerid", "createdat", "id", "planid"))
    seq = with_predecessor(subs, "customerid", ["createdat", "id"], ["planid"])
    pairs = (seq.filter(F.col("prev_id").isNotNull())
             .select(F.col("prev_planid").alias("from_planid"), F.col("planid").alias("to_planid"), "customerid",
                     whole_days(F.col("createdat"), F.col("prev_createdat")).alias("gap")))
    keys = ["from_planid", "to_planid"]
    counts = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("transitions"),
                                      F.count_distinct("customerid").alias("customers"))
    hist = pairs.groupBy(*keys, "gap").agg(F.count(F.lit(1)).alias("c"))
    med = lower_median(hist, keys, "gap", "c").select(*keys, F.col("median").alias("median_gap_days"))
    return join_keeping_null_keys(counts, med, keys, "left").select(*keys, "transitions", "customers",
                                                                   "median_gap_days")


def pause_then_cancel_rate(t: Tables, days: int = 90) -> DataFrame:
    """Per plan: paused subscriptions and how many were cancelled within 90
    days of their first pause."""
    first_pause = (t.pause_log.groupBy(F.col("customersubscriptionid").alias("id"))
                   .agg(F.min("createdat").alias("first_pause")))
    canc = t.cancellation.select(F.col("customersubscriptionid").alias("id"), F.col("createdat").alias("c_at"))
    converted = (first_pause.join(canc, "id")
                 .filter((F.col("c_at") >= F.col("first_pause"))
                         & (F.col("c_at") <= F.col("first_pause") + F.expr(f"INTERVAL {days} DAYS")))
                 .select("id").distinct().withColumn("conv", F.lit(True)))
    plans = distinct_subscriptions(t).select("id", "planid")
    rows = first_pause.join(plans, "id").join(converted, "id", "left")
    out = rows.groupBy("planid").agg(F.count(F.lit(1)).alias("paused"),
                                     F.count(F.when(F.col("conv"), F.lit(1))).alias("cancelled_90d"))
    return out.withColumn("rate", F.round(F.col("cancelled_90d").cast(DecimalType(20, 0)) / F.col("paused"), 4)
                          .cast(DecimalType(9, 4)))


def subscription_order_reconciliation(t: Tables) -> DataFrame:
    """Subscriptions whose starting order is missing, belongs to another
    customer or was never successfully charged (first problem found)."""
    subs = distinct_subscriptions(t).select(F.col("id").alias("subscription_id"), F.col("customerid").alias("customer_id"),
                                            F.col("orderid").alias("order_id"), "status")
    orders = t.shop_order.select(F.col("id").alias("order_id")).distinct().withColumn("has_order", F.lit(True))
    links = (t.order_customer.filter(F.col("customerid").isNotNull())
             .select(F.col("orderid").alias("order_id"), F.col("customerid").alias("customer_id")).distinct()
             .withColumn("own_link", F.lit(True)))
    paid = (t.charge.filter(F.col("status") == "SUCCESS").select(F.col("orderid").alias("order_id")).distinct()
            .withColumn("paid", F.lit(True)))
    rows = (subs.join(orders, "order_id", "left").join(links, ["order_id", "customer_id"], "left")
            .join(paid, "order_id", "left"))
    problem = (F.when(F.col("order_id").isNull() | F.col("has_order").isNull(), "no_order")
               .when(F.col("own_link").isNull(), "other_customer")
               .when(F.col("paid").isNull(), "unpaid"))
    return (rows.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("subscription_id", "customer_id", "order_id", "status", "problem"))
