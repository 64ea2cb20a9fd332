"""Per-customer churn profiles: subscription status, last cancellation and
pause, and the order-class rollups, for the customers of one region.

Every input except the subscription status is already one row per
customer, so the profile is a chain of key joins on customer id; the only
fan-out is one row per subscription, as in the status view.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.functions.calendar import day_text
from subsight.operators.orders import order_class_rollups_by_status, order_class_rollups_charged
from subsight.operators.subscriptions import (
    last_cancellation_by_customer, last_pause_by_customer, reporting_status, subscription_status_view,
)
from subsight.params import PRICE_SPLIT, TAG_CUTOVER
from subsight.sources.tables import Tables


def _region_customers(t: Tables, region: str) -> DataFrame:
    return (t.shopper.filter(F.col("region") == F.lit(region))
            .select(F.col("id").alias("customer_id"), "email", "createdat"))


def churn_profile_charged(t: Tables, region: str = "US", cutover: datetime = TAG_CUTOVER,
                          split: int = PRICE_SPLIT) -> DataFrame:
    """Customers of a region with no trial and at least one renewal among
    their successfully charged orders, one row per subscription (customers
    without a subscription keep one row with NULL status)."""
    rollups = order_class_rollups_charged(t, cutover, split).filter(
        F.col("num_trial_orders").isNull() & (F.col("num_renewal_orders") >= 1))
    status = subscription_status_view(t).select("customer_id", "subscription_status")
    rows = (_region_customers(t, region).join(rollups, "customer_id")
            .join(status, "customer_id", "left")
            .join(last_cancellation_by_customer(t), "customer_id", "left")
            .join(last_pause_by_customer(t), "customer_id", "left"))
    return rows.select(
        "customer_id", day_text(F.col("createdat")).alias("start_date"), "email", "subscription_status",
        "last_cancellation_date", "last_pause_date",
        "last_otp_order", "num_otp_orders", "total_otp_spend",
        "last_trial_order", "num_trial_orders", "total_trial_spend",
        "last_renewal_order", "num_renewal_orders", "total_renewal_spend",
        "last_order", "num_orders", "total_spend")


def churn_profile_by_status(t: Tables, region: str = "US", cutover: datetime = TAG_CUTOVER,
                            split: int = PRICE_SPLIT) -> DataFrame:
    """Customers of a region with exactly one trial among their good-status
    orders, with last-charge dates per class, one row per subscription;
    a customer without subscription shows as ACTIVE. Sorted by customer id."""
    rollups = order_class_rollups_by_status(t, cutover, split).filter(F.col("num_trial_orders") == 1)
    subs = t.subscription.select(F.col("customerid").alias("customer_id"), "status")
    rows = (_region_customers(t, region).join(rollups, "customer_id")
            .join(subs, "customer_id", "left")
            .join(last_cancellation_by_customer(t), "customer_id", "left")
            .join(last_pause_by_customer(t), "customer_id", "left"))
    return rows.select(
        "customer_id", "email", "createdat", reporting_status(F.col("status")).alias("subscription_status"),
        "last_cancellation_date", "last_pause_date",
        "num_otp_orders", "total_otp_spend", "last_otp_order",
        "num_trial_orders", "total_trial_spend", "last_trial_order", "last_trial_charge",
        "num_renewal_orders", "total_renewal_spend", "last_renewal_order", "last_renewal_charge",
        "num_orders", "total_spend", "last_order", "last_charge").orderBy("customer_id")
