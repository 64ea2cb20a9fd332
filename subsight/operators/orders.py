"""Order and charge operators: paid order-charge rows, revenue, order-class
rollups used by the churn profiles."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.functions.calendar import as_date, in_days
from subsight.functions.money import to_major
from subsight.functions.predicates import good_order, successful_charge, tag_contains
from subsight.params import EXCLUDED_PROFILE_ORDER_STATUSES, PRICE_SPLIT, TAG_CUTOVER
from subsight.sources.tables import Tables


def successful_charges(t: Tables, *cols: str) -> DataFrame:
    """Charges with status exactly SUCCESS, projected to ``cols``."""
    return t.charge.filter(successful_charge()).select(*cols)


def good_orders(t: Tables, *cols: str, status_set: str = "five") -> DataFrame:
    return t.shop_order.filter(good_order(status_set=status_set)).select(*cols)


def good_order_charges(t: Tables, status_set: str = "five") -> DataFrame:
    """Order-charge rows that count as paid: a good order status (five- or
    three-value set) joined to each of its SUCCESS charges. Repeated rows
    multiply; an order charged twice gives two rows."""
    o = good_orders(t, F.col("id").alias("order_id"), F.col("status").alias("order_status"),
                    "grandtotalprice", "creditdeductions", "discountdeductions", "region",
                    status_set=status_set)
    c = successful_charges(t, F.col("id").alias("charge_id"), F.col("orderid").alias("order_id"),
                           F.col("createdat").alias("charge_created"))
    return o.join(c, "order_id").select(
        "order_id", "charge_id", "order_status", "charge_created", "grandtotalprice",
        "creditdeductions", "discountdeductions", "region")


def revenue_between(t: Tables, from_day: date | str, to_day: date | str) -> DataFrame:
    """Order revenue over an inclusive range of UTC days (any status); exactly
    one row, 0.00 when nothing qualifies."""
    first, last = as_date(from_day), as_date(to_day)
    total = (t.shop_order.filter(in_days(F.col("createdat"), first, last))
             .agg(F.sum("grandtotalprice").alias("s")))
    return total.select(
        F.lit(first.isoformat()).alias("start_date"),
        F.lit(last.isoformat()).alias("end_date"),
        to_major(F.coalesce(F.col("s"), F.lit(0))).alias("total_revenue"))


def revenue_to_date(t: Tables, as_of: date | str) -> DataFrame:
    """Revenue from 1 January of the as-of year to the day before as-of."""
    as_of = as_date(as_of)
    return revenue_between(t, date(as_of.year, 1, 1), as_of - timedelta(days=1))


def _class_aggs(prefix: str, cond: Column, last_order_col: str | None,
                last_charge_col: str | None) -> list[Column]:
    price = F.col("grandtotalprice")
    n = F.count(F.when(cond, F.lit(1)))
    out = [F.when(n > 0, n).alias(f"num_{prefix}orders"),
           F.sum(F.when(cond, price)).alias(f"total_{prefix}spend")]
    if last_order_col:
        out.append(F.max(F.when(cond, F.col(last_order_col))).alias(f"last_{prefix}order"))
    if last_charge_col:
        out.append(F.max(F.when(cond, F.col(last_charge_col))).alias(f"last_{prefix}charge"))
    return out


def _customer_order_rows(t: Tables, orders: DataFrame, charges: DataFrame, how: str) -> DataFrame:
    links = t.order_customer.select(F.col("orderid").alias("order_id"), F.col("customerid").alias("customer_id"))
    return links.join(orders, "order_id").join(charges, "order_id", how)


def _known_customers(t: Tables, rolled: DataFrame) -> DataFrame:
    # Shopper ids are unique, so the semi join equals the inner join of the
    # per-order rows with shopper; joining after the per-customer aggregate
    # keeps a very large account from skewing the join.
    return rolled.join(t.shopper.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")


def order_class_rollups_charged(t: Tables, cutover: datetime = TAG_CUTOVER,
                                split: int = PRICE_SPLIT) -> DataFrame:
    """Per customer count, spend and latest date of OTP, trial, renewal and all
    orders, one row per successful charge of the order.

    Classes overlap and are tested with case-sensitive tag substrings; before
    the tag cut-over the order price decides trial (< split) and renewal
    (> split). Counts are NULL, not 0, for a class without rows. Latest dates
    are charge dates except the trial one, which is the order date.
    """
    price, created = F.col("grandtotalprice"), F.col("createdat")
    otp, trial, renewal = tag_contains("otp"), tag_contains("trial"), tag_contains("renewal")
    before = created < F.lit(cutover)
    is_trial = trial | ((price < split) & before)
    is_renewal = renewal | (~otp & ~trial) | (before & (price > split))
    orders = t.shop_order.select(F.col("id").alias("order_id"), "grandtotalprice", created.alias("order_created"),
                                 otp.alias("is_otp"), is_trial.alias("is_trial"), is_renewal.alias("is_renewal"))
    charges = successful_charges(t, F.col("orderid").alias("order_id"),
                                 F.col("createdat").alias("charge_created"))
    rows = _customer_order_rows(t, orders, charges, "inner")
    rolled = rows.groupBy("customer_id").agg(
        *_class_aggs("otp_", F.col("is_otp"), "charge_created", None),
        *_class_aggs("trial_", F.col("is_trial"), "order_created", None),
        *_class_aggs("renewal_", F.col("is_renewal"), "charge_created", None),
        *_class_aggs("", F.lit(True), "charge_created", None))
    return _known_customers(t, rolled).select(
        "customer_id", "num_otp_orders", "total_otp_spend", "last_otp_order",
        "num_trial_orders", "total_trial_spend", "last_trial_order",
        "num_renewal_orders", "total_renewal_spend", "last_renewal_order",
        "num_orders", "total_spend", "last_order")


def order_class_rollups_by_status(t: Tables, cutover: datetime = TAG_CUTOVER,
                                  split: int = PRICE_SPLIT) -> DataFrame:
    """Per customer count, spend, latest order and latest charge of OTP, trial,
    renewal and all orders selected by order status.

    Orders whose status is NULL or one of the rejected/failed statuses are
    left out; each remaining order is paired with each of its charges of any
    status, and an order without charges still counts once.
    """
    price, created = F.col("grandtotalprice"), F.col("createdat")
    otp, trial = tag_contains("otp"), tag_contains("trial")
    is_otp = otp & (price >= split)
    is_trial = trial | (price < split)
    is_renewal = (~otp & ~trial) | ((price >= split) & (created < F.lit(cutover)))
    orders = (t.shop_order
              .filter(F.col("status").isNotNull() & ~F.col("status").isin(*EXCLUDED_PROFILE_ORDER_STATUSES))
              .select(F.col("id").alias("order_id"), "grandtotalprice", created.alias("order_created"),
                      is_otp.alias("is_otp"), is_trial.alias("is_trial"), is_renewal.alias("is_renewal")))
    charges = t.charge.select(F.col("orderid").alias("order_id"), F.col("createdat").alias("charge_created"))
    rows = _customer_order_rows(t, orders, charges, "left")
    rolled = rows.groupBy("customer_id").agg(
        *_class_aggs("otp_", F.col("is_otp"), "order_created", "charge_created"),
        *_class_aggs("trial_", F.col("is_trial"), "order_created", "charge_created"),
        *_class_aggs("renewal_", F.col("is_renewal"), "order_created", "charge_created"),
        *_class_aggs("", F.lit(True), "order_created", "charge_created"))
    return _known_customers(t, rolled).select(
        "customer_id",
        "num_otp_orders", "total_otp_spend", "last_otp_order", "last_otp_charge",
        "num_trial_orders", "total_trial_spend", "last_trial_order", "last_trial_charge",
        "num_renewal_orders", "total_renewal_spend", "last_renewal_order", "last_renewal_charge",
        "num_orders", "total_spend", "last_order", "last_charge")
