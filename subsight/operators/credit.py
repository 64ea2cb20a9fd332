"""Store-credit operators: credit granted on the ledger, credit deducted on
charged orders, outstanding credit over time and per-customer balances.

Most of these join the order-charge rows of a customer to the customer's
shopper row. The rows are aggregated per customer (or per order) first and
joined afterwards: per-customer partial aggregation runs before the
shuffle, so a single very large account cannot skew the join.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.calendar import (
    after_day, as_date, as_timestamp, in_days, in_month, in_months, month_text,
    on_or_after_month, ts_lit, year_text,
)
from subsight.functions.money import round_money, to_major
from subsight.functions.predicates import good_order, successful_charge
from subsight.operators.customers import valid_customers
from subsight.sources.tables import Tables


def region_currency_pairs(t: Tables) -> DataFrame:
    """Distinct (region, currency) pairs seen on charges; NULL is a value."""
    return t.charge.select("region", "currency").distinct()


def _currencies_by_region(t: Tables) -> DataFrame:
    return region_currency_pairs(t).filter(F.col("region").isNotNull())


def _charges_per_order(t: Tables, when=None) -> DataFrame:
    """Number of SUCCESS charges per order (optionally within a time filter)."""
    c = t.charge.filter(successful_charge())
    if when is not None:
        c = c.filter(when(F.col("createdat")))
    return c.groupBy("orderid").agg(F.count(F.lit(1)).alias("n_charges"))


def active_customers_since(t: Tables, since: str = "2021-01") -> DataFrame:
    """Basic-valid customers with a SUCCESS charge in their own region since a
    month, one row per (customer, currency) with the latest charge day."""
    charges = (t.charge.filter(successful_charge() & on_or_after_month(F.col("createdat"), since)
                               & F.col("region").isNotNull())
               .select("orderid", "region", "currency", "createdat"))
    links = t.order_customer.select("orderid", F.col("customerid").alias("id"))
    per_customer = (charges.join(links, "orderid")
                    .groupBy("id", "region", "currency")
                    .agg(F.max("createdat").alias("last_charge")))
    cust = valid_customers(t, "basic").select("id", "region", "credit")
    # Shopper ids are unique and the join also matches the region, so this
    # is already one row per (customer, currency).
    return (per_customer.join(cust, ["id", "region"])
            .select("id", "region", "currency", "credit",
                    F.date_format("last_charge", "yyyy-MM-dd").alias("last_order")))


def active_customer_ids(t: Tables, since: str = "2021-01") -> DataFrame:
    """(id, region, credit, active) of active customers, one row per customer."""
    charges = (t.charge.filter(successful_charge() & on_or_after_month(F.col("createdat"), since)
                               & F.col("region").isNotNull())
               .select("orderid", F.col("region").alias("charge_region")))
    links = t.order_customer.select("orderid", F.col("customerid").alias("id"))
    pairs = charges.join(links, "orderid").select("id", "charge_region").distinct()
    cust = valid_customers(t, "basic").select("id", "region", "credit", "active")
    return (cust.join(pairs, (cust["id"] == pairs["id"]) & (cust["region"] == pairs["charge_region"]),
                      "left_semi"))


def unused_credit_by_region(t: Tables, active_since: str = "2021-01") -> DataFrame:
    """Current unused stored credit per region over the active customers."""
    return (active_customer_ids(t, active_since).groupBy("region")
            .agg(to_major(F.sum("credit")).alias("unused_credit")))


def _used_rows_by_customer_month(t: Tables, used_from: str, used_to: str) -> DataFrame:
    charges = (t.charge.filter(successful_charge() & in_months(F.col("createdat"), used_from, used_to))
               .select("orderid", month_text(F.col("createdat")).alias("month_year")))
    orders = (t.shop_order.filter(good_order(status_set="three"))
              .select(F.col("id").alias("orderid"), "creditdeductions"))
    per_order_month = (charges.groupBy("orderid", "month_year").agg(F.count(F.lit(1)).alias("n"))
                       .join(orders, "orderid"))
    links = t.order_customer.select("orderid", F.col("customerid").alias("id"))
    return (per_order_month.join(links, "orderid")
            .groupBy("id", "month_year")
            .agg(F.sum(F.col("creditdeductions") * F.col("n")).alias("used")))


def credit_used_by_region_month(t: Tables, active_since: str = "2021-01", used_from: str = "2021-01",
                                used_to: str = "2024-05") -> DataFrame:
    """Credit deducted on successfully charged orders of active valid
    customers (active flag set), per region and charge month, with distinct
    customer counts. An order with two charges in range counts twice."""
    active = active_customer_ids(t, active_since).filter(F.col("active") == F.lit(True)).select("id", "region")
    used = _used_rows_by_customer_month(t, used_from, used_to).join(active, "id")
    return (used.groupBy("region", "month_year")
            .agg(F.count(F.lit(1)).alias("total_customer_count"),
                 to_major(F.sum("used")).alias("total_credit_used")))


def outstanding_credit_by_month(t: Tables, active_since: str = "2021-01", used_from: str = "2021-01",
                                used_to: str = "2024-05") -> DataFrame:
    """Per region and month: credit used, and the credit still outstanding at
    the end of that month, reconstructed backwards from today's unused
    credit plus everything used in later months.

    The windows run over (region, month) aggregates, a few hundred rows per
    region; currencies are attached afterwards so they never multiply sums.
    """
    used = credit_used_by_region_month(t, active_since, used_from, used_to)
    unused = unused_credit_by_region(t, active_since)
    later = (Window.partitionBy("region").orderBy(F.col("month_year").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    out = (used.join(unused, "region")
           .withColumn("cumulative_unused_credit",
                       round_money(F.col("unused_credit")
                                   + F.coalesce(F.sum("total_credit_used").over(later), F.lit(0)))))
    return (out.join(_currencies_by_region(t), "region")
            .select("month_year", "region", "currency",
                    round_money(F.col("total_credit_used")).alias("total_credit_used"),
                    "cumulative_unused_credit", "total_customer_count"))


def ledger_credit_used_by_region(t: Tables, from_day: date | str = "2024-05-01",
                                 as_of: date | str = "2024-06-15") -> DataFrame:
    """Per region, customers who spent credit per the ledger and the total
    spent, for active basic-valid customers, ledger entries in a day range
    paired with each SUCCESS charge of the entry's order."""
    log = (t.credit_log.filter(in_days(F.col("createdat"), from_day, as_of) & F.col("orderid").isNotNull())
           .select("customerid", "orderid", "valueadded"))
    charged = _charges_per_order(t)
    per_customer = (log.join(charged, "orderid")
                    .groupBy(F.col("customerid").alias("id"))
                    .agg(F.sum(F.when(F.col("valueadded") < 0, -F.col("valueadded") * F.col("n_charges")))
                         .alias("neg"),
                         F.max(F.col("valueadded") < 0).alias("has_neg")))
    cust = valid_customers(t, "basic").filter(F.col("active") == F.lit(True)).select("id", "region")
    return (per_customer.join(cust, "id").groupBy("region")
            .agg(F.count(F.when(F.col("has_neg"), F.lit(1))).alias("total_customer_count"),
                 round_money(to_major(F.sum("neg"))).alias("total_credit_used")))


def credit_granted_by_customer(t: Tables, since: date | str = "2022-03-11") -> DataFrame:
    """Credit granted outside orders to each basic-valid customer after a day."""
    per_customer = (t.credit_log.filter(F.col("orderid").isNull() & after_day(F.col("createdat"), since))
                    .groupBy(F.col("customerid").alias("customer_id"))
                    .agg(to_major(F.sum(F.when(F.col("valueadded") > 0, F.col("valueadded"))))
                         .alias("added_credit")))
    cust = valid_customers(t, "basic").select(F.col("id").alias("customer_id"))
    return per_customer.join(cust, "customer_id", "left_semi")


def _deductions_by_customer(t: Tables, order_filter=None, charge_filter=None) -> DataFrame:
    """Per customer id: sum of creditdeductions and discountdeductions over
    good orders, once per SUCCESS charge, and the number of such rows."""
    orders = t.shop_order.filter(good_order())
    if order_filter is not None:
        orders = orders.filter(order_filter)
    orders = orders.select(F.col("id").alias("orderid"), "creditdeductions", "discountdeductions")
    charged = _charges_per_order(t, charge_filter)
    links = t.order_customer.select("orderid", "customerid")
    return (orders.join(charged, "orderid").join(links, "orderid")
            .groupBy("customerid")
            .agg(F.sum(F.col("creditdeductions") * F.col("n_charges")).alias("credit_minor"),
                 F.sum(F.col("discountdeductions") * F.col("n_charges")).alias("discount_minor"),
                 F.sum("n_charges").alias("rows")))


def credit_used_by_customer(t: Tables, since: date | str = "2022-03-11") -> DataFrame:
    """Credit deducted on successfully charged good orders of each basic-valid
    customer, orders on UTC days after ``since``."""
    used = _deductions_by_customer(t, order_filter=after_day(F.col("createdat"), since))
    cust = valid_customers(t, "basic").select(F.col("id").alias("customerid"))
    return (used.join(cust, "customerid", "left_semi")
            .select(F.col("customerid").alias("customer_id"),
                    to_major(F.col("credit_minor")).alias("used_credit")))


def credit_consumed_by_customer(t: Tables) -> DataFrame:
    """Credit deducted on good, successfully charged orders per customer id,
    with the count of order-charge rows."""
    return (_deductions_by_customer(t).filter(F.col("customerid").isNotNull())
            .select(F.col("customerid").alias("customer_id"),
                    to_major(F.coalesce(F.col("credit_minor"), F.lit(0))).alias("deductions"),
                    F.col("rows").alias("number_orders")))


def order_outcomes_by_customer(t: Tables, region: str = "UK", since: date | str = "2022-03-11") -> DataFrame:
    """Per basic-valid customer of a region: distinct good and failed orders
    and distinct orders by charge outcome, orders and charges after a day."""
    later = after_day(F.col("createdat"), since)
    st = F.col("status")
    per_order_charges = (t.charge.filter(later).groupBy("orderid")
                         .agg(F.max(st.isin("SUCCESS", "PENDING")).alias("ok"),
                              F.max(st == "REFUNDED").alias("refund"),
                              F.max(st == "PARTIALLY_REFUNDED").alias("partial"),
                              F.max(st == "FAILURE").alias("failure")))
    orders = (t.shop_order.filter(later)
              .select(F.col("id").alias("orderid"),
                      good_order().alias("good"),
                      (st.isNotNull() & ~good_order()).alias("failed")))
    links = t.order_customer.select("orderid", F.col("customerid").alias("id"))
    cust = valid_customers(t, "basic", region=region).select("id")
    per_customer_order = (orders.join(per_order_charges, "orderid").join(links, "orderid")
                          .groupBy("id", "orderid")
                          .agg(*[F.max(c).alias(c) for c in ("good", "failed", "ok", "refund", "partial", "failure")]))

    def n(c: str):
        return F.count(F.when(F.col(c), F.lit(1)))
    return (per_customer_order.join(cust, "id", "left_semi").groupBy("id")
            .agg(n("good").alias("successful_orders"), n("failed").alias("failed_orders"),
                 n("ok").alias("successful_charge"), n("refund").alias("refund_charge"),
                 n("partial").alias("partial_refund_charge"), n("failure").alias("failure_charge")))


def credit_overuse_by_customer(t: Tables, region: str = "UK", since: date | str = "2022-03-11") -> DataFrame:
    """Customers of one region who used more credit on charged orders than
    they were granted outside orders since a go-live day."""
    cust = valid_customers(t, "basic", region=region).select(
        F.col("id").alias("customer_id"), "firstname", "lastname", "email", "credit")
    added = credit_granted_by_customer(t, since)
    used = credit_used_by_customer(t, since)
    rows = cust.join(added, "customer_id").join(used, "customer_id")
    return (rows.filter(F.col("added_credit") < F.col("used_credit"))
            .select(F.col("customer_id").alias("id"), "firstname", "lastname", "email",
                    to_major(F.col("credit")).alias("current_credit"), "added_credit", "used_credit",
                    (F.col("added_credit") - F.col("used_credit")).cast("decimal(18,2)").alias("difference")))


def credit_and_discount_used_by_region(t: Tables, month: str = "2024-05") -> DataFrame:
    """Credit and discount deducted in one month on successfully charged good
    orders of active basic-valid customers, per region."""
    used = _deductions_by_customer(t, charge_filter=lambda ts: in_month(ts, month))
    cust = (valid_customers(t, "basic").filter(F.col("active") == F.lit(True))
            .select(F.col("id").alias("customerid"), "region"))
    return (used.join(cust, "customerid").groupBy("region")
            .agg(to_major(F.sum("credit_minor")).alias("credit_used"),
                 to_major(F.sum("discount_minor")).alias("discount_used")))


def credit_added_by_region_month(t: Tables, month: str = "2024-05") -> DataFrame:
    """Positive ledger credit granted in one month to basic-valid customers,
    per customer region."""
    per_customer = (t.credit_log.filter(in_month(F.col("createdat"), month))
                    .groupBy(F.col("customerid").alias("id"))
                    .agg(F.sum(F.when(F.col("valueadded") > 0, F.col("valueadded"))).alias("added"),
                         F.count(F.lit(1)).alias("rows")))
    cust = valid_customers(t, "basic").select("id", "region")
    return (per_customer.join(cust, "id").groupBy("region")
            .agg(to_major(F.sum("added")).alias("credit_added")))


def monthly_credit_summary(t: Tables, month: str = "2024-05") -> DataFrame:
    """Per region and currency: credit used, discounts used and credit added
    in one month, for regions present in both parts."""
    used = credit_and_discount_used_by_region(t, month)
    added = credit_added_by_region_month(t, month)
    return (used.join(added, "region").join(_currencies_by_region(t), "region")
            .select("region", "currency", "credit_used", "discount_used", "credit_added"))


def customer_total_credit(t: Tables) -> DataFrame:
    """Per strict-valid customer: stored credit plus credit already spent on
    good charged orders, with the order-charge row count, once per currency
    seen with the customer's region. Sorted by total credit, largest first."""
    cust = valid_customers(t, "strict").select(
        F.col("id").alias("customerid"), "email", "firstname", "lastname", "region",
        to_major(F.coalesce(F.col("credit"), F.lit(0))).alias("credit"))
    used = _deductions_by_customer(t).select("customerid", "credit_minor", "rows")
    rows = (cust.join(used, "customerid", "left")
            .withColumn("deductions", to_major(F.coalesce(F.col("credit_minor"), F.lit(0))))
            .withColumn("total_credit", (F.col("credit") + F.col("deductions")).cast("decimal(18,2)"))
            .filter(F.col("total_credit") > 0))
    return (rows.join(_currencies_by_region(t), "region")
            .select(F.col("customerid").alias("id"), "email", "firstname", "lastname", "region", "currency",
                    "credit", "deductions", "total_credit",
                    F.coalesce(F.col("rows"), F.lit(0)).alias("number_orders"))
            .orderBy(F.col("total_credit").desc(), F.col("id"), F.col("currency")))


def yearly_credit_added(t: Tables, region: str = "US") -> DataFrame:
    """Store credit granted per calendar year to standard-valid customers of
    one region (positive ledger entries only)."""
    cust = valid_customers(t, "standard", region=region).select(F.col("id").alias("customerid"))
    per_year = (t.credit_log.select("customerid", year_text(F.col("createdat")).alias("year_date"), "valueadded")
                .groupBy("customerid", "year_date")
                .agg(F.sum(F.when(F.col("valueadded") > 0, F.col("valueadded"))).alias("added")))
    return (per_year.join(cust, "customerid", "left_semi").groupBy("year_date")
            .agg(to_major(F.sum("added")).alias("credit_added")))


def credit_balance_as_of(t: Tables, as_of: datetime | date | str = "2024-06-15") -> DataFrame:
    """Ledger balance per customer as of an instant next to the balance the
    customer record holds. Each ledger id counts once (repeated rows are
    copies)."""
    cutoff = as_timestamp(as_of)
    log = t.credit_log.select("id", "customerid", "valueadded", "createdat").dropDuplicates(["id"])
    v = F.col("valueadded")
    dated = F.col("createdat") <= ts_lit(cutoff)
    per_customer = (log.groupBy(F.col("customerid").alias("customer_id"))
                    .agg(F.coalesce(F.sum(F.when(dated & (v > 0), v)), F.lit(0)).alias("granted"),
                         F.coalesce(-F.sum(F.when(dated & (v < 0), v)), F.lit(0)).alias("used")))
    shoppers = t.shopper.select(F.col("id").alias("customer_id"), F.col("credit").alias("recorded_credit"))
    rows = per_customer.join(shoppers, "customer_id", "full")
    granted = F.coalesce(F.col("granted"), F.lit(0))
    used = F.coalesce(F.col("used"), F.lit(0))
    return rows.select("customer_id", granted.alias("granted"), used.alias("used"),
                       (granted - used).alias("ledger_balance"), "recorded_credit",
                       ((granted - used) == F.col("recorded_credit")).alias("matches"))


def units_by_region_plan(t: Tables, month: str = "2024-06", open_ended: bool = True) -> DataFrame:
    """Units sold per customer region and plan title on good orders of active
    basic-valid customers, each SUCCESS charge in (or from) a month times
    each order line."""
    when = (lambda ts: on_or_after_month(ts, month)) if open_ended else (lambda ts: in_month(ts, month))
    charged = _charges_per_order(t, when)
    plans = t.catalog_plan.select(F.col("id").alias("planid"), "title")
    orders = t.shop_order.filter(good_order()).select(F.col("id").alias("orderid"), "planid").join(plans, "planid")
    lines = (t.order_variant.join(charged.select("orderid"), "orderid", "left_semi")
             .groupBy("orderid").agg(F.sum("quantity").alias("q")))
    links = t.order_customer.select("orderid", F.col("customerid").alias("id"))
    per_customer = (orders.join(charged, "orderid").join(lines, "orderid").join(links, "orderid")
                    .groupBy("id", "title")
                    .agg(F.sum(F.col("q") * F.col("n_charges")).alias("units")))
    cust = valid_customers(t, "basic").filter(F.col("active") == F.lit(True)).select("id", "region")
    return (per_customer.join(cust, "id").groupBy("region", "title")
            .agg(F.sum("units").alias("units_sold")))
