"""Order and charge analytics: monthly revenue, lifetime value, payment
reconciliation, refunds, trial conversion, product rankings, approximate
dashboard measures, RFM scores, cohort revenue, payment retries, basket
affinity, repeat-purchase gaps and billing/shipping mismatches."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from subsight.functions.calendar import as_timestamp, month_text, ts_lit
from subsight.functions.money import round_money, to_major, to_report_currency
from subsight.functions.predicates import good_order, successful_charge
from subsight.functions.joins import join_keeping_null_keys
from subsight.functions.ranking import count_below, lower_median
from subsight.functions.sequence import with_predecessor
from subsight.params import FX_RATES
from subsight.sources.tables import Tables

DAY_MICROS = 86_400_000_000


def whole_days(later: Column, earlier: Column) -> Column:
    """Whole days (floor) between two instants."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(DAY_MICROS)).cast("bigint")


def distinct_charges(t: Tables) -> DataFrame:
    """Charges, one row per id (rows sharing an id are copies)."""
    return t.charge.dropDuplicates(["id"])


def order_links(t: Tables) -> DataFrame:
    """One customer per order: the smallest non-NULL customer id linked to it."""
    return (t.order_customer.groupBy("orderid")
            .agg(F.min("customerid").alias("customerid")))


def paid_orders(t: Tables, extra_filter: Column | None = None) -> DataFrame:
    """Good-status orders with at least one SUCCESS charge, one row each."""
    orders = t.shop_order.filter(good_order())
    if extra_filter is not None:
        orders = orders.filter(extra_filter)
    charged = t.charge.filter(successful_charge()).select(F.col("orderid").alias("id"))
    return orders.join(charged, "id", "left_semi")


def monthly_revenue_by_region(t: Tables) -> DataFrame:
    """Monthly charged revenue, credit and discount per order region, in local
    currency and converted to the report currency; an order charged twice in
    a month counts twice."""
    charges = (t.charge.filter(successful_charge()).select("id", "orderid", "createdat").dropDuplicates(["id"])
               .groupBy("orderid", month_text(F.col("createdat")).alias("month"))
               .agg(F.count(F.lit(1)).alias("n")))
    orders = (t.shop_order.filter(good_order() & F.col("region").isin(*FX_RATES))
              .select(F.col("id").alias("orderid"), "region", "grandtotalprice", "subtotalprice",
                      "creditdeductions", "discountdeductions"))
    rows = charges.join(orders, "orderid")

    def s(c: str) -> Column:
        return F.sum(F.col(c) * F.col("n"))
    out = (rows.groupBy("month", "region")
           .agg(F.count_distinct("orderid").alias("orders"), s("grandtotalprice").alias("net"),
                s("subtotalprice").alias("gross"), s("creditdeductions").alias("credit"),
                s("discountdeductions").alias("discount")))
    return out.select("month", "region", "orders", to_major(F.col("net")).alias("net_local"),
                      to_major(F.col("gross")).alias("gross_local"), to_major(F.col("credit")).alias("credit_local"),
                      to_major(F.col("discount")).alias("discount_local"),
                      round_money(to_report_currency(F.col("net"), F.col("region"))).alias("net_report"))


def customer_lifetime_value(t: Tables) -> DataFrame:
    """Per customer: charged orders, spend in the report currency, first and
    last charged order and the days between them."""
    orders = paid_orders(t).select(F.col("id").alias("orderid"), "region", "grandtotalprice", "createdat")
    rows = orders.join(order_links(t).filter(F.col("customerid").isNotNull()), "orderid")
    out = (rows.groupBy("customerid", "region")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("grandtotalprice").alias("price"),
                F.min("createdat").alias("first"), F.max("createdat").alias("last"))
           .groupBy(F.col("customerid").alias("customer_id"))
           .agg(F.sum("n").alias("orders"),
                round_money(F.sum(to_report_currency(F.col("price"), F.col("region")))).alias("spend_report"),
                F.min("first").alias("first_order_at"), F.max("last").alias("last_order_at")))
    return out.withColumn("tenure_days", F.datediff(F.to_date("last_order_at"), F.to_date("first_order_at")))


def order_charge_reconciliation(t: Tables) -> DataFrame:
    """Orders whose status and charges disagree, with the first issue found:
    good but never charged, charged but not good, or charged more than once."""
    st = F.col("status")
    per_order = (distinct_charges(t).groupBy("orderid")
                 .agg(F.count(F.when(st == "SUCCESS", F.lit(1))).alias("successful_charges"),
                      F.count(F.when(st.isin("REFUNDED", "PARTIALLY_REFUNDED"), F.lit(1))).alias("refunded")))
    orders = t.shop_order.dropDuplicates(["id"]).select(F.col("id").alias("orderid"), "status", good_order().alias("good"))
    rows = orders.join(per_order, "orderid", "left").fillna(0, ["successful_charges", "refunded"])
    n = F.col("successful_charges")
    issue = (F.when(F.col("good") & (n == 0), "uncharged_good")
             .when(~F.col("good") & (n > 0), "charged_not_good")
             .when(n > 1, "multi_charged"))
    return (rows.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select(F.col("orderid").alias("order_id"), "status", "successful_charges", "refunded", "issue"))


def refund_rate_by_month(t: Tables) -> DataFrame:
    """Monthly share of charges refunded fully or partly, per charge region."""
    st = F.col("status")

    def n(c: Column) -> Column:
        return F.count(F.when(c, F.lit(1)))
    out = (distinct_charges(t).groupBy(month_text(F.col("createdat")).alias("month"), "region")
           .agg(F.count(F.lit(1)).alias("charges"), n(st == "REFUNDED").alias("refunded"),
                n(st == "PARTIALLY_REFUNDED").alias("partially_refunded"), n(st == "FAILURE").alias("failed")))
    return out.withColumn("refund_rate", (F.col("refunded") + F.col("partially_refunded")) / F.col("charges"))


def trial_conversion_by_month(t: Tables) -> DataFrame:
    """Customers by month of their first trial order, and how many placed a
    renewal order after it."""
    tags = F.lower(F.col("tags"))
    orders = (t.shop_order.dropDuplicates(["id"])
              .select(F.col("id").alias("orderid"), "createdat",
                      tags.contains("trial").alias("trial"), tags.contains("renewal").alias("renewal")))
    rows = orders.join(order_links(t).filter(F.col("customerid").isNotNull()), "orderid")
    per_customer = (rows.groupBy("customerid")
                    .agg(F.min(F.when(F.col("trial"), F.col("createdat"))).alias("first_trial"),
                         F.max(F.when(F.col("renewal"), F.col("createdat"))).alias("last_renewal"))
                    .filter(F.col("first_trial").isNotNull()))
    converted = F.coalesce(F.col("last_renewal") > F.col("first_trial"), F.lit(False))
    return (per_customer.groupBy(month_text(F.col("first_trial")).alias("month"))
            .agg(F.count(F.lit(1)).alias("trial_customers"), F.count(F.when(converted, F.lit(1))).alias("converted"))
            .withColumn("conversion_rate", F.col("converted") / F.col("trial_customers")))


def top_product_variants(t: Tables, k: int = 20) -> DataFrame:
    """Per order month, the k variants with the most units on paid orders
    (ties broken by the smaller variant id)."""
    orders = paid_orders(t).select(F.col("id").alias("orderid"), month_text(F.col("createdat")).alias("month"))
    lines = (t.order_variant.join(orders.select("orderid"), "orderid", "left_semi")
             .dropDuplicates(["id"]).select("orderid", "productvariantid", "quantity"))
    per_variant = (lines.join(orders, "orderid").groupBy("month", "productvariantid")
                   .agg(F.sum("quantity").alias("units"), F.count_distinct("orderid").alias("orders")))
    w = Window.partitionBy("month").orderBy(F.col("units").desc_nulls_last(), F.col("productvariantid"))
    return (per_variant.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("month", "rank", "productvariantid", "units", "orders"))


def approx_distinct_buyers_by_month(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers (HyperLogLog++, mergeable per partition) and
    exact distinct orders per order month and region.

    Each order is first brought down to one row with its few customers, so that
    only months and regions hold a sketch, never single orders."""
    links = t.order_customer.filter(F.col("customerid").isNotNull()).select(F.col("orderid").alias("id"), "customerid")
    rows = t.shop_order.select("id", month_text(F.col("createdat")).alias("month"), "region").join(links, "id")
    orders = rows.groupBy("id", "month", "region").agg(F.collect_set("customerid").alias("customers"))
    return (orders.select("month", "region", F.posexplode("customers").alias("place", "customerid"))
            .groupBy("month", "region")
            .agg(F.approx_count_distinct("customerid", rsd).cast("double").alias("buyers_estimate"),
                 F.count(F.when(F.col("place") == 0, F.lit(1))).alias("orders")))


def order_value_quantiles_by_plan(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of good order values per
    plan (a rank error of at most 1/accuracy of the group size)."""
    rows = t.shop_order.filter(good_order() & F.col("planid").isNotNull() & F.col("grandtotalprice").isNotNull())
    q = F.percentile_approx("grandtotalprice", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("planid").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("planid", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def customer_rfm_scores(t: Tables, as_of: datetime | date | str = "2024-06-15") -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer over paid
    orders up to an instant; 5 is best and ties share a score.

    A customer's rank is 1 + the number of customers with a strictly worse
    value; it is computed from per-value histograms with ``count_below``, so
    no step orders all customers in one task."""
    cutoff = ts_lit(as_timestamp(as_of))
    orders = (paid_orders(t, F.col("createdat") <= cutoff)
              .select(F.col("id").alias("orderid"), "createdat", "grandtotalprice"))
    links = t.order_customer.filter(F.col("customerid").isNotNull()).select("orderid", "customerid").distinct()
    m = (orders.join(links, "orderid").groupBy(F.col("customerid").alias("customer_id"))
         .agg(whole_days(cutoff, F.max("createdat")).alias("recency_days"),
              F.count(F.lit(1)).alias("frequency"),
              F.coalesce(F.sum("grandtotalprice"), F.lit(0)).alias("monetary")))
    m = m.checkpoint(eager=True)
    n = m.count()

    def score(metric: str, larger_is_worse: bool) -> DataFrame:
        hist = count_below(m.groupBy(metric).agg(F.count(F.lit(1)).alias("c")), metric, "c")
        worse = (F.lit(n) - F.col("below") - F.col("c")) if larger_is_worse else F.col("below")
        s = (1 + F.floor(5 * worse / F.lit(n))).cast("int")
        return hist.select(metric, s.alias(f"{metric[0]}_score"))

    return (m.join(score("recency_days", True), "recency_days")
            .join(score("frequency", False), "frequency")
            .join(score("monetary", False), "monetary")
            .select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"))


def cohort_revenue_retention(t: Tables) -> DataFrame:
    """Revenue and active customers per first-order cohort month and months
    since the first order (good orders, distinct customer-order pairs)."""
    orders = (t.shop_order.filter(good_order())
              .select(F.col("id").alias("orderid"), "grandtotalprice", F.trunc("createdat", "month").alias("m")))
    pairs = (t.order_customer.filter(F.col("customerid").isNotNull()).select("orderid", "customerid").distinct()
             .join(orders, "orderid"))
    per_month = pairs.groupBy("customerid", "m").agg(F.sum("grandtotalprice").alias("revenue"))
    cohorts = per_month.groupBy("customerid").agg(F.min("m").alias("cohort"))
    rows = per_month.join(cohorts, "customerid")
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = (rows.groupBy("cohort", F.months_between("m", "cohort").cast("int").alias("months_since"))
           .agg(F.count(F.lit(1)).alias("customers"), to_major(F.sum("revenue")).alias("revenue"))
           .join(sizes, "cohort"))
    return out.select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "customers",
                      "revenue", "cohort_size")


def payment_retry_recovery(t: Tables) -> DataFrame:
    """Orders whose first charge failed, by month of that charge: how many a
    later SUCCESS charge recovered, and the typical days to recovery."""
    c = distinct_charges(t).select("orderid", "id", "status", "createdat")
    first = (c.groupBy("orderid").agg(F.min(F.struct("createdat", "id", "status")).alias("f"))
             .filter(F.col("f.status") == "FAILURE")
             .select("orderid", F.col("f.createdat").alias("failed_at"), F.col("f.id").alias("failed_id")))
    later_ok = (c.filter(F.col("status") == "SUCCESS").join(first, "orderid")
                .filter(F.struct("createdat", "id") > F.struct("failed_at", "failed_id"))
                .groupBy("orderid").agg(F.min("createdat").alias("recovered_at")))
    rows = (first.join(later_ok, "orderid", "left")
            .withColumn("month", month_text(F.col("failed_at")))
            .withColumn("days", whole_days(F.col("recovered_at"), F.col("failed_at"))))
    counts = (rows.groupBy("month")
              .agg(F.count(F.lit(1)).alias("failed_orders"),
                   F.count("recovered_at").alias("recovered_orders")))
    med = lower_median(rows.filter(F.col("days").isNotNull()).groupBy("month", "days").agg(F.count(F.lit(1)).alias("c")),
                       ["month"], "days", "c").select("month", F.col("median").alias("median_days_to_recover"))
    rate = (F.col("recovered_orders").cast(DecimalType(20, 0)) / F.col("failed_orders"))
    return (counts.join(med, "month", "left")
            .select("month", "failed_orders", "recovered_orders",
                    F.round(rate, 4).cast(DecimalType(9, 4)).alias("recovery_rate"), "median_days_to_recover"))


def variant_pair_affinity(t: Tables, k: int = 100) -> DataFrame:
    """The k product-variant pairs bought together in the most paid orders,
    with each variant's order count and the lift of the pair.

    Exact without counting every pair: a pair bought together in c orders
    has both variants in at least c orders, so only pairs of variants with
    count >= c can reach the top k. The threshold starts from the k-th
    largest variant count and halves until at least k pairs reach it (at 1
    every pair is counted); all pairs at or above the threshold are then
    exactly counted and ranked.
    """
    orders = paid_orders(t).select(F.col("id").alias("orderid"))
    baskets = (t.order_variant.filter(F.col("productvariantid").isNotNull()
                                      & (F.col("quantity").isNull() | (F.col("quantity") > 0)))
               .select("orderid", "productvariantid").distinct()
               .join(orders, "orderid", "left_semi"))
    baskets = baskets.checkpoint(eager=True)
    total = baskets.select("orderid").distinct().count()
    items = baskets.groupBy("productvariantid").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    top_counts = [r["n"] for r in items.orderBy(F.col("n").desc()).limit(k).collect()]
    threshold = max(1, top_counts[-1] if top_counts else 1)
    while True:
        frequent = items.filter(F.col("n") >= threshold).select("productvariantid")
        fb = baskets.join(frequent, "productvariantid", "left_semi")
        a = fb.select("orderid", F.col("productvariantid").alias("variant_a"))
        b = fb.select("orderid", F.col("productvariantid").alias("variant_b"))
        pairs = (a.join(b, "orderid").filter(F.col("variant_a") < F.col("variant_b"))
                 .groupBy("variant_a", "variant_b").agg(F.count(F.lit(1)).alias("orders_together"))
                 .filter(F.col("orders_together") >= threshold))
        if threshold == 1 or pairs.limit(k).count() >= k:
            break
        threshold = max(1, threshold // 2)
    ia = items.select(F.col("productvariantid").alias("variant_a"), F.col("n").alias("orders_a"))
    ib = items.select(F.col("productvariantid").alias("variant_b"), F.col("n").alias("orders_b"))
    ranked = (pairs.orderBy(F.col("orders_together").desc(), "variant_a", "variant_b").limit(k)
              .join(ia, "variant_a").join(ib, "variant_b"))
    return ranked.select("variant_a", "variant_b", "orders_together", "orders_a", "orders_b",
                         (F.col("orders_together") * F.lit(total) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))


def repeat_purchase_gap_by_region(t: Tables) -> DataFrame:
    """Days between consecutive good orders of a shopper, per shopper region:
    number of gaps, customers with a gap, lower median and mean gap."""
    orders = t.shop_order.filter(good_order()).select(F.col("id").alias("orderid"), "createdat")
    shoppers = t.shopper.select(F.col("id").alias("customerid"), "region")
    rows = (t.order_customer.select("orderid", "customerid").distinct()
            .join(orders, "orderid").join(shoppers.select("customerid"), "customerid", "left_semi"))
    seq = with_predecessor(rows, "customerid", ["createdat", "orderid"], [])
    gaps = (seq.filter(F.col("prev_orderid").isNotNull())
            .select("customerid", whole_days(F.col("createdat"), F.col("prev_createdat")).alias("gap")))
    per_customer = gaps.groupBy("customerid", "gap").agg(F.count(F.lit(1)).alias("c")).join(shoppers, "customerid")
    hist = per_customer.groupBy("region", "gap").agg(F.sum("c").alias("c"))
    med = lower_median(hist, ["region"], "gap", "c")
    stats = (per_customer.groupBy("region")
             .agg(F.sum("c").alias("gaps"), F.count_distinct("customerid").alias("customers"),
                  (F.sum(F.col("gap") * F.col("c")) / F.sum("c")).alias("mean_gap_days")))
    return (join_keeping_null_keys(stats, med.select("region", F.col("median").alias("median_gap_days")),
                                   ["region"], "left")
            .select("region", "gaps", "customers", "median_gap_days", "mean_gap_days"))


def billing_shipping_mismatch(t: Tables) -> DataFrame:
    """Per order month and region: orders, orders whose billing and shipping
    countries differ after trimming and upper-casing, and orders missing
    either country."""
    def norm(c: str) -> Column:
        v = F.upper(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))
        return F.when(v != "", v)
    orders = t.shop_order.dropDuplicates(["id"]).select("region", "createdat", norm("billingcountry").alias("b"),
                                                        norm("shippingcountry").alias("s"))
    both = F.col("b").isNotNull() & F.col("s").isNotNull()
    return (orders.groupBy(month_text(F.col("createdat")).alias("month"), "region")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(both & (F.col("b") != F.col("s")), F.lit(1))).alias("mismatched"),
                 F.count(F.when(~both, F.lit(1))).alias("missing")))
