"""Store credit by grant: which uses consumed which grants, what is still owed, and what grants bring."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.calendar import month_index, month_label, parse_month, ts_lit
from subsight.functions.predicates import good_order
from subsight.functions.sequence import running_totals
from subsight.sources.tables import Tables


def credit_grant_ageing(t: Tables, as_of: datetime | date | str = "2025-01-01") -> DataFrame:
    """One row per grant up to ``as_of``: what is left of it after its customer's
    uses have consumed their grants oldest first, when nothing was left, and its age.

    Grants and uses meet on one scale, the customer's running totals: a grant is
    used up by the first use whose running total reaches the grant's own. That use
    is found by its number, so no grant is paired with all uses, and a customer
    with a large share of the ledger is spread over many tasks."""
    until = ts_lit(as_of)
    entries = (t.credit_log.where((F.col("createdat") <= until) & (F.col("valueadded") != 0)).dropDuplicates(["id"])
               .select("id", "customerid", "createdat", F.greatest("valueadded", F.lit(0)).alias("granted"),
                       F.greatest(-F.col("valueadded"), F.lit(0)).alias("used")))
    totals = running_totals(entries, "customerid", ["createdat", "id"], ["granted", "used"])
    is_use = F.col("used") > 0
    on_scale = totals.select("id", "customerid", "createdat", "granted", "cum_granted", is_use.cast("long").alias("is_use"),
                             F.when(is_use, F.col("cum_used")).otherwise(F.col("cum_granted")).alias("reached"))
    numbered = running_totals(on_scale, "customerid", ["reached", "is_use"], ["is_use"]).checkpoint()
    uses = numbered.where("is_use = 1").select("customerid", F.col("cum_is_use").alias("number"), F.col("createdat").alias("reached_at"))
    spent = entries.groupBy("customerid").agg(F.sum("used").alias("spent"))
    grants = (numbered.where("is_use = 0").withColumn("number", F.col("cum_is_use") + 1)
              .join(uses, ["customerid", "number"], "left").join(spent, "customerid"))
    remaining = F.least("granted", F.greatest(F.lit(0), F.col("cum_granted") - F.col("spent")))
    return grants.select(
        F.col("id").alias("grant_id"), F.col("customerid").alias("customer_id"), F.col("createdat").alias("granted_at"), "granted",
        remaining.alias("remaining"), F.when(remaining == 0, F.greatest("createdat", "reached_at")).alias("used_up_at"),
        F.floor((F.unix_micros(until) - F.unix_micros("createdat")) / 86_400_000_000).alias("age_days"))


def credit_liability_by_region_month(t: Tables) -> DataFrame:
    """Per region and month: credit granted, used and owed at the month's end by the
    ledger; in the last month also what the customer records hold, and the difference."""
    shoppers = t.shopper.select(F.col("id").alias("customerid"), "region", "credit")
    month = F.year("createdat") * 12 + F.month("createdat") - 1
    entries = t.credit_log.dropDuplicates(["id"]).join(shoppers.drop("credit"), "customerid", "left").select(
        "region", month.alias("month"), F.greatest("valueadded", F.lit(0)).alias("granted"), F.greatest(-F.col("valueadded"), F.lit(0)).alias("used"))
    by_month = entries.groupBy("region", "month").agg(F.sum("granted").alias("granted"), F.sum("used").alias("used")).checkpoint()
    first, last = by_month.agg(F.min("month"), F.max("month")).first()
    recorded = shoppers.groupBy("region").agg(F.sum(F.coalesce("credit", F.lit(0))).alias("recorded"))
    none = F.lit(0).cast("long")
    rows = by_month.select("region", "month", "granted", "used", none.alias("recorded"))
    if first is not None:
        regions = by_month.select("region").union(recorded.select("region")).distinct()
        spine = regions.select("region", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("month"), none, none, none)
        rows = rows.union(spine).union(recorded.select("region", F.lit(last), none, none, "recorded"))
    closing = F.sum(F.col("granted") - F.col("used")).over(Window.partitionBy("region").orderBy("month"))  # a row for each month
    text = F.format_string("%04d-%02d", F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"))
    at_end = lambda value: F.when(F.col("month") == F.lit(last), value)
    return (rows.groupBy("region", "month").agg(*[F.sum(name).alias(name) for name in ("granted", "used", "recorded")])
            .withColumn("closing_liability", closing)
            .select(text.alias("month"), "region", "granted", "used", "closing_liability", at_end(F.col("recorded")).alias("recorded_credit"),
                    at_end(F.col("closing_liability") - F.col("recorded")).alias("difference")))


def credit_grant_effect(t: Tables, last_month: str = "2024-09") -> DataFrame:
    """Per month and region: shoppers who were given credit outside orders, the share of
    them that placed a good order in the three months after, and that share among like
    shoppers who were given none.

    Shoppers are alike if they share their region and the number of good orders in the three
    months before: none, one, or more. A row for every shopper and month isn't needed: only months near
    an order or with a grant get one, and the others, who all did nothing, are counted as the rest."""
    upto = month_index(ts_lit(parse_month(last_month)))
    shoppers = t.shopper.select(F.col("id").alias("customerid"), "region", (month_index(F.col("createdat")) + 1).alias("counts_from"))
    given = t.credit_log.where((F.col("valueadded") > 0) & F.col("orderid").isNull()).select(
        "customerid", month_index(F.col("createdat")).alias("month"), F.lit(0).alias("before"), F.lit(0).alias("returned"), F.lit(1).alias("given"))
    ordered = (t.shop_order.where(good_order()).select(F.col("id").alias("orderid"), month_index(F.col("createdat")).alias("ordered"))
               .join(t.order_customer.distinct(), "orderid").groupBy("customerid", "ordered").agg(F.count("*").alias("n")))
    near = ordered.select("customerid", "ordered", "n", F.explode(F.array(*[F.lit(d) for d in (-3, -2, -1, 1, 2, 3)])).alias("away")).select(
        "customerid", (F.col("ordered") + F.col("away")).alias("month"), F.when(F.col("away") > 0, F.col("n")).otherwise(0).alias("before"),
        (F.col("away") < 0).cast("int").alias("returned"), F.lit(0).alias("given"))
    active = (near.union(given).where(F.col("month") <= upto).groupBy("customerid", "month")
              .agg(F.least(F.sum("before"), F.lit(2)).alias("before"), F.max("returned").alias("returned"), F.max("given").alias("given"))
              .join(shoppers, "customerid").where("month >= counts_from"))
    counts = {"given": F.col("given"), "given_returned": F.col("given") * F.col("returned"),
              "others": 1 - F.col("given"), "others_returned": (1 - F.col("given")) * F.col("returned")}
    alike = active.groupBy("region", "month", "before").agg(*[F.sum(value).alias(name) for name, value in counts.items()]).checkpoint()

    created = shoppers.groupBy("region", F.col("counts_from").alias("month")).agg(F.count("*").alias("change"), F.lit(0).cast("long").alias("active"))
    so_far = F.sum("change").over(Window.partitionBy("region").orderBy("month"))
    rest = (created.union(alike.select("region", "month", F.lit(0), F.col("given") + F.col("others")))
            .groupBy("region", "month").agg(F.sum("change").alias("change"), F.sum("active").alias("active"))
            .select("region", "month", F.lit(0), F.lit(0), F.lit(0), so_far - F.col("active"), F.lit(0)))
    groups = (alike.union(rest).groupBy("region", "month", "before").agg(*[F.sum(name).alias(name) for name in counts])
              .where("given > 0 and others > 0"))
    rates = groups.groupBy("month", "region").agg(
        F.sum("given").alias("given"), (F.sum("given_returned") / F.sum("given")).alias("given_rate"),
        (F.sum(F.col("given") * F.col("others_returned") / F.col("others")) / F.sum("given")).alias("like_rate"))
    return rates.select(month_label(F.col("month")).alias("month"), "region", "given", "given_rate", "like_rate",
                        F.when(F.col("like_rate") > 0, F.col("given_rate") / F.col("like_rate")).alias("lift"))
