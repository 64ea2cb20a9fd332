"""Everything that happened to each customer, in time order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.functions.sequence import running_totals
from subsight.sources.tables import Tables

#: Events at the same instant follow this order.
EVENT_TYPES = ("signup", "order", "charge", "credit", "subscription", "pause", "cancellation")


def customer_event_timeline(t: Tables) -> DataFrame:
    """One row per customer and event, numbered from the customer's first event.

    Orders and charges belong to every customer linked to their order, pauses and
    cancellations to the customer of their subscription. Repeated rows, of events or
    of links, are removed once at the end. Numbers come from running totals over ranges
    of (customer, time), so a customer with a large share of all events spreads over many tasks."""
    links = t.order_customer.where("customerid is not null")
    owners = t.subscription.select(F.col("id").alias("customersubscriptionid"), "customerid")

    def events(kind: str, rows: DataFrame, customer: str = "customerid", source: str = "id",
               detail: str | None = None, amount: str | None = None) -> DataFrame:
        return rows.select(
            F.col(customer).alias("customer_id"), F.col("createdat").alias("event_at"), F.lit(EVENT_TYPES.index(kind)).alias("kind"),
            F.col(source).alias("source_id"), (F.col(detail) if detail else F.lit(None).cast("string")).alias("detail"),
            (F.col(amount) if amount else F.lit(None).cast("long")).alias("amount"))

    found = reduce(DataFrame.union, [
        events("signup", t.shopper, customer="id"),
        events("order", t.shop_order.join(links.withColumnRenamed("orderid", "id"), "id"), detail="status", amount="grandtotalprice"),
        events("charge", t.charge.join(links, "orderid"), detail="status"),
        events("credit", t.credit_log, amount="valueadded"),
        events("subscription", t.subscription),
        events("pause", t.pause_log.join(owners, "customersubscriptionid"), source="customersubscriptionid"),
        events("cancellation", t.cancellation.join(owners, "customersubscriptionid"), detail="usertype"),
    ]).distinct().withColumn("one", F.lit(1))
    numbered = running_totals(found, "customer_id", ["event_at", "kind", "source_id"], ["one"])
    return numbered.select(
        "customer_id", F.col("cum_one").alias("event_no"), "event_at",
        F.get(F.array(*map(F.lit, EVENT_TYPES)), F.col("kind")).alias("event_type"), "source_id", "detail", "amount")
