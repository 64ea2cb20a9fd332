"""One fact row per order, maintained by merging batches of orders,
customer links and charges.

The three inputs are read as file streams and unioned into one stream;
each micro-batch is merged by ``foreachBatch``, and the streaming
checkpoint records which input files each batch consumed. Per batch:

1. its rows are added to those stored for the same parts of the order ids,
   each distinct row once;
2. the facts of these parts are made anew from the stored rows.

Both tables are split by a hash of the order id, so a small batch reads and
rewrites little. Every fact column is insensitive to repeated rows and to
arrival order (minimum customer id, distinct charge counts, earliest/latest
times), so any split of the input into batches, in any order, with restarts,
gives the same table. Charges or links that arrive before their order are
stored and counted when the order arrives.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.session import checkpoint_root
from subsight.streaming.common import KeyedTable, read_stream, touched_parts

FACT_COLUMNS = ["customer_id", "status", "grandtotalprice", "region", "createdat", "charges",
                "successful_charges", "first_success_at", "last_charge_at"]
FACT_SCHEMA = ("order_id bigint, customer_id bigint, status string, grandtotalprice bigint, region string, "
               "createdat timestamp, charges bigint, successful_charges bigint, first_success_at timestamp, "
               "last_charge_at timestamp")

_UNION = [("kind", "string"), ("order_id", "bigint"), ("customerid", "bigint"), ("charge_id", "bigint"),
          ("status", "string"), ("grandtotalprice", "bigint"), ("region", "string"), ("createdat", "timestamp")]


def _tagged(df: DataFrame, kind: str, **cols) -> DataFrame:
    exprs = []
    for name, dtype in _UNION:
        if name == "kind":
            exprs.append(F.lit(kind).alias("kind"))
        elif name in cols:
            exprs.append(F.col(cols[name]).cast(dtype).alias(name))
        else:
            exprs.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*exprs)


def compute_facts(orders: DataFrame, links: DataFrame, charges: DataFrame) -> DataFrame:
    """Fact rows for the orders in ``orders`` (columns as in the union)."""
    o = (orders.groupBy("order_id")
         .agg(F.first("status").alias("status"), F.first("grandtotalprice").alias("grandtotalprice"),
              F.first("region").alias("region"), F.first("createdat").alias("createdat")))
    cust = links.groupBy("order_id").agg(F.min("customerid").alias("customer_id"))
    ok = F.col("status") == "SUCCESS"
    ch = (charges.groupBy("order_id")
          .agg(F.count_distinct("charge_id").alias("charges"),
               F.count_distinct(F.when(ok, F.col("charge_id"))).alias("successful_charges"),
               F.min(F.when(ok, F.col("createdat"))).alias("first_success_at"),
               F.max("createdat").alias("last_charge_at")))
    return (o.join(cust, "order_id", "left").join(ch, "order_id", "left")
            .fillna(0, ["charges", "successful_charges"])
            .select("order_id", *FACT_COLUMNS))


def merge_orders(rows: KeyedTable, facts: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Add one batch of tagged rows to ``rows`` and bring the facts of their parts up to date."""
    batch = rows.with_part(batch.where(F.col("order_id").isNotNull())).persist()
    try:
        parts = touched_parts(batch)
        rows.replace(rows.read(parts, batch_id).unionByName(batch.drop("part")).distinct(), parts, batch_id)
        stored = rows.read(parts, batch_id + 1)
        facts.replace(compute_facts(*[stored.where(F.col("kind") == kind) for kind in ("order", "link", "charge")]), parts, batch_id)
    finally:
        batch.unpersist()


def order_facts_upsert(spark: SparkSession, root: str, state: str | None = None, checkpoint: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge all new input files under ``root`` into the order fact table and
    return the current table."""
    digest = hashlib.sha1(root.encode()).hexdigest()[:12]
    base = f"{checkpoint_root(spark)}/subsight/order_facts/{digest}"
    state = (state or f"{base}/state").rstrip("/")
    checkpoint = (checkpoint or f"{base}/checkpoint").rstrip("/")
    orders = _tagged(read_stream(spark, root, "shop_order", max_files_per_trigger), "order",
                     order_id="id", status="status", grandtotalprice="grandtotalprice", region="region",
                     createdat="createdat")
    links = _tagged(read_stream(spark, root, "order_customer", max_files_per_trigger), "link",
                    order_id="orderid", customerid="customerid")
    charges = _tagged(read_stream(spark, root, "charge", max_files_per_trigger), "charge",
                      order_id="orderid", charge_id="id", status="status", createdat="createdat")
    rows = KeyedTable(spark, f"{state}/rows", ["order_id"], ", ".join(f"{name} {dtype}" for name, dtype in _UNION))
    facts = KeyedTable(spark, f"{state}/facts", ["order_id"], FACT_SCHEMA)
    query = (orders.unionByName(links).unionByName(charges).writeStream
             .foreachBatch(lambda batch, batch_id: merge_orders(rows, facts, batch, batch_id))
             .option("checkpointLocation", checkpoint)
             .queryName("order_facts_upsert")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return facts.read()
