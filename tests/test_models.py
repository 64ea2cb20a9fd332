"""Churn-risk features and model, customer segments and the running totals
they are built on, checked against brute-force versions and held-out data."""

import random

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from subsight.functions.sequence import running_totals, running_totals_at
from subsight.schema import TABLE_NAMES


def _con(root):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return con


def test_running_totals_split_a_hot_key_with_tied_instants(spark):
    # Every row of key 1 has the same instant; the tie-breaker still lets
    # the key spread over partitions, and the totals stay exact.
    rows = [(1, 100, i, i % 7) for i in range(400)] + [(k, k, 0, 1) for k in range(2, 30)]
    df = spark.createDataFrame(rows, "k long, ts long, tb long, v long")
    got = running_totals(df, "k", ["ts", "tb"], ["v"], num_partitions=8).toPandas()
    want = pd.DataFrame(rows, columns=["k", "ts", "tb", "v"]).sort_values(["k", "ts", "tb"])
    want["cum_v"] = want.groupby("k")["v"].cumsum()
    got = got.sort_values(["k", "ts", "tb"]).reset_index(drop=True)
    assert got["cum_v"].tolist() == want["cum_v"].tolist()
    parts = (df.repartitionByRange(8, "k", "ts", "tb").filter(F.col("k") == 1)
             .select(F.spark_partition_id().alias("p")).distinct().count())
    assert parts > 1


def test_running_totals_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        # Key 7 holds most rows, so it spans several range partitions.
        key = 7 if rng.random() < 0.6 else rng.randint(1, 20)
        value = None if rng.random() < 0.1 else rng.randint(-50, 50)
        rows.append((key, i, value, rng.randint(0, 3)))
    df = spark.createDataFrame(rows, "k long, o long, v long, w long")
    got = running_totals(df, "k", ["o"], ["v", "w"], num_partitions=9).toPandas()
    want = pd.DataFrame(rows, columns=["k", "o", "v", "w"]).sort_values(["k", "o"])
    want["cum_v"] = want["v"].fillna(0).groupby(want["k"]).cumsum().astype("int64")
    want["cum_w"] = want.groupby("k")["w"].cumsum()
    got = got.sort_values(["k", "o"]).reset_index(drop=True)
    want = want.reset_index(drop=True)
    assert got["cum_v"].tolist() == want["cum_v"].tolist()
    assert got["cum_w"].tolist() == want["cum_w"].tolist()


@pytest.mark.parametrize("parts", [None, 5])
def test_running_totals_at_wanted_rows_match_brute_force(spark, parts):
    rng = random.Random(5)
    # Key 7 holds most rows, over many slots; some rows have no key, and slot 0 stands for no instant.
    rows = [(7 if rng.random() < 0.6 else rng.choice([None, 1, 2, 3]), i // 40, i, rng.choice([None, 1, -4, 9]), rng.random() < 0.1) for i in range(600)]
    df = spark.createDataFrame(rows, "k long, slot int, o long, v long, probe boolean")
    found = running_totals_at(df, F.col("probe"), "k", "slot", ["o"], ["v"], parts)
    assert found.columns == [*df.columns, "cum_v"]
    want = {o: sum(v or 0 for k2, _, o2, v, _ in rows if k2 == k and o2 <= o) for k, _, o, _, probe in rows if probe}
    assert {r["o"]: r["cum_v"] for r in found.collect()} == want


# Brute force: every subscription paired with every event of its customer.
EARLY_SQL = """
WITH links AS (SELECT orderid, min(customerid) AS customerid FROM order_customer
               WHERE customerid IS NOT NULL GROUP BY orderid),
charges AS (SELECT DISTINCT ON (id) id, orderid, status, createdat FROM charge),
credits AS (SELECT DISTINCT ON (id) id, customerid, valueadded, createdat FROM credit_log),
events AS (
  SELECT l.customerid, o.createdat AS ts, 1 AS orders, coalesce(o.grandtotalprice, 0) AS order_total,
         0 AS charges_failed, 0 AS credit_added, 0 AS pauses
  FROM shop_order o JOIN links l ON l.orderid = o.id
  UNION ALL
  SELECT l.customerid, c.createdat, 0, 0, CASE WHEN c.status = 'SUCCESS' THEN 0 ELSE 1 END, 0, 0
  FROM charges c JOIN links l ON l.orderid = c.orderid
  UNION ALL
  SELECT customerid, createdat, 0, 0, 0, greatest(valueadded, 0), 0 FROM credits
  UNION ALL
  SELECT s.customerid, p.createdat, 0, 0, 0, 0, 1
  FROM pause_log p JOIN subscription s ON s.id = p.customersubscriptionid
),
subs AS (SELECT id, customerid, orderid, status, createdat, createdat + INTERVAL 60 DAY AS cutoff
         FROM subscription WHERE status IS NOT NULL)
SELECT s.id AS subscription_id, (s.status = 'CANCELLED')::INT AS label,
  coalesce(sum(e.orders) FILTER (WHERE e.ts < s.createdat), 0) AS pre_orders,
  coalesce(sum(e.orders) FILTER (WHERE e.ts >= s.createdat AND e.ts < s.cutoff), 0) AS early_orders,
  coalesce(sum(e.order_total) FILTER (WHERE e.ts < s.createdat), 0) AS pre_order_total,
  coalesce(sum(e.order_total) FILTER (WHERE e.ts >= s.createdat AND e.ts < s.cutoff), 0) AS early_order_total,
  coalesce(sum(e.charges_failed) FILTER (WHERE e.ts >= s.createdat AND e.ts < s.cutoff), 0)
    AS early_charges_failed,
  coalesce(sum(e.credit_added) FILTER (WHERE e.ts < s.createdat), 0) AS pre_credit_added,
  coalesce(sum(e.pauses) FILTER (WHERE e.ts >= s.createdat AND e.ts < s.cutoff), 0) AS early_pauses,
  (SELECT count(*) FROM pause_log p WHERE p.customersubscriptionid = s.id AND p.createdat < s.cutoff)
    AS own_pauses,
  (SELECT o.grandtotalprice FROM shop_order o WHERE o.id = s.orderid AND o.createdat < s.cutoff)
    AS start_order_total
FROM subs s
LEFT JOIN events e ON e.customerid = s.customerid
GROUP BY s.id, s.status, s.orderid, s.cutoff
"""

EARLY_COLUMNS = ["subscription_id", "label", "pre_orders", "early_orders", "pre_order_total",
                 "early_order_total", "early_charges_failed", "pre_credit_added", "early_pauses",
                 "own_pauses", "start_order_total"]


BEHAVIOUR_SQL = """
WITH links AS (SELECT orderid, min(customerid) AS customerid FROM order_customer
               WHERE customerid IS NOT NULL GROUP BY orderid),
paid AS (SELECT o.* FROM shop_order o
         WHERE o.status IN ('SUCCESS', 'APPROVED', 'AUTHORISING', 'PENDING', 'DISPATCHING')
           AND o.createdat <= TIMESTAMPTZ '2024-06-15 00:00:00+00'
           AND EXISTS (SELECT 1 FROM charge c WHERE c.orderid = o.id AND c.status = 'SUCCESS')),
per AS (SELECT l.customerid, max(p.createdat) AS last_paid, count(*) AS frequency,
               sum(coalesce(p.grandtotalprice, 0)) AS monetary, sum(coalesce(p.creditdeductions, 0)) AS credit_used
        FROM paid p JOIN links l ON l.orderid = p.id GROUP BY l.customerid),
granted AS (SELECT customerid, sum(valueadded) AS credit_added
            FROM (SELECT DISTINCT ON (id) * FROM credit_log)
            WHERE createdat <= TIMESTAMPTZ '2024-06-15 00:00:00+00' AND valueadded > 0 GROUP BY customerid)
SELECT s.id AS customer_id,
  floor((epoch_us(TIMESTAMPTZ '2024-06-15 00:00:00+00') - epoch_us(coalesce(per.last_paid, s.createdat)))
        / 86400000000)::BIGINT AS recency_days,
  coalesce(per.frequency, 0) AS frequency, coalesce(per.monetary, 0) AS monetary,
  coalesce(g.credit_added, 0) AS credit_added, coalesce(per.credit_used, 0) AS credit_used
FROM shopper s LEFT JOIN per ON per.customerid = s.id LEFT JOIN granted g ON g.customerid = s.id
WHERE s.createdat <= TIMESTAMPTZ '2024-06-15 00:00:00+00'
"""
