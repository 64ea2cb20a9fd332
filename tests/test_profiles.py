"""Churn profiles against rows worked out by hand, and estimates against exact values."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from subsight.functions.calendar import month_text
from subsight.functions.predicates import good_order
from subsight.operators import analytics, orders, profiles
from subsight.schema import SCHEMAS
from subsight.sources.tables import Tables, load_tables
from tests.conftest import data_dir


def day(text: str) -> datetime:
    return datetime.fromisoformat(text)


# Made up for the test: 1 has no subscription, 2 a corrupted one, 3 is on trial, 4 lives
# elsewhere, and the only order of 5 has no tags and costs exactly the price split.
ROWS = {
    "shopper": [(i, f"{i}@mail.example", "Ann", "Lee", "UK" if i == 4 else "US", True, 0, day("2019-05-01"))
                for i in range(1, 6)],
    "shop_order": [(i, status, tags, price, price, 0, 0, 13, "US", "US", "US", day(created)) for i, status, tags, price, created in [
        (10, "SUCCESS", "subscription", 3000, "2023-01-01"),
        (11, "SUCCESS", "otp", 500, "2023-02-01"),
        (20, "SUCCESS", "renewal", 4000, "2023-03-01"),
        (30, "SUCCESS", "trial", 0, "2023-01-05"),
        (31, "REJECTED", "trial", 0, "2023-01-06"),
        (40, "SUCCESS", "renewal", 4000, "2023-03-01"),
        (50, "SUCCESS", None, 2000, "2020-01-01")]],
    "order_customer": [(10, 1), (11, 1), (20, 2), (30, 3), (31, 3), (40, 4), (50, 5)],
    "charge": [(i, order, status, "US", "USD", day(created)) for i, order, status, created in [
        (1, 10, "SUCCESS", "2023-01-02"), (2, 11, "SUCCESS", "2023-02-01"), (3, 20, "SUCCESS", "2023-03-01"),
        (4, 20, "SUCCESS", "2023-04-01"), (5, 20, "FAILURE", "2023-05-01"), (6, 30, "SUCCESS", "2023-01-05"),
        (7, 40, "SUCCESS", "2023-03-01"), (8, 50, "SUCCESS", "2020-01-01")]],
    "subscription": [(200, 2, 20, 13, "CORRUPTED", "EST", day("2023-03-01"), None),
                     (300, 3, 30, 13, "CANCELLED", "EST", day("2023-01-05"), None)],
    "cancellation": [(1, 200, day("2023-06-01"), "agent"), (2, 200, day("2023-05-20"), "agent"),
                     (3, 300, day("2023-01-20"), "customer")],
    "pause_log": [(200, day("2023-05-15"))],
}


@pytest.fixture(scope="module")
def shop(spark):
    return Tables.from_frames(spark, **{name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ROWS.items()})


def picked(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_profile_of_charged_orders(shop):
    found = profiles.churn_profile_charged(shop)
    assert picked(found, "customer_id", "subscription_status", "last_cancellation_date", "last_pause_date") == [
        (1, None, None, None), (2, "PAUSED", day("2023-06-01"), day("2023-05-15"))]
    assert picked(found, "customer_id", "num_otp_orders", "total_otp_spend", "last_otp_order", "num_trial_orders") == [
        (1, 1, 500, day("2023-02-01"), None), (2, None, None, None, None)]
    assert picked(found, "customer_id", "num_renewal_orders", "total_renewal_spend", "last_renewal_order") == [
        (1, 1, 3000, day("2023-01-02")), (2, 2, 8000, day("2023-04-01"))]
    assert picked(found, "customer_id", "num_orders", "total_spend", "last_order") == [
        (1, 2, 3500, day("2023-02-01")), (2, 2, 8000, day("2023-04-01"))]


def test_profile_with_a_higher_price_split(shop):
    """The order of exactly 2000 becomes a trial, so its customer stays out; at 1999 it is a renewal."""
    assert [r[0] for r in picked(profiles.churn_profile_charged(shop, split=2001), "customer_id")] == [1, 2]
    assert [r[0] for r in picked(profiles.churn_profile_charged(shop, split=1999), "customer_id")] == [1, 2, 5]


def test_profile_by_order_status(shop):
    found = profiles.churn_profile_by_status(shop)
    assert picked(found, "customer_id", "subscription_status", "last_cancellation_date") == [
        (1, "ACTIVE", None), (3, "CANCELLED", day("2023-01-20"))]
    assert picked(found, "customer_id", "num_trial_orders", "total_trial_spend", "last_trial_order", "last_trial_charge") == [
        (1, 1, 500, day("2023-02-01"), day("2023-02-01")), (3, 1, 0, day("2023-01-05"), day("2023-01-05"))]
    assert picked(found, "customer_id", "num_otp_orders", "num_renewal_orders", "num_orders", "total_spend") == [
        (1, None, 1, 2, 3500), (3, None, None, 1, 0)]


def test_estimated_buyers_are_near_the_exact_count(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    links = t.order_customer.where("customerid is not null").withColumnRenamed("orderid", "id")
    exact = (t.shop_order.select("id", "region", "createdat").join(links, "id")
             .groupBy(month_text(F.col("createdat")).alias("month"), "region").agg(F.count_distinct("customerid")))
    exact = {(r[0], r[1]): r[2] for r in exact.collect()}
    found = analytics.approx_distinct_buyers_by_month(t).collect()
    assert len(found) == len(exact) > 0
    for r in found:
        assert abs(r["buyers_estimate"] - exact[r["month"], r["region"]]) <= max(1, 0.05 * exact[r["month"], r["region"]])


def test_buyers_are_sketched_by_month_and_region_only(spark, capsys):
    """A repeated order counts once, and no sketch is kept for a single order."""
    at, later = datetime(2024, 1, 5), datetime(2024, 2, 5)
    t = Tables.from_frames(
        spark,
        shop_order=spark.createDataFrame([(1, "US", at), (1, "US", at), (2, "US", at), (3, None, at), (4, "US", later)],
                                         "id long, region string, createdat timestamp"),
        order_customer=spark.createDataFrame([(1, 7), (1, 7), (1, 8), (2, 7), (3, 9), (4, None)], "orderid long, customerid long"))
    found = analytics.approx_distinct_buyers_by_month(t)
    assert {tuple(r) for r in found.collect()} == {("2024-01", "US", 2.0, 2), ("2024-01", None, 1.0, 1)}
    capsys.readouterr()
    found.explain()
    sketches = [line for line in capsys.readouterr().out.splitlines() if "approx_count_distinct" in line]
    assert sketches and not any(re.search(r"keys=\[[^\]]*\bid#", line) for line in sketches)


def test_estimated_quantiles_have_the_right_rank(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    values = {}
    for r in t.shop_order.where(good_order()).where("planid is not null and grandtotalprice is not null").collect():
        values.setdefault(r["planid"], []).append(r["grandtotalprice"])
    found = analytics.order_value_quantiles_by_plan(t).collect()
    assert {r["planid"]: r["orders"] for r in found} == {plan: len(v) for plan, v in values.items()}
    for r in found:
        own = values[r["planid"]]
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            slack = len(own) / 10000 + 1
            assert sum(v < value for v in own) <= share * len(own) + slack
            assert sum(v <= value for v in own) >= share * len(own) - slack


@pytest.mark.parametrize("job", [orders.order_class_rollups_charged, orders.order_class_rollups_by_status])
def test_orders_are_classed_before_they_are_joined(job, shop):
    plan = job(shop)._jdf.queryExecution().optimizedPlan().toString()
    sums = [line for line in plan.splitlines() if "Aggregate" in line]
    assert sums and not any("tags" in line for line in sums)
