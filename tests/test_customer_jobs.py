"""Accruals, event timelines, the effect of credit grants, and recommendations against
brute-force versions over whole small tables."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from math import sqrt

import pytest

from subsight.operators import accruals, forecast, grants, timeline
from subsight.params import FX_RATES, GOOD_ORDER_STATUSES, PLAN_MONTHS
from subsight.schema import SCHEMAS
from subsight.sources.tables import Tables, load_tables
from tests.conftest import data_dir
from tests.test_history import read

DATA = ["sf0.001", "odd"]


def number(at):
    return at.year * 12 + at.month - 1


def label(month):
    return f"{month // 12}-{month % 12 + 1:02}"


def paid(root, columns):
    charged = {o for o, status in read(root, "charge", "orderid, status") if status == "SUCCESS"}
    return [row[1:] for row in read(root, "shop_order", f"status, id, {columns}") if row[0] in GOOD_ORDER_STATUSES and row[1] in charged]


@pytest.mark.parametrize("data", DATA)
def test_revenue_recognition(spark, data):
    billed, earned = Counter(), Counter()
    for _, region, price, plan, tags, at in paid(data_dir(data), "region, grandtotalprice, planid, tags, createdat"):
        n = 1 if "otp" in (tags or "").lower() or "trial" in (tags or "").lower() else PLAN_MONTHS.get(plan, 1)
        billed[region, number(at)] += price or 0
        for i in range(n):
            earned[region, number(at) + i] += (price or 0) // n if i < n - 1 else (price or 0) - (n - 1) * ((price or 0) // n)
    months = range(min(m for _, m in billed), max(m for _, m in earned) + 1)
    expected = {(label(m), r, billed[r, m], earned[r, m], sum(billed[r, i] - earned[r, i] for i in months if i <= m))
                for r in {r for r, _ in billed} for m in months}
    found = accruals.revenue_recognition_by_month(load_tables(spark, data_dir(data))).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert all(r["deferred"] == 0 for r in found if r["month"] == label(months[-1]))


def test_revenue_of_an_uneven_year(spark):
    # Made up: 1.00 for a year's plan, and a trial of the same plan that is earned at once.
    orders = [(1, "SUCCESS", "renewal", 100, 100, 0, 0, 20, None, "US", "US", datetime(2023, 11, 30)),
              (2, "SUCCESS", "TRIAL", 7, 7, 0, 0, 20, None, "US", "US", datetime(2023, 11, 1))]
    charges = [(i, 1 + i % 2, "SUCCESS", None, "USD", datetime(2023, 12, 1)) for i in range(4)]
    shop = Tables.from_frames(spark, shop_order=spark.createDataFrame(orders, SCHEMAS["shop_order"]), charge=spark.createDataFrame(charges, SCHEMAS["charge"]))
    found = sorted(tuple(r) for r in accruals.revenue_recognition_by_month(shop).collect())
    assert found[0] == ("2023-11", None, 107, 15, 92) and found[1] == ("2023-12", None, 0, 8, 84) and found[-1] == ("2024-10", None, 0, 12, 0) and len(found) == 12
    nothing = Tables.from_frames(spark, shop_order=shop.shop_order.limit(0), charge=shop.charge)
    assert accruals.revenue_recognition_by_month(nothing).collect() == []


@pytest.mark.parametrize("data", DATA)
def test_event_timeline(spark, data):
    root = data_dir(data)
    linked, owner = defaultdict(set), dict(read(root, "subscription", "id, customerid"))
    for order, customer in read(root, "order_customer", "orderid, customerid"):
        linked[order] |= {customer} - {None}
    events = {(i, at, "signup", i, None, None) for i, at in read(root, "shopper", "id, createdat")}
    events |= {(c, at, "order", i, s, price) for i, at, s, price in read(root, "shop_order", "id, createdat, status, grandtotalprice") for c in linked[i]}
    events |= {(c, at, "charge", i, s, None) for i, o, at, s in read(root, "charge", "id, orderid, createdat, status") for c in linked[o]}
    events |= {(c, at, "credit", i, None, v) for i, c, at, v in read(root, "credit_log", "id, customerid, createdat, valueadded")}
    events |= {(c, at, "subscription", i, None, None) for i, c, at in read(root, "subscription", "id, customerid, createdat")}
    events |= {(owner[s], at, "pause", s, None, None) for s, at in read(root, "pause_log", "customersubscriptionid, createdat") if s in owner}
    events |= {(owner[s], at, "cancellation", i, by, None) for i, s, at, by in read(root, "cancellation", "id, customersubscriptionid, createdat, usertype") if s in owner}
    expected, last = set(), Counter()
    for customer, *event in sorted(events, key=lambda e: (e[0], e[1], timeline.EVENT_TYPES.index(e[2]), e[3])):
        last[customer] += 1
        expected.add((customer, last[customer], *event))
    found = timeline.customer_event_timeline(load_tables(spark, root)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("data", DATA)
def test_effect_of_grants(spark, data):
    root, last = data_dir(data), 2024 * 12 + 8
    shoppers = {i: (region, number(at)) for i, region, at in read(root, "shopper", "id, region, createdat")}
    good = {i: number(at) for i, status, at in read(root, "shop_order", "id, status, createdat") if status in GOOD_ORDER_STATUSES}
    orders, given = defaultdict(Counter), defaultdict(set)
    for order, customer in read(root, "order_customer", "orderid, customerid"):
        if order in good:
            orders[customer][good[order]] += 1
    for customer, order, value, at in read(root, "credit_log", "customerid, orderid, valueadded, createdat"):
        if value > 0 and order is None:
            given[number(at)].add(customer)
    expected = {}
    for month in range(min(given), last + 1):
        alike = defaultdict(lambda: ([], []))
        for i, (region, created) in shoppers.items():
            if created < month:
                before = min(2, sum(orders[i][month - d] for d in (1, 2, 3)))
                alike[region, before][i in given[month]].append(any(orders[i][month + d] for d in (1, 2, 3)))
        for region in {r for r, _ in alike}:
            cells = [(yes, no) for (r, _), (no, yes) in alike.items() if r == region and yes and no]
            if cells:
                n = sum(len(yes) for yes, _ in cells)
                rate, like = sum(map(sum, (yes for yes, _ in cells))) / n, sum(len(yes) * sum(no) / len(no) for yes, no in cells) / n
                expected[label(month), region] = (n, rate, like, rate / like if like else None)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in grants.credit_grant_effect(load_tables(spark, root)).collect()}
    assert found.keys() == expected.keys() and len(found) > 20
    assert all(found[key] == pytest.approx(row) for key, row in expected.items())


@pytest.mark.parametrize("data", DATA)
def test_spend_by_customer(spark, data):
    root, as_of, days = data_dir(data), datetime(2024, 7, 1), timedelta(days=180)
    paid_at, expected = {}, {}
    for order, status, at in read(root, "charge", "orderid, status, createdat"):
        if status == "SUCCESS":
            paid_at[order] = min(at, paid_at.get(order, at))
    orders = {i: (at, (price or 0) / 100 * float(FX_RATES.get(region, 0))) for i, at, price, region, status in
              read(root, "shop_order", "id, createdat, grandtotalprice, region, status") if i in paid_at and status in GOOD_ORDER_STATUSES}
    links = [(c, *orders[o], paid_at[o]) for o, c in read(root, "order_customer", "orderid, customerid") if o in orders and c is not None]
    for customer, at, spend, paid in links:
        if at < as_of and paid < as_of:
            row = expected.setdefault(customer, [0, 0])
            row[0] += spend if at >= as_of - days else 0
    for customer, at, spend, _ in links:
        if customer in expected and as_of <= at < as_of + days:
            expected[customer][1] += spend
    found = forecast.customer_spend_forecast(load_tables(spark, root), as_of).collect()
    assert {r["customer_id"] for r in found} == expected.keys() and len(found) == len(expected)
    assert all([r["recent_spend"], r["actual_spend"]] == pytest.approx(expected[r["customer_id"]]) and r["forecast_spend"] >= 0 for r in found)


@pytest.mark.parametrize("as_of", ["2024-01-01", "2024-07-01"])
def test_spend_forecast_finds_the_best_customers(spark, as_of):
    found = forecast.customer_spend_forecast(load_tables(spark, data_dir("sf0.1")), as_of).toPandas()
    top = lambda by: found.sort_values([by, "customer_id"], ascending=[False, True]).head(len(found) // 10)["actual_spend"].sum()
    assert len(found) > 5000 and top("forecast_spend") >= top("recent_spend")
    assert found["forecast_spend"].sum() == pytest.approx(found["actual_spend"].sum(), rel=0.25)


def test_later_rows_change_no_spend_forecast(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    early = Tables.from_frames(spark, order_customer=t.order_customer, **{name: t.table(name).where("createdat < '2024-01-01'") for name in ("shop_order", "charge")})
    found, again = ({r["customer_id"]: r["forecast_spend"] for r in forecast.customer_spend_forecast(x, "2024-01-01").collect()} for x in (early, t))
    assert found == pytest.approx(again) and len(found) > 1000
    first = forecast.customer_spend_forecast(t, "2018-03-01").collect()  # nothing earlier to learn from
    assert all(r["forecast_spend"] == r["recent_spend"] for r in first)
