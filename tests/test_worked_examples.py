"""Reports against rows worked out by hand. All input rows are made up for the tests."""

from datetime import datetime
from decimal import Decimal

from subsight.operators import credit
from subsight.schema import SCHEMAS
from subsight.sources.tables import Tables


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def shop(spark, **rows) -> Tables:
    return Tables.from_frames(spark, **{name: spark.createDataFrame(found, SCHEMAS[name]) for name, found in rows.items()})


def shopper(i, region, credit=0, email="ann@mail.example", lastname="Lee"):
    return i, email, "Ann", lastname, region, True, credit, at("2019-05-01")


def order(i, status, created, deductions=0):
    return i, status, "renewal", 3000, 3000, deductions, 0, 13, "US", "US", "US", at(created)


def test_order_outcomes(spark):
    t = shop(spark, shopper=[shopper(1, "UK"), shopper(2, "UK", email="missing")],
             shop_order=[order(10, "SUCCESS", "2022-03-12"), order(11, "REJECTED", "2022-03-12"),
                         order(12, "SUCCESS", "2022-03-11T23:59:59"), order(13, None, "2023-01-01"),
                         order(14, "SUCCESS", "2023-01-01"), order(15, "SUCCESS", "2023-01-01")],
             order_customer=[(10, 1), (10, 1), (11, 1), (12, 1), (13, 1), (14, 1), (15, 2)],
             charge=[(i, o, status, "UK", "GBP", at(created)) for i, o, status, created in [
                 (1, 10, "SUCCESS", "2022-03-12"), (2, 10, "REFUNDED", "2022-03-13"), (3, 11, "FAILURE", "2022-03-12"),
                 (4, 12, "SUCCESS", "2022-03-12"), (5, 13, "PARTIALLY_REFUNDED", "2023-01-01"),
                 (6, 14, "SUCCESS", "2022-03-11"), (7, 15, "SUCCESS", "2023-01-01")]])
    found = credit.order_outcomes_by_customer(t).select(
        "id", "successful_orders", "failed_orders", "successful_charge", "refund_charge", "partial_refund_charge", "failure_charge")
    assert list(map(tuple, found.collect())) == [(1, 1, 1, 1, 1, 1, 1)]


def test_total_credit_is_listed_once_per_currency_of_the_region(spark):
    t = shop(spark, shopper=[shopper(1, "US", 500), shopper(2, "US", None), shopper(3, "EU", 2000), shopper(4, "UK", 3000)],
             shop_order=[order(10, "SUCCESS", "2023-01-01", deductions=250), order(11, "REJECTED", "2023-01-01", deductions=900)],
             order_customer=[(10, 1), (11, 1)],
             charge=[(1, 10, "SUCCESS", "US", "USD", at("2023-01-01")), (2, 10, "SUCCESS", "US", "CAD", at("2023-02-01")),
                     (3, 11, "SUCCESS", "US", "USD", at("2023-01-01")), (4, 99, "SUCCESS", "UK", "GBP", at("2023-01-01"))])
    found = credit.customer_total_credit(t).select("id", "currency", "credit", "deductions", "total_credit", "number_orders")
    assert list(map(tuple, found.collect())) == [
        (4, "GBP", Decimal("30.00"), Decimal("0.00"), Decimal("30.00"), 0),
        (1, "CAD", Decimal("5.00"), Decimal("5.00"), Decimal("10.00"), 2),
        (1, "USD", Decimal("5.00"), Decimal("5.00"), Decimal("10.00"), 2)]
