"""Weekly, country and credit reports over one small shop, made up so that every
expected value can be worked out by hand from the rows below."""

from datetime import datetime
from decimal import Decimal as D

import pytest

from subsight.operators import credit, forecast
from subsight.schema import SCHEMAS
from subsight.sources.tables import Tables, load_tables
from tests.conftest import data_dir


def at(text):
    return datetime.fromisoformat(text)


def shopper(i, region, held=0, created="2020-01-01", email="ann@mail.example"):
    return i, email, "Ann", "Lee", region, True, held, at(created)


def order(i, created, total, before, used=0, discount=0, region="US", country="US", tags="renewal"):
    return i, "SUCCESS", tags, total, before, used, discount, 13, region, country, country, at(created)


ROWS = {
    "shopper": [shopper(1, "US", 100, created="2024-05-06"), shopper(2, "US", 500), shopper(3, "US"), shopper(4, "UK", 900),
                shopper(5, "EU"), shopper(6, "EU"), shopper(7, "US", 7000, created="2024-05-06", email="missing")],
    "shop_order": [
        order(10, "2024-05-07", 3000, 5000, used=100, discount=200),
        order(11, "2024-05-08", 1000, 2000, used=300, region="UK", country="DE", tags="OTP"),
        order(12, "2023-01-01", 2500, 2500, used=40, tags="otp"),
        order(14, "2022-05-10", 2500, 2500, tags="gift,Otp"),
        order(16, "2021-01-01", 3000, 3000, region="EU", country="DE"), order(17, "2021-02-01", 3000, 3000, region="EU", country="DE"),
        order(18, "2021-02-01", 3000, 3000, region="EU", country="unknown")],
    "order_customer": [(10, 2), (11, 4), (12, 3), (14, 1), (16, 5), (17, 5), (18, 6)],
    "charge": [(100, 10, "SUCCESS", "US", "USD", at("2024-05-07")), (101, 11, "SUCCESS", "UK", "GBP", at("2024-05-11T23:59:59")),
               (102, 12, "SUCCESS", "US", "USD", at("2023-01-02")), (103, 14, "SUCCESS", "US", "USD", at("2022-05-10")),
               (104, 10, "FAILURE", "US", "USD", at("2024-05-08"))],
    "order_variant": [(1, 10, 77, 2), (2, 10, 78, 3), (3, 12, 77, 9)],
    "credit_log": [(1, 2, None, 700, at("2024-05-02")), (2, 2, 10, -100, at("2024-05-07")), (3, 4, None, 50, at("2024-05-31T23:59:59")),
                   (4, 3, None, 20, at("2023-12-31T23:59:59")), (5, 7, None, 999, at("2024-05-02"))],
    "subscription": [(20, 2, 10, 13, "ACTIVE", "EST", at("2024-05-11T12:00:00"), None), (21, 2, 9, 13, "CANCELLED", "EST", at("2023-01-01"), None),
                     (22, 5, 16, 13, "PAUSED", "EU", at("2021-01-01"), None), (23, 5, 17, 13, "ACTIVE", "EU", at("2021-02-01"), None)],
    "cancellation": [(30, 21, at("2024-05-09"), "agent")],
    "catalog_plan": [(13, "Monthly")],
}
WEEK = ("2024-05-05", "2024-05-11")


@pytest.fixture(scope="module")
def shop(spark):
    return Tables.from_frames(spark, **{name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ROWS.items()})


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


def test_credit_by_region(shop):
    assert rows(credit.monthly_credit_summary(shop)) == [("UK", "GBP", D("3.00"), D("0.00"), D("0.50")), ("US", "USD", D("1.00"), D("2.00"), D("7.00"))]
    assert rows(credit.yearly_credit_added(shop)) == [("2023", D("0.20")), ("2024", D("7.00"))]
    assert rows(credit.ledger_credit_used_by_region(shop)) == [("US", 1, D("1.00"))]
    assert rows(credit.units_by_region_plan(shop, "2024-05")) == [("US", "Monthly", 5)]


def test_outstanding_credit(shop):
    # Customers hold 6.00 in the US today; before May they also held the 1.00 used then, and so on.
    assert rows(credit.outstanding_credit_by_month(shop)) == [
        ("2022-05", "US", "USD", D("0.00"), D("7.40"), 1), ("2023-01", "US", "USD", D("0.40"), D("7.00"), 1),
        ("2024-05", "UK", "GBP", D("3.00"), D("9.00"), 1), ("2024-05", "US", "USD", D("1.00"), D("6.00"), 1)]
    assert rows(credit.active_customers_since(shop, "2023-01"), "id", "last_order") == [(2, "2024-05-07"), (3, "2023-01-02"), (4, "2024-05-11")]


def test_credit_overuse(shop):
    found = credit.credit_overuse_by_customer(shop)
    assert rows(found, "id", "current_credit", "added_credit", "used_credit", "difference") == [(4, D("9.00"), D("0.50"), D("3.00"), D("-2.50"))]


def test_forecast_takes_the_mean_that_served_best():
    import numpy as np
    steady = np.tile([90.0, 110.0], 52)
    assert forecast.forecast_week(steady, 8) == pytest.approx(steady[-13:].mean())
    assert forecast.forecast_week(np.arange(104.0), 8) == pytest.approx(np.arange(100.0, 104).mean())  # it grows: the last weeks say most
    assert forecast.forecast_week(np.zeros(1), 8) == 0


def _shifted(spark, root, later):
    """The tables of ``root`` with later rows left out or, if ``later``, all of them."""
    t = load_tables(spark, root)
    cut = {name: t.table(name) if later else t.table(name).where("createdat <= '2023-07-01'")
           for name in ("shop_order", "charge", "credit_log", "pause_log", "shopper", "subscription_log")}
    return Tables.from_frames(spark, subscription=t.subscription, order_customer=t.order_customer, **cut)


def test_later_rows_change_no_forecast(spark):
    early, all_rows = (forecast.weekly_revenue_forecast(_shifted(spark, data_dir("sf0.01"), later), "2023-07-01") for later in (False, True))
    assert rows(early, "region", "week_no", "week_start", "forecast") == rows(all_rows, "region", "week_no", "week_start", "forecast")
    assert len(rows(early)) == 32 and sum(r[3] for r in rows(all_rows)) > 0 == sum(r[3] for r in rows(early))
