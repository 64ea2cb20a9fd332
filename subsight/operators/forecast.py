"""Forecasts of revenue per region and of spend per customer, learned from how earlier periods went on."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.functions.calendar import as_timestamp, ts_lit
from subsight.functions.money import to_report_currency
from subsight.functions.predicates import good_order, successful_charge
from subsight.params import FX_RATES
from subsight.sources.tables import Tables

#: Weeks of history, and the numbers of last weeks whose mean may be the forecast. The first is the standard one.
HISTORY_WEEKS = 104
MEANS_OVER = (13, 4, 8, 26, 52)
#: Another mean is taken only if its error was below this share of the standard one's.
CLEARLY_BETTER = 0.9

#: Days of spend that are forecast for a customer, and the ages in days at which an order begins to say less about it.
SPEND_DAYS = 180
ORDER_AGES = (0, 30, 90, 180, 360)
#: The most that the growth from one period to the next may change the forecast level.
MOST_GROWTH = 1.25


def forecast_week(history: np.ndarray, horizon: int) -> float:
    """The mean over the last weeks, over as many as would have served best.

    history: revenue by week, oldest first. Each choice is tried at earlier dates,
    one horizon apart, on the weeks that followed them."""
    dates = range(max(MEANS_OVER), len(history) - horizon + 1, horizon)
    errors = {n: sum(np.abs(history[at:at + horizon] - history[at - n:at].mean()).sum() for at in dates) for n in MEANS_OVER}
    standard, best = MEANS_OVER[0], min(errors, key=errors.get)
    return max(0.0, float(history[-(best if errors[best] < CLEARLY_BETTER * errors[standard] else standard):].mean()))


def weekly_revenue_forecast(t: Tables, as_of: datetime | date | str = "2024-07-01", horizon: int = 8,
                            fx: dict[str, Decimal] | None = None) -> DataFrame:
    """Per region and coming week: revenue of paid orders in the report currency as it
    turned out, and the forecast, made only from orders and charges before ``as_of``."""
    rates, start = fx or FX_RATES, as_timestamp(as_of)
    paid = t.charge.where(successful_charge()).groupBy(F.col("orderid").alias("id")).agg(F.min("createdat").alias("paid_at"))
    week = F.floor((F.unix_micros("createdat") - F.unix_micros(ts_lit(start))) / (7 * 86_400_000_000)).cast("int")
    orders = t.shop_order.where(
        good_order() & F.col("region").isin(*rates) & (F.col("createdat") >= ts_lit(start - timedelta(weeks=HISTORY_WEEKS)))
        & (F.col("createdat") < ts_lit(start + timedelta(weeks=horizon)))).select("id", "region", "grandtotalprice", week.alias("week"))
    known = (F.col("week") >= 0) | (F.col("paid_at") < ts_lit(start))
    revenue = (orders.join(paid, "id").where(known).groupBy("region", "week").agg(F.sum(F.coalesce("grandtotalprice", F.lit(0))).alias("minor"))
               .select("region", "week", to_report_currency(F.col("minor"), F.col("region"), rates).cast("double").alias("revenue")))
    weeks = t.spark.createDataFrame([(region,) for region in rates], "region string").select(
        "region", F.explode(F.sequence(F.lit(-HISTORY_WEEKS), F.lit(horizon - 1))).alias("week"))

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:  # the weeks of one region
        revenue = rows.sort_values("week")["revenue"].to_numpy()
        first = np.flatnonzero(revenue[:HISTORY_WEEKS])
        history = revenue[first[0] if len(first) else HISTORY_WEEKS - 1:HISTORY_WEEKS]
        return pd.DataFrame({"region": rows["region"].iloc[0], "week_no": np.arange(1, horizon + 1, dtype=np.int32),
                             "actual": revenue[HISTORY_WEEKS:], "forecast": forecast_week(history, horizon)})

    return (weeks.join(revenue, ["region", "week"], "left").na.fill(0.0, ["revenue"]).groupBy("region")
            .applyInPandas(forecast, "region string, week_no int, actual double, forecast double")
            .select("region", "week_no", F.date_add(F.lit(start.date()), (F.col("week_no") - 1) * 7).alias("week_start"), "actual", "forecast"))


def spend_periods(t: Tables, as_of: datetime, earlier: int, fx: dict[str, Decimal] | None = None) -> DataFrame:
    """What each customer had spent before ``as_of`` and what they spent in the period after; the
    same for the periods before that, numbered back from 0. Earlier periods know only charges before ``as_of``.

    One pass over the orders serves all periods: an order is copied once for each, and summed
    before the shuffle, so a customer with a large share of all orders is a few rows."""
    charged = t.charge.where(successful_charge()).groupBy(F.col("orderid").alias("id")).agg(F.min("createdat").alias("paid_at"))
    spend = F.coalesce(to_report_currency(F.coalesce("grandtotalprice", F.lit(0)), F.col("region"), fx).cast("double"), F.lit(0.0))
    links = t.order_customer.where("customerid is not null").distinct().select(F.col("orderid").alias("id"), F.col("customerid").alias("customer_id"))
    starts = F.array(*[F.struct(F.lit(n).alias("period"), ts_lit(as_of - timedelta(days=SPEND_DAYS * n)).alias("start")) for n in range(earlier + 1)])
    orders = (t.shop_order.where(good_order() & (F.col("createdat") < ts_lit(as_of + timedelta(days=SPEND_DAYS))))
              .select("id", "createdat", spend.alias("spend")).join(charged, "id").join(links, "id")
              .select("*", F.inline(starts))
              .withColumn("age", (F.unix_micros("start") - F.unix_micros("createdat")) / 86_400_000_000))
    before = (F.col("age") > 0) & (F.col("paid_at") < F.col("start"))
    after = (F.col("age") <= 0) & (F.col("age") > -SPEND_DAYS) & ((F.col("period") == 0) | (F.col("paid_at") < ts_lit(as_of)))
    total = lambda when, value: F.coalesce(F.sum(F.when(when, value)), F.lit(0.0))
    known = []
    for age, until in zip(ORDER_AGES, (*ORDER_AGES[1:], None)):
        aged = before & (F.col("age") > age) & (F.lit(True) if until is None else F.col("age") <= until)
        known += [total(aged, F.col("spend")).alias(f"spend_{age}"), total(aged, F.lit(1.0)).alias(f"orders_{age}")]
    fading = lambda age, days: F.exp(-age / days)
    return orders.groupBy("customer_id", "period").agg(
        total(before & (F.col("age") <= SPEND_DAYS), F.col("spend")).alias("recent_spend"), total(after, F.col("spend")).alias("next_spend"), *known,
        F.min(F.when(before, F.col("age"))).alias("last"), F.max(F.when(before, F.col("age"))).alias("first"),
    ).where("last is not null").select("*", *[fading(F.col(c), d).alias(f"{c}_{d}") for c, d in (("last", 30), ("last", 90), ("first", 90))])


def customer_spend_forecast(t: Tables, as_of: datetime | date | str = "2024-07-01", fx: dict[str, Decimal] | None = None) -> DataFrame:
    """Per customer with a paid order before ``as_of``: spend in the report currency of the 180
    days before, that of the 180 days after as it turned out, and its forecast.

    A linear regression learns from the two periods before how spend and orders of different age
    carry on. It ranks the customers; the sum of all forecasts follows the sum of recent spend, by the
    ratio of the last period and its change since the one before. With no earlier period to learn from, customers are expected to go on as before."""
    periods = spend_periods(t, as_timestamp(as_of), 2, fx).checkpoint()
    inputs = [c for c in periods.columns if c.startswith(("spend_", "orders_", "last_", "first_"))]
    rows = VectorAssembler(inputCols=inputs, outputCol="known").transform(periods)
    sums = {r["period"]: r for r in periods.groupBy("period").agg(
        F.sum("recent_spend").alias("recent"), F.sum(F.when(F.col("period") > 0, F.col("next_spend"))).alias("next")).collect()}
    ratio = {n: sums[n]["next"] / sums[n]["recent"] for n in (1, 2) if n in sums and sums[n]["recent"] and sums[n]["next"]}
    now = rows.where("period = 0")
    if 1 not in ratio:
        forecast = now.withColumn("forecast_spend", F.greatest("recent_spend", F.lit(0.0)))
    else:
        model = LinearRegression(featuresCol="known", labelCol="next_spend", predictionCol="expected", regParam=0.001, solver="normal").fit(rows.where("period > 0"))
        forecast = model.transform(now).withColumn("expected", F.greatest("expected", F.lit(0.0)))
        growth = min(MOST_GROWTH, max(1 / MOST_GROWTH, ratio[1] / ratio.get(2, ratio[1])))
        expected = forecast.agg(F.sum("expected")).first()[0]
        level = sums[0]["recent"] * ratio[1] * growth / expected if expected else 1.0
        forecast = forecast.withColumn("forecast_spend", F.col("expected") * F.lit(max(0.0, level)))
    return forecast.select("customer_id", "recent_spend", F.col("next_spend").alias("actual_spend"), "forecast_spend")
