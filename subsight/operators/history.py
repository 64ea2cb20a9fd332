"""What held when: subscriptions' states over time, from their log.

A log row is a subscription's full state from its time on; rows of one time go by id.
``state_periods`` merges successive rows with equal status and plan into dated periods,
and ``update_history`` keeps them in a store that new rows, late ones included, bring up
to date. Weekly and monthly reports never pair subscriptions with weeks or months: a
subscription gives one row for each week or month in which its log changes, these become
gains and losses, and running sums over the few weeks or months give the stock.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from subsight.functions.calendar import as_date, ts_lit, week_labels
from subsight.functions.predicates import good_order, successful_charge
from subsight.params import PLAN_MONTHS, RENEWABLE_SUBSCRIPTION_STATUSES, US_TIME_ZONE_REGIONS
from subsight.schema import SCHEMAS
from subsight.sources.tables import Tables

BUCKETS = 64


def in_order() -> Column:
    """By which log rows follow each other."""
    return F.struct("createdat", "id")


def is_live(status: Column) -> Column:
    """Status is exactly one of those of a running subscription; never NULL."""
    return F.coalesce(status.isin(*RENEWABLE_SUBSCRIPTION_STATUSES), F.lit(False))


def customer_region(region: Column) -> Column:
    """US time zones as US; everything else, NULL too, as it is."""
    return F.when(region.isin(*US_TIME_ZONE_REGIONS), "US").otherwise(region)


# --- dated periods ---------------------------------------------------------

def state_periods(log: DataFrame) -> DataFrame:
    """Per subscription its periods in time order: ``subscription_id``,
    ``period_no`` (from 1), ``status``, ``planid``, ``valid_from``, ``valid_to``
    (start of the next period, NULL for the last) and ``orders``, the distinct
    orders logged in it. Successive rows with equal status and plan (NULL equals
    NULL) form one period; repeated rows count once."""
    by_time = Window.partitionBy("customersubscriptionid").orderBy("createdat", "id")
    state = F.struct("status", "planid")
    rows = log.dropDuplicates(["id"]).withColumn("changed", (~state.eqNullSafe(F.lag(state).over(by_time))).cast("int"))
    periods = (rows.withColumn("period_no", F.sum("changed").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy(F.col("customersubscriptionid").alias("subscription_id"), F.col("period_no").cast("int").alias("period_no"))
               .agg(F.first("status").alias("status"), F.first("planid").alias("planid"), F.min("createdat").alias("valid_from"),
                    F.size(F.collect_set("orderid")).cast("long").alias("orders")))
    following = F.lead("valid_from").over(Window.partitionBy("subscription_id").orderBy("period_no"))
    return periods.select("subscription_id", "period_no", "status", "planid", "valid_from", following.alias("valid_to"), "orders")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, or an empty one if nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def update_history(spark: SparkSession, arrived: DataFrame, store: str, buckets: int = BUCKETS) -> DataFrame:
    """Add log rows to the history kept in the folder ``store`` and return all its periods.

    The store holds the log and the periods made from it, both split by a hash
    of the subscription. Rows already there are passed over, so that a batch may
    be given again, and only parts with new rows are read and rewritten. Order
    and age of the rows don't matter: the periods are those of a full rebuild."""
    part = F.pmod(F.xxhash64("customersubscriptionid"), F.lit(buckets)).cast("int").alias("part")
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in SCHEMAS["subscription_log"].fields)
    log_path, periods_path = f"{store}/log", f"{store}/periods"
    log_schema = columns + ", part int"
    new = (arrived.select(*SCHEMAS["subscription_log"].fieldNames(), part)
           .join(_stored(spark, log_path, log_schema).select("id", "part"), ["id", "part"], "left_anti")).checkpoint()
    touched = [row["part"] for row in new.select("part").distinct().collect()]  # at most one row for each part
    if touched:
        log = _stored(spark, log_path, log_schema).where(F.col("part").isin(touched)).unionByName(new)
        # The part of a subscription follows from its id, so periods can be given theirs again.
        periods = state_periods(log).withColumn("part", F.pmod(F.xxhash64("subscription_id"), F.lit(buckets)).cast("int"))
        (periods.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part").parquet(periods_path))
        # The log comes last: if a run stops before, its rows still count as new the next time.
        new.repartition("part").write.mode("append").partitionBy("part").parquet(log_path)
    return _stored(spark, periods_path, "subscription_id long, period_no int, status string, planid int, valid_from timestamp, "
                                        "valid_to timestamp, orders long, part int").drop("part")


def with_record_match(periods: DataFrame, subscription: DataFrame) -> DataFrame:
    """Add ``matches_record``: whether the last period of a subscription agrees
    with its record in status and plan; false without a record, NULL for earlier periods."""
    record = subscription.select(F.col("id").alias("subscription_id"), F.struct("status", "planid").alias("record"))
    same = F.col("record").isNotNull() & F.struct("status", "planid").eqNullSafe(F.col("record"))
    return (periods.join(record, "subscription_id", "left")
            .select(*periods.columns, F.when(F.col("valid_to").isNull(), same).alias("matches_record")))


# --- weekly movement -------------------------------------------------------

MOVES = ("started", "resumed", "paused", "cancelled", "other_lost")


def subscriber_movement_by_week(t: Tables, start: date | str = "2024-05-05", n_weeks: int = 5) -> DataFrame:
    """Live subscriptions per week and region: those at the week's start, how
    they changed until its end, and those at its end. Quiet weeks are listed too."""
    first = as_date(start)
    # Week of each row, counted from 1; rows before the first week are its opening state.
    week = F.greatest(F.lit(0), F.floor(F.datediff(F.to_date("createdat"), F.lit(first)) / 7) + 1).cast("int")
    regions = t.subscription.select(F.col("id").alias("customersubscriptionid"), customer_region(F.col("region")).alias("region"))
    last = (t.subscription_log.where(F.col("createdat") < ts_lit(first + timedelta(days=7 * n_weeks)))
            .groupBy("customersubscriptionid", week.alias("week")).agg(F.max_by("status", in_order()).alias("status")))
    before = Window.partitionBy("customersubscriptionid").orderBy("week")
    states = last.select("*", is_live(F.col("status")).alias("live"), F.lag("week").over(before).isNull().alias("new"),
                         F.coalesce(F.lag(is_live(F.col("status"))).over(before), F.lit(False)).alias("was_live"))
    lost = F.col("was_live") & ~F.col("live")
    status = F.coalesce("status", F.lit(""))
    moves = {"started": F.col("live") & F.col("new"), "resumed": F.col("live") & ~F.col("was_live") & ~F.col("new"),
             "paused": lost & (status == "PAUSED"), "cancelled": lost & (status == "CANCELLED"),
             "other_lost": lost & ~status.isin("PAUSED", "CANCELLED")}
    counted = states.join(regions, "customersubscriptionid").select(
        "region", "week", *[condition.cast("long").alias(name) for name, condition in moves.items()])
    quiet = regions.select("region").distinct().select(
        "region", F.explode(F.sequence(F.lit(0), F.lit(n_weeks))).alias("week"), *[F.lit(0).cast("long").alias(name) for name in MOVES])
    weeks = counted.union(quiet).groupBy("region", "week").agg(*[F.sum(name).alias(name) for name in MOVES])
    gained = F.col("started") + F.col("resumed") - F.col("paused") - F.col("cancelled") - F.col("other_lost")
    closing = F.sum(gained).over(Window.partitionBy("region").orderBy("week"))  # a row for each week
    labels = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in week_labels(first, n_weeks)])
    return (weeks.withColumn("closing", closing).withColumn("opening", F.col("closing") - gained).where("week > 0")
            .withColumn("label", F.get(labels, F.col("week") - 1))
            .select(F.col("label.a").alias("week_start_date"), F.col("label.b").alias("week_end_date"), "region", "opening", *MOVES, "closing"))


# --- recurring revenue -----------------------------------------------------

def subscription_mrr_by_month(t: Tables) -> DataFrame:
    """Per month, plan title and region: the subscriptions live at the month's
    end, those of them that have paid a renewal, and the sum of their last paid
    renewals, each spread over the months of its plan.

    Amounts are summed in twelfths of minor units, which every plan's months
    divide, so that gains and losses cancel out exactly."""
    log = t.subscription_log.dropDuplicates(["id"])
    month = lambda ts: (F.year(ts) * 12 + F.month(ts) - 1)
    ends = log.agg(F.min(month(F.col("createdat"))), F.max(month(F.col("createdat")))).first()
    if ends[0] is None:
        ends = (0, -1)
    months = F.lit(1)
    for plan, n in PLAN_MONTHS.items():
        months = F.when(F.col("planid") == plan, n).otherwise(months)
    charged = t.charge.where(successful_charge()).select(F.col("orderid").alias("id"))
    paid = (t.shop_order.where(good_order()).join(charged, "id", "left_semi")
            .select(F.col("id").alias("orderid"), (F.coalesce("grandtotalprice", F.lit(0)) * (12 / months).cast("long")).alias("monthly")))
    subscriptions = t.subscription.select(F.col("id").alias("customersubscriptionid"), F.col("orderid").alias("first_order"),
                                          customer_region(F.col("region")).alias("region"))
    rows = log.join(subscriptions, "customersubscriptionid").join(paid, "orderid", "left").withColumn(
        "monthly", F.when(~F.col("orderid").eqNullSafe(F.col("first_order")), F.col("monthly")))
    renewal = F.max_by("monthly", F.when(F.col("monthly").isNotNull(), in_order()))
    changes = rows.groupBy("customersubscriptionid", "region", month(F.col("createdat")).alias("month")).agg(
        F.max_by(F.struct("status", "planid"), in_order()).alias("state"), renewal.alias("monthly"))
    in_time = Window.partitionBy("customersubscriptionid").orderBy("month")
    held = changes.select("region", "month", "state.*", F.last("monthly", ignorenulls=True).over(in_time).alias("monthly"),
                          F.lead("month").over(in_time).alias("until")).where(is_live(F.col("status")))
    stock = {"live_subscriptions": F.lit(1), "renewed_subscriptions": F.col("monthly").isNotNull().cast("long"),
             "mrr": F.coalesce("monthly", F.lit(0))}
    flow = lambda at, sign: held.select("region", "planid", F.col(at).alias("month"), *[(sign * v).cast("long").alias(k) for k, v in stock.items()])
    titles = t.catalog_plan.select(F.col("id").alias("planid"), "title")
    flows = (flow("month", 1).union(flow("until", -1).where("month is not null")).groupBy("region", "planid", "month")
             .agg(*[F.sum(name).alias(name) for name in stock]).join(titles, "planid", "left")
             .select(F.coalesce("title", F.lit("Unknown")).alias("title"), "region", "month", *stock)).checkpoint()
    spine = flows.select("title", "region").distinct().select(
        "title", "region", F.explode(F.filter(F.sequence(F.lit(ends[0]), F.lit(max(ends))), lambda m: m <= ends[1])).alias("month"),
        *[F.lit(0).cast("long").alias(name) for name in stock])
    by_month = Window.partitionBy("title", "region").orderBy("month")  # a row for each month
    text = F.format_string("%04d-%02d", F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"))
    return (flows.union(spine).groupBy("title", "region", "month").agg(*[F.sum(name).alias(name) for name in stock])
            .select("title", "region", text.alias("month"), *[F.sum(name).over(by_month).alias(name) for name in stock])
            .where("live_subscriptions > 0")
            .select("month", "title", "region", "live_subscriptions", "renewed_subscriptions", (F.col("mrr") / 1200).alias("mrr")))
