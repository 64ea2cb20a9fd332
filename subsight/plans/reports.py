"""Jobs of the report suite, one per report or building block.

Every job reads the raw tables under ``root`` with their declared schemas
(UTC session time zone) and returns the report DataFrame. With ``output`` it is
also written there; jobs marked ``written`` have a default folder for that.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.operators import (
    accruals, analytics, credit, customers, forecast, grants, history, lifecycle, models, orders, profiles, quality, recommend,
    subscriptions, timeline, weekly,
)
from subsight.params import PRICE_SPLIT, TAG_CUTOVER, US_TIME_ZONE_REGIONS
from subsight.plans.common import DEFAULT_AS_OF, finish, written
from subsight.sources import ingest
from subsight.streaming import jobs as streams
from subsight.streaming import order_facts
from subsight.sources.tables import load_tables


# --- customers -------------------------------------------------------------

@written
def valid_customer_tiers(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every shopper flagged basic-, standard- and strict-valid."""
    return finish(customers.valid_customer_tiers(load_tables(spark, root)), output)


def current_credit_by_customer(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(customers.current_credit_by_customer(load_tables(spark, root)), output)


def duplicate_account_emails(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(customers.duplicate_account_emails(load_tables(spark, root)), output)


def merge_duplicate_accounts(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Merge accounts of the same person; the map and the rewritten tables go to ``output``."""
    return customers.merge_duplicate_accounts(load_tables(spark, root), output or ingest.default_output(spark, "merged_accounts", root))


# --- orders ----------------------------------------------------------------

def good_order_charges(spark: SparkSession, root: str, status_set: str = "five",
                       output: str | None = None) -> DataFrame:
    return finish(orders.good_order_charges(load_tables(spark, root), status_set), output)


def revenue_between(spark: SparkSession, root: str, from_day: date | str = date(2024, 1, 1),
                    to_day: date | str = date(2024, 6, 14), output: str | None = None) -> DataFrame:
    return finish(orders.revenue_between(load_tables(spark, root), from_day, to_day), output)


@written
def revenue_to_date(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF,
                    output: str | None = None) -> DataFrame:
    """Revenue from 1 January of the as-of year to the day before."""
    return finish(orders.revenue_to_date(load_tables(spark, root), as_of), output)


def order_class_rollups_charged(spark: SparkSession, root: str, cutover: datetime = TAG_CUTOVER,
                                split: int = PRICE_SPLIT, output: str | None = None) -> DataFrame:
    return finish(orders.order_class_rollups_charged(load_tables(spark, root), cutover, split), output)


def order_class_rollups_by_status(spark: SparkSession, root: str, cutover: datetime = TAG_CUTOVER,
                                  split: int = PRICE_SPLIT, output: str | None = None) -> DataFrame:
    return finish(orders.order_class_rollups_by_status(load_tables(spark, root), cutover, split), output)


# --- subscriptions ---------------------------------------------------------

def subscription_status_view(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(subscriptions.subscription_status_view(load_tables(spark, root)), output)


def last_cancellation_by_customer(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(subscriptions.last_cancellation_by_customer(load_tables(spark, root)), output)


def last_pause_by_customer(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(subscriptions.last_pause_by_customer(load_tables(spark, root)), output)


def month_spine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(subscriptions.month_spine(load_tables(spark, root)), output)


@written
def cohort_retention_by_plan(spark: SparkSession, root: str, min_month: str = "2018-07",
                             regions: tuple[str, ...] = US_TIME_ZONE_REGIONS, output: str | None = None) -> DataFrame:
    """Retention triangle of the subscriptions of ``regions`` with plan counts."""
    return finish(subscriptions.cohort_retention_by_plan(load_tables(spark, root), min_month, regions), output)


@written
def otp_only_customers(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(subscriptions.otp_only_customers(load_tables(spark, root)), output)


def customer_order_subscription(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(subscriptions.customer_order_subscription(load_tables(spark, root)), output)


@written
def subscribers_by_shipping_country(spark: SparkSession, root: str, exclude_region: str = "US",
                                    output: str | None = None) -> DataFrame:
    return finish(subscriptions.subscribers_by_shipping_country(load_tables(spark, root), exclude_region), output)


def churn_profile_charged(spark: SparkSession, root: str, region: str = "US", cutover: datetime = TAG_CUTOVER,
                          split: int = PRICE_SPLIT, output: str | None = None) -> DataFrame:
    return finish(profiles.churn_profile_charged(load_tables(spark, root), region, cutover, split), output)


def churn_profile_by_status(spark: SparkSession, root: str, region: str = "US", cutover: datetime = TAG_CUTOVER,
                            split: int = PRICE_SPLIT, output: str | None = None) -> DataFrame:
    return finish(profiles.churn_profile_by_status(load_tables(spark, root), region, cutover, split), output)


# --- credit ----------------------------------------------------------------

def region_currency_pairs(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(credit.region_currency_pairs(load_tables(spark, root)), output)


def active_customers_since(spark: SparkSession, root: str, since: str = "2021-01",
                           output: str | None = None) -> DataFrame:
    return finish(credit.active_customers_since(load_tables(spark, root), since), output)


def unused_credit_by_region(spark: SparkSession, root: str, active_since: str = "2021-01",
                            output: str | None = None) -> DataFrame:
    return finish(credit.unused_credit_by_region(load_tables(spark, root), active_since), output)


def credit_used_by_region_month(spark: SparkSession, root: str, active_since: str = "2021-01",
                                used_from: str = "2021-01", used_to: str = "2024-05",
                                output: str | None = None) -> DataFrame:
    return finish(credit.credit_used_by_region_month(load_tables(spark, root), active_since, used_from, used_to), output)


@written
def outstanding_credit_by_month(spark: SparkSession, root: str, active_since: str = "2021-01",
                                used_from: str = "2021-01", used_to: str = "2024-05",
                                output: str | None = None) -> DataFrame:
    return finish(credit.outstanding_credit_by_month(load_tables(spark, root), active_since, used_from, used_to), output)


def ledger_credit_used_by_region(spark: SparkSession, root: str, from_day: date | str = "2024-05-01",
                                 as_of: date | str = DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    return finish(credit.ledger_credit_used_by_region(load_tables(spark, root), from_day, as_of), output)


def credit_granted_by_customer(spark: SparkSession, root: str, since: date | str = "2022-03-11",
                               output: str | None = None) -> DataFrame:
    return finish(credit.credit_granted_by_customer(load_tables(spark, root), since), output)


def credit_used_by_customer(spark: SparkSession, root: str, since: date | str = "2022-03-11",
                            output: str | None = None) -> DataFrame:
    return finish(credit.credit_used_by_customer(load_tables(spark, root), since), output)


def credit_consumed_by_customer(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(credit.credit_consumed_by_customer(load_tables(spark, root)), output)


def order_outcomes_by_customer(spark: SparkSession, root: str, region: str = "UK",
                               since: date | str = "2022-03-11", output: str | None = None) -> DataFrame:
    return finish(credit.order_outcomes_by_customer(load_tables(spark, root), region, since), output)


@written
def credit_overuse_by_customer(spark: SparkSession, root: str, region: str = "UK",
                               since: date | str = "2022-03-11", output: str | None = None) -> DataFrame:
    return finish(credit.credit_overuse_by_customer(load_tables(spark, root), region, since), output)


def credit_and_discount_used_by_region(spark: SparkSession, root: str, month: str = "2024-05",
                                       output: str | None = None) -> DataFrame:
    return finish(credit.credit_and_discount_used_by_region(load_tables(spark, root), month), output)


def credit_added_by_region_month(spark: SparkSession, root: str, month: str = "2024-05",
                                 output: str | None = None) -> DataFrame:
    return finish(credit.credit_added_by_region_month(load_tables(spark, root), month), output)


@written
def monthly_credit_summary(spark: SparkSession, root: str, month: str = "2024-05",
                           output: str | None = None) -> DataFrame:
    return finish(credit.monthly_credit_summary(load_tables(spark, root), month), output)


@written
def customer_total_credit(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(credit.customer_total_credit(load_tables(spark, root)), output,
                  sort_by=[F.desc("total_credit"), "id", "currency"])


@written
def yearly_credit_added(spark: SparkSession, root: str, region: str = "US", output: str | None = None) -> DataFrame:
    return finish(credit.yearly_credit_added(load_tables(spark, root), region), output)


def credit_balance_as_of(spark: SparkSession, root: str, as_of: datetime | date | str = DEFAULT_AS_OF,
                         output: str | None = None) -> DataFrame:
    return finish(credit.credit_balance_as_of(load_tables(spark, root), as_of), output)


@written
def units_by_region_plan(spark: SparkSession, root: str, month: str = "2024-06", open_ended: bool = True,
                         output: str | None = None) -> DataFrame:
    return finish(credit.units_by_region_plan(load_tables(spark, root), month, open_ended), output)


def credit_grant_ageing(spark: SparkSession, root: str, as_of: datetime | date | str = "2025-01-01",
                        output: str | None = None) -> DataFrame:
    """What is left of each store-credit grant, how old it is and when it was used up."""
    return finish(grants.credit_grant_ageing(load_tables(spark, root), as_of), output)


def credit_grant_effect(spark: SparkSession, root: str, last_month: str = "2024-09", output: str | None = None) -> DataFrame:
    """Whether customers who were given credit order again more often than like customers who weren't."""
    return finish(grants.credit_grant_effect(load_tables(spark, root), last_month), output)


def credit_liability_by_region_month(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(grants.credit_liability_by_region_month(load_tables(spark, root)), output)


# --- subscription history --------------------------------------------------

def subscription_state_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Dated periods of every subscription's status and plan. With ``store``, the
    history kept there is brought up to date with the log rows of ``root`` that it
    lacks; otherwise it is built anew and written to a folder of its own."""
    t = load_tables(spark, root)
    store = store or f"{ingest.default_output(spark, 'subscription_history', root)}/{uuid.uuid4().hex}"
    return history.with_record_match(history.update_history(spark, t.subscription_log, store), t.subscription)


def subscriber_movement_by_week(spark: SparkSession, root: str, start: str = "2024-05-05", n_weeks: int = 5,
                                output: str | None = None) -> DataFrame:
    return finish(history.subscriber_movement_by_week(load_tables(spark, root), start, n_weeks), output)


def subscription_mrr_by_month(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(history.subscription_mrr_by_month(load_tables(spark, root)), output)


# --- weekly ----------------------------------------------------------------

@written
def new_customers_by_week(spark: SparkSession, root: str, start: str = "2024-05-05", n_weeks: int = 5,
                          output: str | None = None) -> DataFrame:
    return finish(weekly.new_customers_by_week(load_tables(spark, root), start, n_weeks), output)


@written
def revenue_by_charge_week(spark: SparkSession, root: str, start: str = "2024-05-05", n_weeks: int = 5,
                           fx: dict[str, Decimal] | None = None, output: str | None = None) -> DataFrame:
    return finish(weekly.revenue_by_charge_week(load_tables(spark, root), start, n_weeks, fx), output)


@written
def revenue_by_order_week(spark: SparkSession, root: str, start: str = "2024-05-05", n_weeks: int = 5,
                          fx: dict[str, Decimal] | None = None, output: str | None = None) -> DataFrame:
    return finish(weekly.revenue_by_order_week(load_tables(spark, root), start, n_weeks, fx), output)


@written
def cancellations_by_week(spark: SparkSession, root: str, start: str = "2024-05-05", n_weeks: int = 5,
                          output: str | None = None) -> DataFrame:
    return finish(weekly.cancellations_by_week(load_tables(spark, root), start, n_weeks), output)


@written
def otp_only_base_by_week(spark: SparkSession, root: str, start: str = "2024-05-05", n_weeks: int = 5,
                          output: str | None = None) -> DataFrame:
    return finish(weekly.otp_only_base_by_week(load_tables(spark, root), start, n_weeks), output)


@written
def subscriber_base_by_week(spark: SparkSession, root: str, start: str = "2024-05-05", n_weeks: int = 5,
                            output: str | None = None) -> DataFrame:
    return finish(weekly.subscriber_base_by_week(load_tables(spark, root), start, n_weeks), output)


def weekly_kpi(spark: SparkSession, root: str, start: str = "2024-05-05", n_weeks: int = 5,
               fx: dict[str, Decimal] | None = None, output: str | None = None) -> DataFrame:
    """Weekly KPI sheet (revenue, cancellations, customer bases, churn %)."""
    return finish(weekly.weekly_kpi(load_tables(spark, root), start, n_weeks, fx), output,
                  sort_by=[F.desc("week_start_date")])


@written
def weekly_revenue_churn(spark: SparkSession, root: str, start: str = "2024-03-04", n_weeks: int = 4,
                         output: str | None = None) -> DataFrame:
    return finish(weekly.weekly_revenue_churn(load_tables(spark, root), start, n_weeks), output,
                  sort_by=[F.desc("start_date")])


# --- order analytics -------------------------------------------------------

def monthly_revenue_by_region(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(analytics.monthly_revenue_by_region(load_tables(spark, root)), output)


def customer_lifetime_value(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(analytics.customer_lifetime_value(load_tables(spark, root)), output)


def order_charge_reconciliation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(analytics.order_charge_reconciliation(load_tables(spark, root)), output)


def refund_rate_by_month(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(analytics.refund_rate_by_month(load_tables(spark, root)), output)


def trial_conversion_by_month(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(analytics.trial_conversion_by_month(load_tables(spark, root)), output)


def top_product_variants(spark: SparkSession, root: str, k: int = 20, output: str | None = None) -> DataFrame:
    return finish(analytics.top_product_variants(load_tables(spark, root), k), output)


def approx_distinct_buyers_by_month(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(analytics.approx_distinct_buyers_by_month(load_tables(spark, root)), output)


def order_value_quantiles_by_plan(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(analytics.order_value_quantiles_by_plan(load_tables(spark, root)), output)


def customer_rfm_scores(spark: SparkSession, root: str, as_of: datetime | date | str = DEFAULT_AS_OF,
                        output: str | None = None) -> DataFrame:
    return finish(analytics.customer_rfm_scores(load_tables(spark, root), as_of), output)


def cohort_revenue_retention(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(analytics.cohort_revenue_retention(load_tables(spark, root)), output)


def payment_retry_recovery(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(analytics.payment_retry_recovery(load_tables(spark, root)), output)


def variant_pair_affinity(spark: SparkSession, root: str, k: int = 100, output: str | None = None) -> DataFrame:
    return finish(analytics.variant_pair_affinity(load_tables(spark, root), k), output)


def repeat_purchase_gap_by_region(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(analytics.repeat_purchase_gap_by_region(load_tables(spark, root)), output)


def billing_shipping_mismatch(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(analytics.billing_shipping_mismatch(load_tables(spark, root)), output)


def revenue_recognition_by_month(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Revenue billed, earned and deferred per region and month, for the monthly accounts."""
    return finish(accruals.revenue_recognition_by_month(load_tables(spark, root)), output, sort_by=["month", "region"])


@written
def customer_event_timeline(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Everything that happened to each customer, written as one table in time order."""
    return finish(timeline.customer_event_timeline(load_tables(spark, root)), output)


def variant_recommendations(spark: SparkSession, root: str, k: int = 5, output: str | None = None) -> DataFrame:
    """The ``k`` variants that go best with what each customer has bought."""
    return finish(recommend.variant_recommendations(load_tables(spark, root), k), output)


# --- subscription lifecycle ------------------------------------------------

def new_subscriptions_by_plan_month(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(lifecycle.new_subscriptions_by_plan_month(load_tables(spark, root)), output)


def monthly_churn_by_region(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(lifecycle.monthly_churn_by_region(load_tables(spark, root)), output)


def renewals_due(spark: SparkSession, root: str, as_of: datetime | date | str = DEFAULT_AS_OF,
                 horizon_days: int = 30, output: str | None = None) -> DataFrame:
    return finish(lifecycle.renewals_due(load_tables(spark, root), as_of, horizon_days), output)


def subscription_survival_by_plan(spark: SparkSession, root: str, as_of: datetime | date | str = DEFAULT_AS_OF,
                                  steps: int = 24, output: str | None = None) -> DataFrame:
    return finish(lifecycle.subscription_survival_by_plan(load_tables(spark, root), as_of, steps), output)


def plan_transitions(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(lifecycle.plan_transitions(load_tables(spark, root)), output)


def pause_then_cancel_rate(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(lifecycle.pause_then_cancel_rate(load_tables(spark, root)), output)


def subscription_order_reconciliation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(lifecycle.subscription_order_reconciliation(load_tables(spark, root)), output)


# --- models ----------------------------------------------------------------

def churn_risk_model(spark: SparkSession, root: str, run_dir: str | None = None,
                     days: int = models.EARLY_DAYS) -> DataFrame:
    """Train the churn-risk model on subscriptions whose id is not a multiple
    of ten and return the scores of the others. The model, the scores and
    the holdout area under the ROC curve are saved under ``run_dir``. Without one, they
    go to the model store of ``root``, whose current model ``churn_risk_scores_live`` uses."""
    t, store = load_tables(spark, root), ingest.default_output(spark, "churn_risk_model", root)
    run = models.train_churn_model(t, run_dir or f"{store}/{uuid.uuid4().hex}", days)
    if run_dir is None and days == models.EARLY_DAYS:
        models.publish_model(spark, store, run.model_path)
    return run.scores


def churn_risk_scores_live(spark: SparkSession, root: str, as_of: datetime | date | str = "2024-07-01",
                           store: str | None = None, output: str | None = None) -> DataFrame:
    """The retention team's call list: live subscriptions by their risk of cancellation.
    It is written to ``output``. The model comes from ``store`` and is trained only if that has none."""
    t = load_tables(spark, root)
    model = models.stored_model(t, store or ingest.default_output(spark, "churn_risk_model", root))
    return finish(models.live_churn_scores(t, model, as_of), output or ingest.default_output(spark, "churn_call_list", root),
                  sort_by=["call_rank"])


def weekly_revenue_forecast(spark: SparkSession, root: str, as_of: datetime | date | str = "2024-07-01", horizon: int = 8,
                            output: str | None = None) -> DataFrame:
    """Each region's revenue in the coming weeks, forecast and real."""
    return finish(forecast.weekly_revenue_forecast(load_tables(spark, root), as_of, horizon), output)


def customer_spend_forecast(spark: SparkSession, root: str, as_of: datetime | date | str = "2024-07-01", output: str | None = None) -> DataFrame:
    """What each customer will spend in the next 180 days, forecast and real."""
    return finish(forecast.customer_spend_forecast(load_tables(spark, root), as_of), output)


def customer_segments_kmeans(spark: SparkSession, root: str, as_of: datetime | date | str = DEFAULT_AS_OF,
                             k: int = 5, output: str | None = None) -> DataFrame:
    """Every shopper's recency, frequency, spend and credit values and a
    k-means segment, numbered by mean spend (1 = highest)."""
    return finish(models.customer_segments(load_tables(spark, root), as_of, k), output)


# --- data quality ----------------------------------------------------------

def ingest_raw_tables(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Typed clean tables plus quarantine and a load summary under ``output``."""
    return ingest.ingest_raw_tables(spark, root, output)


def deduplicate_raw_rows(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One copy of each distinct row per table under ``output``; repeat counts."""
    return ingest.deduplicate_raw_rows(spark, root, output)


def orphan_reference_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(quality.orphan_reference_report(load_tables(spark, root)), output)


@written
def table_column_profile(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return finish(quality.table_column_profile(load_tables(spark, root)), output)


# --- streams ---------------------------------------------------------------

def charge_stream_hourly_revenue(spark: SparkSession, root: str, output: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    """Run the hourly revenue stream over all available charge files and
    return the sink table."""
    return streams.charge_stream_hourly_revenue(spark, root, output, checkpoint)


def cancellation_stream_daily(spark: SparkSession, root: str, output: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    return streams.cancellation_stream_daily(spark, root, output, checkpoint)


def credit_balance_stream(spark: SparkSession, root: str, output: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    return streams.credit_balance_stream(spark, root, output, checkpoint)


def order_facts_upsert(spark: SparkSession, root: str, state: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Merge all new order, link and charge files into the order fact table
    and return the current table."""
    return order_facts.order_facts_upsert(spark, root, state, checkpoint)

