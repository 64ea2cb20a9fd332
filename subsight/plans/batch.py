"""Run the report suite for one as-of date.

Each report is written to ``<output>/<report>/as_of=<date>`` (that folder
is overwritten, so a rerun replaces the partition and never appends), then
a completion record is written to ``<output>/_completed/report=<name>/as_of=<date>``.
A restart skips reports whose record exists; a report stopped between its
data and its record is simply written again.
"""

from __future__ import annotations

from datetime import date, timedelta
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from subsight.functions.calendar import as_date
from subsight.plans import reports
from subsight.plans.common import DEFAULT_AS_OF
from subsight.sources.ingest import default_output



def _as_of(day: date) -> dict:
    return {"as_of": day}


def _last_weeks(n_weeks: int, first_weekday: int) -> Callable[[date], dict]:
    """The ``n_weeks`` weeks that ended before the day; weeks start on ``first_weekday`` (Monday: 1)."""
    def dates(day: date) -> dict:
        this_week = day - timedelta(days=(day.isoweekday() - first_weekday) % 7)
        return {"start": (this_week - timedelta(weeks=n_weeks)).isoformat(), "n_weeks": n_weeks}
    return dates


def _month_before(day: date) -> str:
    return (day.replace(day=1) - timedelta(days=1)).strftime("%Y-%m")


# Reports of the suite and the dates that each takes from the as-of date; the
# others cover the whole history.
SUITE: dict[str, tuple[Callable[..., DataFrame], Callable[[date], dict]]] = {
    "churn_profile_charged": (reports.churn_profile_charged, lambda day: {}),
    "churn_profile_by_status": (reports.churn_profile_by_status, lambda day: {}),
    "cohort_retention_by_plan": (reports.cohort_retention_by_plan, lambda day: {}),
    "yearly_credit_added": (reports.yearly_credit_added, lambda day: {}),
    "outstanding_credit_by_month": (reports.outstanding_credit_by_month, lambda day: {"used_to": _month_before(day)}),
    "subscribers_by_shipping_country": (reports.subscribers_by_shipping_country, lambda day: {}),
    "revenue_to_date": (reports.revenue_to_date, _as_of),
    "credit_overuse_by_customer": (reports.credit_overuse_by_customer, lambda day: {}),
    "monthly_credit_summary": (reports.monthly_credit_summary, lambda day: {"month": _month_before(day)}),
    "weekly_revenue_churn": (reports.weekly_revenue_churn, _last_weeks(4, first_weekday=1)),
    "customer_total_credit": (reports.customer_total_credit, lambda day: {}),
    "units_by_region_plan": (reports.units_by_region_plan, lambda day: {"month": day.strftime("%Y-%m")}),
    "weekly_kpi": (reports.weekly_kpi, _last_weeks(5, first_weekday=7)),
    "ledger_credit_used_by_region": (reports.ledger_credit_used_by_region, _as_of),
    "credit_balance_as_of": (reports.credit_balance_as_of, _as_of),
    "renewals_due": (reports.renewals_due, _as_of),
    "customer_rfm_scores": (reports.customer_rfm_scores, _as_of),
    "subscription_survival_by_plan": (reports.subscription_survival_by_plan, _as_of),
}

RESULT_SCHEMA = "report_name string, as_of date, rows_written bigint"


def _completed(spark: SparkSession, out: str, name: str, day: date, root: str) -> int | None:
    """Rows of the report if it was last written from the tables in ``root``."""
    try:
        rows = spark.read.parquet(f"{out}/_completed/report={name}/as_of={day.isoformat()}").collect()
    except AnalysisException:
        return None
    return rows[0]["rows_written"] if rows and rows[0].asDict().get("root") == root else None


def report_batch_run(spark: SparkSession, root: str, as_of: date | str = DEFAULT_AS_OF,
                     report_names: list[str] | None = None, output: str | None = None,
                     rerun_completed: bool = False) -> DataFrame:
    """Write every requested report under its as_of partition and return one
    row per report with the rows now in that partition."""
    day = as_date(as_of)
    out = (output or default_output(spark, "reports", root)).rstrip("/")
    names = report_names or list(SUITE)
    unknown = [n for n in names if n not in SUITE]
    if unknown:
        raise KeyError(f"unknown reports: {unknown}")
    results = []
    for name in names:
        done = None if rerun_completed else _completed(spark, out, name, day, root)
        if done is None:
            job, dates = SUITE[name]
            target = f"{out}/{name}/as_of={day.isoformat()}"
            job(spark, root, output=target, **dates(day))
            done = spark.read.parquet(target).count()
            (spark.createDataFrame([(done, root)], "rows_written bigint, root string").coalesce(1)
             .write.mode("overwrite").parquet(f"{out}/_completed/report={name}/as_of={day.isoformat()}"))
        results.append((name, day, done))
    return spark.createDataFrame(results, RESULT_SCHEMA)
