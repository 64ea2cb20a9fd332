"""UTC calendar helpers: month text, month and day ranges, week buckets.

Month and day filters are written as ranges on the raw timestamp
(``createdat >= t0 AND createdat < t1``) rather than on formatted text, so
they reach the Parquet scan as pushed filters and row groups outside the
range are skipped.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def day_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def month_index(ts: Column) -> Column:
    """Months since year 0, so that months can be counted and compared as numbers."""
    return (F.year(ts) * 12 + F.month(ts) - 1).cast("int")


def month_label(idx: Column) -> Column:
    """'yyyy-MM' of a ``month_index``."""
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def parse_month(month: str) -> date:
    year, mon = month.split("-")
    return date(int(year), int(mon), 1)


def next_month(d: date) -> date:
    return date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def as_date(value: date | datetime | str) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(value)


def as_timestamp(value: date | datetime | str) -> datetime:
    """A UTC instant; dates mean their midnight, naive datetimes are UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value) if ("T" in value or " " in value) else date.fromisoformat(value)
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)


def ts_lit(value: date | datetime | str) -> Column:
    """Timestamp literal of a UTC instant (timezone-aware, so it does not
    depend on the Python process's local zone)."""
    return F.lit(as_timestamp(value))


def on_or_after_month(ts: Column, month: str) -> Column:
    return ts >= ts_lit(parse_month(month))


def in_months(ts: Column, first: str, last: str) -> Column:
    """ts falls in [first month, last month], both inclusive."""
    return (ts >= ts_lit(parse_month(first))) & (ts < ts_lit(next_month(parse_month(last))))


def in_month(ts: Column, month: str) -> Column:
    return in_months(ts, month, month)


def in_days(ts: Column, first: date | str, last: date | str) -> Column:
    """ts falls on a UTC day in [first, last], both inclusive."""
    first, last = as_date(first), as_date(last)
    return (ts >= ts_lit(first)) & (ts < ts_lit(last + timedelta(days=1)))


def after_day(ts: Column, day: date | str) -> Column:
    """ts falls on a UTC day strictly after ``day``."""
    return ts >= ts_lit(as_date(day) + timedelta(days=1))


def week_bucket(ts: Column, start: date | str, n_weeks: int) -> tuple[Column, Column, Column]:
    """Bucket a timestamp into consecutive 7-day weeks from ``start``.

    Returns (in_range, week_start_date, week_end_date) where the labels are
    'yyyy-MM-dd' text. Week k covers days start+7k .. start+7k+6. Grouping
    on the bucket replaces a range join against a week table.
    """
    start = as_date(start)
    in_range = (ts >= ts_lit(start)) & (ts < ts_lit(start + timedelta(days=7 * n_weeks)))
    first = F.lit(start)
    k = F.floor(F.datediff(F.to_date(ts), first) / 7).cast("int")
    week_start = F.date_add(first, k * 7)
    return in_range, F.date_format(week_start, "yyyy-MM-dd"), F.date_format(F.date_add(week_start, 6), "yyyy-MM-dd")


def week_labels(start: date | str, n_weeks: int) -> list[tuple[str, str]]:
    """(start, end) labels of the n weeks, for small in-memory spines."""
    start = as_date(start)
    out = []
    for k in range(n_weeks):
        s = start + timedelta(days=7 * k)
        out.append((s.isoformat(), (s + timedelta(days=6)).isoformat()))
    return out


def year_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy")
