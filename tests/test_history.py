"""Subscription history, credit grants and merged accounts against brute-force
versions over whole small tables, and late rows against a full rebuild."""

from bisect import bisect_left
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import duckdb
import pytest

from subsight.operators import customers, grants, history
from subsight.params import GOOD_ORDER_STATUSES, PLAN_MONTHS
from subsight.schema import SCHEMAS
from subsight.sources.tables import Tables, load_tables
from tests.conftest import data_dir

LIVE = {"ACTIVE", "IMMINENT", "OVERDUE", "PENDING", "UPCOMING"}
US = {"CST", "MST", "PST", "EST"}
DATA = ["sf0.001", "odd"]


def read(root, name, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    found = con.execute(f"SELECT DISTINCT {columns} FROM read_parquet('{root}/{name}.parquet')").fetchall()
    return [tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row) for row in found]


def logs(root):
    """Log rows of each subscription in time order: (time, id, status, plan, order)."""
    out = defaultdict(list)
    for sub, *row in read(root, "subscription_log", "customersubscriptionid, createdat, id, status, planid, orderid"):
        out[sub].append(tuple(row))
    return {sub: sorted(rows, key=lambda r: r[:2]) for sub, rows in out.items()}


def periods_of(rows):
    found = [list(g) for _, g in groupby(rows, key=lambda r: r[2:4])]
    ends = [g[0][0] for g in found[1:]] + [None]
    return [(n, *g[0][2:4], g[0][0], end, len({r[4] for r in g} - {None})) for n, (g, end) in enumerate(zip(found, ends), 1)]


@pytest.mark.parametrize("data", DATA)
def test_state_history(spark, tmp_path, data):
    root = data_dir(data)
    t = load_tables(spark, root)
    record = {row[0]: row[1:] for row in read(root, "subscription", "id, status, planid")}
    expected = {(sub, *p, None if p[4] else sub in record and record[sub] == p[1:3]) for sub, rows in logs(root).items() for p in periods_of(rows)}
    late = history.update_history(spark, t.subscription_log.where("id % 3 = 0"), str(tmp_path), buckets=4)
    assert 0 < late.count() < len(expected)
    history.update_history(spark, t.subscription_log.where("id % 3 > 0 and customersubscriptionid % 2 = 0"), str(tmp_path), buckets=4)
    for _ in range(2):  # giving all rows again changes nothing
        found = history.with_record_match(history.update_history(spark, t.subscription_log, str(tmp_path), buckets=4), t.subscription)
        assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)


@pytest.mark.parametrize("data", DATA)
def test_weekly_movement(spark, data):
    root, start, weeks = data_dir(data), datetime(2022, 1, 2), 6
    region = {sub: "US" if r in US else r for sub, r in read(root, "subscription", "id, region")}
    expected = defaultdict(Counter)
    for week in range(weeks):
        a, b = start + timedelta(7 * week), start + timedelta(7 * week + 7)
        for place in set(region.values()):
            expected[week, place]["closing"] += 0
        for sub, rows in logs(root).items():
            if sub in region:
                before, after = ([r for r in rows if r[0] < moment] for moment in (a, b))
                was, now = (bool(x) and x[-1][2] in LIVE for x in (before, after))
                cell = expected[week, region[sub]]
                cell["opening"] += was
                cell["closing"] += now
                cell["started"] += now and not before
                cell["resumed"] += now and not was and bool(before)
                lost = {"PAUSED": "paused", "CANCELLED": "cancelled"}.get(after[-1][2], "other_lost") if was and not now else None
                cell[lost] += 1
    found = history.subscriber_movement_by_week(load_tables(spark, root), start.date(), weeks).collect()
    assert len(found) == len(expected)
    for row in found:
        cell = expected[(datetime.fromisoformat(row["week_start_date"]) - start).days // 7, row["region"]]
        assert all(row[name] == cell[name] for name in ("opening", *history.MOVES, "closing")), row


@pytest.mark.parametrize("data", DATA)
def test_recurring_revenue(spark, data):
    root = data_dir(data)
    subs = {sub: (order, "US" if r in US else r) for sub, order, r in read(root, "subscription", "id, orderid, region")}
    charged = {o for o, status in read(root, "charge", "orderid, status") if status == "SUCCESS"}
    paid = {o: (price or 0) / PLAN_MONTHS.get(plan, 1) for o, status, price, plan in read(root, "shop_order", "id, status, grandtotalprice, planid")
            if status in GOOD_ORDER_STATUSES and o in charged}
    title = dict(read(root, "catalog_plan", "id, title"))
    found_logs = logs(root)
    times = [r[0] for rows in found_logs.values() for r in rows]
    first, last = (m.year * 12 + m.month - 1 for m in (min(times), max(times)))
    expected = defaultdict(lambda: [0, 0, 0.0])
    for month in range(first, last + 1):
        end = datetime((month + 1) // 12, (month + 1) % 12 + 1, 1)
        for sub, rows in found_logs.items():
            upto = [r for r in rows if r[0] < end]
            if sub in subs and upto and upto[-1][2] in LIVE:
                renewals = [paid[r[4]] for r in upto if r[4] in paid and r[4] != subs[sub][0]]
                cell = expected[f"{month // 12:04}-{month % 12 + 1:02}", title.get(upto[-1][3], "Unknown"), subs[sub][1]]
                cell[0] += 1
                cell[1] += bool(renewals)
                cell[2] += renewals[-1] / 100 if renewals else 0
    found = {tuple(r)[:3]: tuple(r)[3:] for r in history.subscription_mrr_by_month(load_tables(spark, root)).collect()}
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(tuple(cell)) for key, cell in expected.items())


def ageing(entries, as_of):
    """Uses consume grants one by one, oldest first. entries: (id, customer, value, time)."""
    out = set()
    by_customer = defaultdict(list)
    for i, customer, value, at in entries:
        if at <= as_of:
            by_customer[customer].append((at, i, value))
    for customer, rows in by_customer.items():
        rows.sort()
        uses, total = [], 0
        for at, _, value in rows:
            if value < 0:
                total -= value
                uses.append((total, at))
        upto = 0
        for at, i, value in rows:
            if value > 0:
                upto += value
                left = min(value, max(0, upto - total))
                used_up = None if left else max(at, uses[bisect_left(uses, (upto,))][1])
                out.add((i, customer, at, value, left, used_up, (as_of - at).days))
    return out


@pytest.mark.parametrize("data", DATA)
def test_grant_ageing(spark, data):
    root = data_dir(data)
    found = grants.credit_grant_ageing(load_tables(spark, root), "2024-01-01")
    rows = found.collect()
    assert {tuple(r) for r in rows} == ageing(read(root, "credit_log", "id, customerid, valueadded, createdat"), datetime(2024, 1, 1))
    assert len(rows) == len({r["grant_id"] for r in rows})


def test_grant_ageing_of_a_customer_with_most_entries(spark):
    # Made up: one customer with two thirds of all entries, uses before grants, and equal times.
    entries = [(i, 1 if i % 3 else i, (-1) ** (i % 5 == 0 or i % 7 == 0) * (i % 11 + 1), datetime(2023, 1, 1) + timedelta(hours=i // 4)) for i in range(1, 900)]
    df = spark.createDataFrame([(i, c, None, v, at) for i, c, v, at in entries], SCHEMAS["credit_log"])
    found = grants.credit_grant_ageing(Tables.from_frames(spark, credit_log=df), "2024-01-01").collect()
    assert {tuple(r) for r in found} == ageing(entries, datetime(2024, 1, 1))


@pytest.mark.parametrize("data", DATA)
def test_credit_liability(spark, data):
    root = data_dir(data)
    shoppers = {i: (region, credit or 0) for i, region, credit in read(root, "shopper", "id, region, credit")}
    month = lambda at: f"{at:%Y-%m}"
    entries = [(shoppers.get(c, (None, 0))[0], month(at), v) for _, c, v, at in read(root, "credit_log", "id, customerid, valueadded, createdat")]
    first, last = min(e[1] for e in entries), max(e[1] for e in entries)
    months = [m for y in range(2017, 2027) for k in range(1, 13) if first <= (m := f"{y}-{k:02}") <= last]
    expected = set()
    for region in {r for r, _ in shoppers.values()} | {e[0] for e in entries}:
        own = [e for e in entries if e[0] == region]
        recorded = sum(c for r, c in shoppers.values() if r == region)
        for m in months:
            owed = sum(v for _, at, v in own if at <= m)
            expected.add((m, region, sum(v for _, at, v in own if at == m and v > 0), -sum(v for _, at, v in own if at == m and v < 0), owed,
                          recorded if m == last else None, owed - recorded if m == last else None))
    assert {tuple(r) for r in grants.credit_liability_by_region_month(load_tables(spark, root)).collect()} == expected


@pytest.mark.parametrize("data", DATA)
def test_merged_accounts(spark, tmp_path, data):
    root = data_dir(data)
    people = defaultdict(list)
    shoppers = read(root, "shopper", "id, email, createdat, credit")
    for i, email, created, _ in shoppers:
        email = (email or "").strip().lower()
        before, at, after = email.partition("@")
        people[email if at and len(email) > 2 and "@" in email[1:-1] and "no-mail" not in email else i].append((created, i))
    survivor = {i: min(group)[1] for group in people.values() for _, i in group}
    expected = {i: Counter() for i in survivor.values()}
    for i, *_, credit in shoppers:
        expected[survivor[i]].update(accounts=1, recorded_credit=credit or 0)
    for i in {(survivor.get(c), o) for o, c in read(root, "order_customer", "orderid, customerid") if c in survivor}:
        expected[i[0]]["orders"] += 1
    for _, c in read(root, "subscription", "id, customerid"):
        if c in survivor:
            expected[survivor[c]]["subscriptions"] += 1
    for _, c, v in read(root, "credit_log", "id, customerid, valueadded"):
        if c in survivor:
            expected[survivor[c]]["ledger_balance"] += v
    found = customers.merge_duplicate_accounts(load_tables(spark, root), str(tmp_path)).collect()
    assert {r["customer_id"] for r in found} == set(expected) and len(found) == len(expected)
    assert all(r[name] == expected[r["customer_id"]][name] for r in found for name in r.asDict() if name != "customer_id")
    written = duckdb.connect().execute(f"SELECT id, customerid FROM read_parquet('{tmp_path}/credit_log/*.parquet')").fetchall()
    source = duckdb.connect().execute(f"SELECT id, customerid FROM read_parquet('{root}/credit_log.parquet')").fetchall()
    assert Counter(written) == Counter((i, survivor.get(c, c)) for i, c in source)
