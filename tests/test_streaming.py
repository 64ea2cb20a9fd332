"""Streams give the batch answer, across restarts and repeated input."""

import datetime as dt
from decimal import Decimal

import pytest

from subsight.plans.oracles import report_sql
from subsight.schema import SCHEMAS
from subsight.streaming import jobs
from subsight.streaming.common import KeyedTable
from tests.compare import assert_same
from tests.conftest import data_dir

T0 = dt.datetime(2024, 5, 1, 10, 15)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("name", ["charge_stream_hourly_revenue", "cancellation_stream_daily", "credit_balance_stream"])
def test_stream_matches_batch_sql(spark, tmp_path, name):
    root = data_dir("odd")
    df = getattr(jobs, name)(spark, root, output=str(tmp_path / "sink"), checkpoint=str(tmp_path / "ck"))
    assert_same(df, root, report_sql()[name])


def test_charge_stream_restart_counts_each_charge_once(spark, tmp_path):
    src = str(tmp_path / "src")
    # Made-up orders and charges: a repeated charge, a late charge, a charge of
    # an order that never arrives and a failed one.
    _write(spark, src, "shop_order", [
        (1, "SUCCESS", "otp", 1000, 1000, 0, 0, None, "US", "US", "US", T0),
        (2, "SUCCESS", None, None, None, None, None, 13, None, "", "", T0),
    ])
    _write(spark, src, "charge", [
        (10, 1, "SUCCESS", "US", "USD", T0),
        (10, 1, "SUCCESS", "US", "USD", T0),
        (11, 2, "SUCCESS", None, None, T0 + dt.timedelta(minutes=5)),
        (12, 99, "SUCCESS", "US", "USD", T0),
        (13, 1, "FAILURE", "US", "USD", T0),
    ])
    out, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    first = {tuple(r) for r in jobs.charge_stream_hourly_revenue(spark, src, out, ck).collect()}
    assert first == {("2024-05-01 10:00", "US", 1, Decimal("10.00")),
                     ("2024-05-01 10:00", None, 1, Decimal("0.00"))}
    # A later file repeats charge 10 and adds a late charge 14 of order 1 from the day before.
    _write(spark, src, "charge", [(10, 1, "SUCCESS", "US", "USD", T0),
                                  (14, 1, "SUCCESS", "US", "USD", T0 - dt.timedelta(days=1))])
    second = {tuple(r) for r in jobs.charge_stream_hourly_revenue(spark, src, out, ck).collect()}
    assert second == {("2024-05-01 10:00", "US", 1, Decimal("10.00")),
                      ("2024-05-01 10:00", None, 1, Decimal("0.00")),
                      ("2024-04-30 10:00", "US", 1, Decimal("10.00"))}
    # Restarting with no new input changes nothing.
    third = {tuple(r) for r in jobs.charge_stream_hourly_revenue(spark, src, out, ck).collect()}
    assert third == second
    # The order of charge 12 arrives at last; its charge is counted, once.
    _write(spark, src, "shop_order", [(99, "SUCCESS", "otp", 500, 500, 0, 0, None, "UK", "GB", "GB", T0)])
    for _ in range(2):
        fourth = {tuple(r) for r in jobs.charge_stream_hourly_revenue(spark, src, out, ck).collect()}
        assert fourth == second | {("2024-05-01 10:00", "UK", 1, Decimal("5.00"))}


def test_cancellation_stream_moves_id_to_earliest_day(spark, tmp_path):
    src = str(tmp_path / "src")
    _write(spark, src, "cancellation", [(1, 100, T0, " Agent "), (2, 101, T0, None), (3, 102, T0, "")])
    out, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    first = {tuple(r) for r in jobs.cancellation_stream_daily(spark, src, out, ck).collect()}
    assert first == {("2024-05-01", "agent", 1), ("2024-05-01", "unknown", 2)}
    # The same id 1 arrives again, dated a day earlier and typed differently.
    _write(spark, src, "cancellation", [(1, 100, T0 - dt.timedelta(days=1), "customer")])
    second = {tuple(r) for r in jobs.cancellation_stream_daily(spark, src, out, ck).collect()}
    assert second == {("2024-04-30", "customer", 1), ("2024-05-01", "unknown", 2)}


def test_credit_stream_upserts_balances(spark, tmp_path):
    src = str(tmp_path / "src")
    _write(spark, src, "credit_log", [(1, 7, None, 500, T0), (1, 7, None, 500, T0), (2, 7, 3, -200, T0),
                                       (3, None, None, 50, T0)])
    out, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    first = [tuple(r) for r in jobs.credit_balance_stream(spark, src, out, ck).collect()]
    assert first == [(7, 500, 200, 300, 2, T0)]
    _write(spark, src, "credit_log", [(4, 7, None, 0, T0 + dt.timedelta(hours=1)), (2, 7, 3, -200, T0)])
    second = [tuple(r) for r in jobs.credit_balance_stream(spark, src, out, ck).collect()]
    assert second == [(7, 500, 200, 300, 3, T0 + dt.timedelta(hours=1))]


def test_a_batch_reads_and_writes_only_the_parts_it_touches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint, v string", parts=16)
    batch = lambda rows: spark.createDataFrame(rows, table.schema)
    table.upsert(batch([(i, "old") for i in range(200)]), 0)
    for _ in range(2):  # the second time as after a restart
        table.upsert(batch([(5, "new"), (500, "new")]), 1)
        assert {tuple(r) for r in table.read().collect()} == {(i, "old") for i in range(200) if i != 5} | {(5, "new"), (500, "new")}
    assert 1 <= list(table.versions().values()).count(1) <= 2
    assert table.read(before=1).count() == 200
    table.upsert(batch([]), 2)
    assert table.read().count() == 201
