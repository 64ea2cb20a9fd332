"""Typed ingest with quarantine, and exact de-duplication."""

import duckdb
import pytest

from subsight.schema import REQUIRED_COLUMNS, TABLE_NAMES
from subsight.sources.ingest import deduplicate_raw_rows, ingest_raw_tables, read_checked
from tests.conftest import data_dir


def _duck(sql):
    con = duckdb.connect()
    return con.execute(sql).fetchall()


def test_ingest_summary_and_rerun(spark, tmp_path):
    root = data_dir("odd")
    out = str(tmp_path / "ingest")
    first = {r["table_name"]: r for r in ingest_raw_tables(spark, root, out).collect()}
    again = {r["table_name"]: r for r in ingest_raw_tables(spark, root, out).collect()}
    assert first == again
    assert set(first) == set(TABLE_NAMES)
    for name in TABLE_NAMES:
        cond = " OR ".join(f"{c} IS NULL" for c in REQUIRED_COLUMNS[name])
        total, bad = _duck(f"SELECT COUNT(*), COUNT(CASE WHEN {cond} THEN 1 END) FROM '{root}/{name}.parquet'")[0]
        row = first[name]
        assert (row["rows_read"], row["rows_quarantined"]) == (total, bad)
        assert row["rows_read"] == row["rows_loaded"] + row["rows_quarantined"]
        assert spark.read.parquet(f"{out}/clean/{name}").count() == total - bad


def test_ingest_rejects_missing_or_lossy_columns(spark, tmp_path):
    # Made-up order links: one file lacks a column, the other stores ids as text.
    spark.createDataFrame([(1,)], "orderid long").write.parquet(str(tmp_path / "a" / "order_customer.parquet"))
    spark.createDataFrame([("1", 2)], "orderid string, customerid long").write.parquet(
        str(tmp_path / "b" / "order_customer.parquet"))
    with pytest.raises(ValueError, match="missing"):
        read_checked(spark, str(tmp_path / "a"), "order_customer")
    with pytest.raises(ValueError, match="cannot be read"):
        read_checked(spark, str(tmp_path / "b"), "order_customer")


def test_ingest_widens_int_ids(spark, tmp_path):
    spark.createDataFrame([(1, 2)], "orderid int, customerid int").write.parquet(
        str(tmp_path / "order_customer.parquet"))
    df = read_checked(spark, str(tmp_path), "order_customer")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "bigint"]


def test_deduplicate_counts_match_distinct(spark, tmp_path):
    root = data_dir("odd")
    out = str(tmp_path / "dedup")
    summary = {r["table_name"]: r for r in deduplicate_raw_rows(spark, root, out).collect()}
    for name in TABLE_NAMES:
        rows_in, rows_out = _duck(
            f"SELECT (SELECT COUNT(*) FROM '{root}/{name}.parquet'), "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM '{root}/{name}.parquet'))")[0]
        r = summary[name]
        assert (r["rows_in"], r["rows_out"], r["repeats_removed"]) == (rows_in, rows_out, rows_in - rows_out)
    again = {r["table_name"]: r for r in deduplicate_raw_rows(spark, root, out).collect()}
    assert again == summary
