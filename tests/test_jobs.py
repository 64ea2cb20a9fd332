"""Order facts converge to the batch answer under any batch split and
restart; the report batch run writes each partition once and resumes."""

import random
from datetime import date

from pyspark.sql import functions as F

from subsight.plans import batch
from subsight.plans.oracles import report_sql
from subsight.schema import SCHEMAS
from subsight.streaming import order_facts
from tests.compare import assert_same, rows_of
from tests.conftest import data_dir

FACT_TABLES = ("shop_order", "order_customer", "charge")


def _split(spark, src, parts, seed):
    """The fact inputs of ``src`` dealt out at random into ``parts`` pieces
    per table, as (table, piece, DataFrame) in a random order."""
    rng = random.Random(seed)
    files = []
    for name in FACT_TABLES:
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{src}/{name}.parquet")
        df = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
        for p in range(parts):
            files.append((name, p, df.filter(F.col("_part") == p).drop("_part")))
    rng.shuffle(files)
    return files


def test_order_facts_any_split_and_restart(spark, tmp_path):
    root = data_dir("odd")
    src = str(tmp_path / "src")
    state, ck = str(tmp_path / "state"), str(tmp_path / "ck")
    files = _split(spark, root, parts=3, seed=7)
    # Half the files arrive, the job stops, the rest arrive (a few twice) and it restarts.
    half = len(files) // 2
    for name, p, df in files[:half]:
        df.write.mode("append").parquet(f"{src}/{name}.parquet")
    order_facts.order_facts_upsert(spark, src, state, ck, max_files_per_trigger=1).count()
    for name, p, df in files[half:]:
        df.write.mode("append").parquet(f"{src}/{name}.parquet")
    for name, p, df in files[:2]:
        df.write.mode("append").parquet(f"{src}/{name}.parquet")
    got = order_facts.order_facts_upsert(spark, src, state, ck, max_files_per_trigger=2)
    assert_same(got, root, report_sql()["order_facts_upsert"])
    # A restart with no new input leaves the table as it is.
    again = order_facts.order_facts_upsert(spark, src, state, ck)
    assert rows_of(again.collect()) == rows_of(got.collect())


def test_order_facts_single_batch_matches_sql(spark, tmp_path):
    root = data_dir("odd")
    got = order_facts.order_facts_upsert(spark, root, str(tmp_path / "state"), str(tmp_path / "ck"))
    assert_same(got, root, report_sql()["order_facts_upsert"])


def test_report_batch_run_writes_once_and_resumes(spark, tmp_path):
    root = data_dir("odd")
    out = str(tmp_path / "reports")
    names = ["revenue_to_date", "units_by_region_plan", "renewals_due"]
    first = {r["report_name"]: r["rows_written"]
             for r in batch.report_batch_run(spark, root, "2024-06-15", names, out).collect()}
    for name in names:
        job, dates = batch.SUITE[name]
        assert first[name] == job(spark, root, **dates(date(2024, 6, 15))).count()
        part = spark.read.parquet(f"{out}/{name}")
        assert part.filter(F.col("as_of") == "2024-06-15").count() == first[name]
    # A stop after a report's rows but before its completion record: the
    # rerun replaces the partition instead of appending to it.
    marker = tmp_path / "reports" / "_completed" / "report=units_by_region_plan"
    for p in sorted(marker.rglob("*"), reverse=True):
        p.unlink() if p.is_file() else p.rmdir()
    marker.rmdir()
    second = {r["report_name"]: r["rows_written"]
              for r in batch.report_batch_run(spark, root, "2024-06-15", names, out).collect()}
    assert second == first
    for name in names:
        assert spark.read.parquet(f"{out}/{name}").count() == first[name]


def test_report_batch_run_keeps_other_dates(spark, tmp_path):
    root = data_dir("odd")
    out = str(tmp_path / "reports")
    a = batch.report_batch_run(spark, root, "2024-06-15", ["revenue_to_date"], out).collect()
    b = batch.report_batch_run(spark, root, "2024-03-01", ["revenue_to_date"], out).collect()
    assert a[0]["rows_written"] == b[0]["rows_written"] == 1
    days = {str(r[0]) for r in spark.read.parquet(f"{out}/revenue_to_date").select("as_of").distinct().collect()}
    assert days == {"2024-06-15", "2024-03-01"}


def test_report_dates_follow_the_as_of_date(spark, tmp_path):
    dates = {name: take for name, (_, take) in batch.SUITE.items()}
    assert dates["weekly_kpi"](date(2024, 6, 15)) == {"start": "2024-05-05", "n_weeks": 5}  # five Sundays
    assert dates["weekly_kpi"](date(2024, 6, 16)) == {"start": "2024-05-12", "n_weeks": 5}
    assert dates["weekly_revenue_churn"](date(2024, 12, 1)) == {"start": "2024-10-28", "n_weeks": 4}
    assert dates["monthly_credit_summary"](date(2024, 1, 31)) == {"month": "2023-12"}
    root, out = data_dir("odd"), str(tmp_path / "reports")
    for day in ("2024-06-15", "2024-12-01"):
        batch.report_batch_run(spark, root, day, ["weekly_revenue_churn"], out)
    weeks = spark.read.parquet(f"{out}/weekly_revenue_churn").groupBy("as_of").agg(F.min("start_date").alias("first")).collect()
    assert {str(r["as_of"]): str(r["first"])[:10] for r in weeks} == {"2024-06-15": "2024-05-13", "2024-12-01": "2024-10-28"}


def test_completed_reports_of_other_tables_are_written_again(spark, tmp_path):
    out = str(tmp_path / "reports")
    rows = [batch.report_batch_run(spark, data_dir(d), "2024-06-15", ["renewals_due"], out).first()["rows_written"]
            for d in ("odd", "sf0.001")]
    assert rows[1] == batch.reports.renewals_due(spark, data_dir("sf0.001"), "2024-06-15").count()


def test_written_report_keeps_its_order(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that several files are written
    try:
        for _ in range(2):  # the second run replaces the first
            found = batch.reports.customer_total_credit(spark, data_dir("odd"), output=str(tmp_path / "credit")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == batch.reports.customer_total_credit(spark, data_dir("odd")).count()
    assert found == sorted(found, key=lambda r: (-r["total_credit"], r["id"], r["currency"] or ""))
