"""Spark session settings the library relies on.

All reports compute calendar days, months and weeks in UTC, so the session
time zone must be UTC. Adaptive query execution re-plans joins and
coalesces shuffle partitions at run time, and its skew-join handling splits
the partitions of hot keys (one business account holds a large share of
orders and ledger entries).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

UTC = "UTC"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "subsight",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the reports need."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; day and month boundaries depend on it."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. When it is unset, a folder
    under the SQL warehouse directory is used and registered as the
    checkpoint directory, so ``DataFrame.checkpoint()`` works too.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(root)
    return root.rstrip("/")
