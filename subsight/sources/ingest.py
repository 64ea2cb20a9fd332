"""Loading raw exports into typed tables.

``ingest_raw_tables`` checks every file against the declared schema, casts
the columns to their declared types, moves rows missing a required value to
a quarantine table and writes the rest as the clean table.
``deduplicate_raw_rows`` writes one copy of every distinct row. Both
overwrite their outputs, so a rerun replaces rather than appends.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subsight.schema import REQUIRED_COLUMNS, SCHEMAS, TABLE_NAMES
from subsight.session import ensure_utc
from subsight.sources.tables import read_table, table_path

# File types that widen to the declared type without loss.
LOSSLESS = {
    T.LongType(): (T.ByteType(), T.ShortType(), T.IntegerType()),
    T.IntegerType(): (T.ByteType(), T.ShortType()),
    T.DoubleType(): (T.FloatType(),),
}

SUMMARY_SCHEMA = "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint"
DEDUP_SCHEMA = "table_name string, rows_in bigint, rows_out bigint, repeats_removed bigint"


def default_output(spark: SparkSession, job: str, root: str) -> str:
    """Output folder of a job run over ``root``: under the SQL warehouse
    directory, keyed by the input folder so different inputs never mix."""
    digest = hashlib.sha1(root.encode()).hexdigest()[:12]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/subsight/{job}/{digest}"


def check_schema(found: T.StructType, name: str) -> list[str]:
    """Problems that prevent reading ``name`` with its declared schema."""
    have = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        got = have.get(field.name.lower())
        if got is None:
            problems.append(f"{name}.{field.name}: missing")
        elif got != field.dataType and got not in LOSSLESS.get(field.dataType, ()):
            problems.append(f"{name}.{field.name}: {got.simpleString()} cannot be read as {field.dataType.simpleString()}")
    return problems


def read_checked(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table, failing on a missing column or a lossy type."""
    raw = spark.read.parquet(table_path(root, name))
    problems = check_schema(raw.schema, name)
    if problems:
        raise ValueError("schema check failed: " + "; ".join(problems))
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def quarantine_reason(name: str) -> F.Column:
    """First required column that is NULL, as 'missing <column>'; NULL if none."""
    expr = None
    for c in REQUIRED_COLUMNS[name]:
        expr = (F.when(F.col(c).isNull(), F.lit(f"missing {c}")) if expr is None
                else expr.when(F.col(c).isNull(), F.lit(f"missing {c}")))
    return expr


def ingest_raw_tables(spark: SparkSession, root: str, output: str | None = None,
                      tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Load each raw table with its declared schema into ``<output>/clean/<table>``;
    rows missing a required value go to ``<output>/quarantine`` (partitioned
    by table, with the reason and the row as JSON). Returns the load summary,
    also written to ``<output>/summary``."""
    ensure_utc(spark)
    out = (output or default_output(spark, "ingest", root)).rstrip("/")
    summary = []
    for name in tables:
        tagged = read_checked(spark, root, name).withColumn("_reason", quarantine_reason(name))
        tagged.filter(F.col("_reason").isNull()).drop("_reason").write.mode("overwrite").parquet(f"{out}/clean/{name}")
        bad = tagged.filter(F.col("_reason").isNotNull())
        (bad.select(F.col("_reason").alias("reason"),
                    F.to_json(F.struct(*[c for c in bad.columns if c != "_reason"])).alias("row"))
         .write.mode("overwrite").parquet(f"{out}/quarantine/table_name={name}"))
        loaded = spark.read.parquet(f"{out}/clean/{name}").count()
        quarantined = spark.read.parquet(f"{out}/quarantine/table_name={name}").count()
        summary.append((name, loaded + quarantined, loaded, quarantined))
    spark.createDataFrame(summary, SUMMARY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def deduplicate_raw_rows(spark: SparkSession, root: str, output: str | None = None,
                         tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Write one copy of each distinct row of every raw table (all columns
    equal, NULL equal to NULL) to ``<output>/<table>`` and return how many
    repeats were removed per table."""
    ensure_utc(spark)
    out = (output or default_output(spark, "dedup", root)).rstrip("/")
    summary = []
    for name in tables:
        df = read_table(spark, root, name)
        df.distinct().write.mode("overwrite").parquet(f"{out}/{name}")
        rows_in = df.count()
        rows_out = spark.read.parquet(f"{out}/{name}").count()
        summary.append((name, rows_in, rows_out, rows_in - rows_out))
    spark.createDataFrame(summary, DEDUP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{out}/_summary")
    return spark.read.parquet(f"{out}/_summary")
