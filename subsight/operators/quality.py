"""Data-quality checks over the raw tables: dangling references and
per-column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subsight.schema import SCHEMAS, TABLE_NAMES
from subsight.sources.tables import Tables

# (child table, column, parent table, parent key)
REFERENCES = (
    ("order_customer", "orderid", "shop_order", "id"),
    ("order_customer", "customerid", "shopper", "id"),
    ("charge", "orderid", "shop_order", "id"),
    ("order_variant", "orderid", "shop_order", "id"),
    ("subscription", "customerid", "shopper", "id"),
    ("subscription", "orderid", "shop_order", "id"),
    ("cancellation", "customersubscriptionid", "subscription", "id"),
    ("pause_log", "customersubscriptionid", "subscription", "id"),
    ("credit_log", "customerid", "shopper", "id"),
    ("credit_log", "orderid", "shop_order", "id"),
    ("shop_order", "planid", "catalog_plan", "id"),
    ("subscription", "planid", "catalog_plan", "id"),
)


def orphan_reference_report(t: Tables) -> DataFrame:
    """Per reference: child rows whose non-NULL value matches no parent row,
    and child rows with a NULL value.

    Child values are counted per distinct value before the anti join, so a
    value repeated in a third of the rows is one row in the join."""
    parts = []
    for child, col, parent, key in REFERENCES:
        values = (t.table(child).groupBy(F.col(col).alias("v"))
                  .agg(F.count(F.lit(1)).alias("n")))
        keys = t.table(parent).select(F.col(key).alias("v")).distinct().withColumn("found", F.lit(True))
        checked = values.join(keys, "v", "left")
        orphan = F.col("v").isNotNull() & F.col("found").isNull()
        parts.append(checked.agg(
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_refs"))
            .select(F.lit(f"{child}.{col}").alias("check_name"), "orphan_rows", "null_refs"))
    return reduce(DataFrame.unionByName, parts)


def table_column_profile(t: Tables, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Rows, NULLs, distinct non-NULL values and empty strings for every
    declared column of every table.

    One small aggregate per column: each reads a single Parquet column and
    its distinct count is partially aggregated before the shuffle, instead
    of one wide aggregate whose several DISTINCTs replicate every row."""
    parts = []
    for name in tables:
        df = t.table(name)
        for field in SCHEMAS[name].fields:
            c = F.col(field.name)
            empty = (F.count(F.when(c == "", F.lit(1))) if isinstance(field.dataType, T.StringType)
                     else F.lit(0).cast("bigint"))
            parts.append(df.select(field.name).agg(
                F.count(F.lit(1)).alias("rows"), F.count(c).alias("non_null"),
                F.count_distinct(c).alias("distinct_values"), empty.alias("empty_text"))
                .select(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), "rows",
                        (F.col("rows") - F.col("non_null")).alias("nulls"), "distinct_values", "empty_text"))
    return reduce(DataFrame.unionByName, parts)
