"""Shared pieces of the streaming jobs: typed file streams, the keyed table that
micro-batches are merged into, and the checkpoint / output locations.

A ``KeyedTable`` is split by a hash of its keys. A batch reads and rewrites only
the parts that it touches, each into a folder named for the batch, and records which
version of each part is current last of all. A batch that is replayed after a restart
starts from the versions before it and replaces its own folders, so nothing is counted
twice, and readers never see a part that is half written.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from subsight.schema import SCHEMAS
from subsight.session import checkpoint_root, ensure_utc

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one raw table with its declared schema.

    The path is written as a glob matching exactly ``<name>.parquet``
    (``parque[t]``) so that both a single file and a folder of part files
    can be streamed."""
    ensure_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def locations(spark: SparkSession, job: str, root: str, output: str | None,
              checkpoint: str | None) -> tuple[str, str]:
    """(sink folder, checkpoint folder) of a job over ``root``.

    Defaults live side by side in the cluster's shared checkpoint folder,
    keyed by the input folder: rerunning a job over the same input resumes
    from its checkpoint and finds the sink that checkpoint belongs to."""
    digest = hashlib.sha1(root.encode()).hexdigest()[:12]
    base = f"{checkpoint_root(spark)}/subsight/streams/{job}/{digest}"
    sink = output or f"{base}/sink"
    ckpt = checkpoint or f"{base}/checkpoint"
    return sink.rstrip("/"), ckpt.rstrip("/")


@dataclass
class KeyedTable:
    """Rows of ``schema`` under ``path``, in ``parts`` parts by a hash of ``keys``.
    Replaced versions of a part stay on disk until someone clears them."""
    spark: SparkSession
    path: str
    keys: list[str]
    schema: str
    parts: int = 64

    def with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int"))

    def versions(self, before: int | None = None) -> dict[int, int]:
        """The batch that last wrote each part, of all batches or those before one."""
        try:
            known = self.spark.read.schema("part int, version bigint, batch_id bigint").parquet(f"{self.path}/versions")
        except AnalysisException:  # no batch has ended yet
            return {}
        known = known if before is None else known.where(F.col("batch_id") < before)
        last = known.agg(F.max("batch_id")).first()[0]
        return {r["part"]: r["version"] for r in known.where(F.col("batch_id") == last).collect()}  # a row for each part

    def read(self, parts: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The current rows, of all parts or only some."""
        batches: dict[int, list[int]] = {}
        for part, version in self.versions(before).items():
            if parts is None or part in parts:
                batches.setdefault(version, []).append(part)
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        stored = (self.spark.read.schema(f"{self.schema}, part int, batch_id bigint").option("basePath", f"{self.path}/rows")
                  .parquet(*[f"{self.path}/rows/batch_id={batch}" for batch in batches]))
        current = [(F.col("batch_id") == batch) & F.col("part").isin(own) for batch, own in batches.items()]
        return stored.where(reduce(lambda a, b: a | b, current)).drop("part", "batch_id")

    def replace(self, rows: DataFrame, parts: list[int], batch_id: int) -> None:
        """Make ``rows`` the whole content of the given parts."""
        (self.with_part(rows).repartition("part").write.mode("overwrite").partitionBy("part")
         .parquet(f"{self.path}/rows/batch_id={batch_id}"))
        versions = self.versions(batch_id) | dict.fromkeys(parts, batch_id)
        (self.spark.createDataFrame(list(versions.items()), "part int, version bigint").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/versions/batch_id={batch_id}"))

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Put the batch's rows in place of those with the same keys."""
        parts = touched_parts(self.with_part(batch))
        kept = self.read(parts, batch_id).join(batch.select(*self.keys), self.keys, "left_anti")
        self.replace(kept.unionByName(batch), parts, batch_id)


def touched_parts(rows: DataFrame) -> list[int]:
    return [r["part"] for r in rows.select("part").distinct().collect()]  # at most one row for each part


def run_update_stream(agg: DataFrame, sink: str, keys: list[str], checkpoint: str, query_name: str) -> DataFrame:
    """Run an aggregating stream over all available input, then stop. Returns
    the latest row of every key."""
    spark = agg.sparkSession
    checkpoint_root(spark)
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in agg.schema.fields)
    table = KeyedTable(spark, f"{sink}/current", keys, schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.checkpoint(), batch_id)  # written out, so that the stream's state is updated once

    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    query = (agg.writeStream.outputMode("update")
             .foreachBatch(merge)
             .option("checkpointLocation", checkpoint)
             .queryName(query_name)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return table.read()
