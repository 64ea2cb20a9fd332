"""Shared helpers of the report jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession

from subsight.sources.ingest import default_output

# Report date used when a job is run without one, so that runs are
# reproducible (reports never read the wall clock).
DEFAULT_AS_OF = date(2024, 6, 15)


def finish(df: DataFrame, output: str | None = None, partition_by: list[str] | None = None,
           sort_by: list[Column | str] | None = None) -> DataFrame:
    """Return ``df``; with ``output``, first write it there (overwrite, so a
    rerun with the same parameters replaces the table) and return the
    written table. Tables have no order, so a sorted report names its
    ``sort_by`` and is sorted again after reading."""
    if output is None:
        return df
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(output)
    written = df.sparkSession.read.parquet(output)
    return written.orderBy(*sort_by) if sort_by else written


def written(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A job that always writes its report. Without ``output`` it goes to a folder of
    its own for each input and set of parameters, so only a rerun with the same ones replaces it."""
    @wraps(job)
    def run(spark: SparkSession, root: str, *args, output: str | None = None, **kwargs) -> DataFrame:
        given = f"{root} {args} {sorted(kwargs.items())}" if args or kwargs else root
        return job(spark, root, *args, output=output or default_output(spark, job.__name__, given), **kwargs)
    return run
