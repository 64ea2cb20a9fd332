"""Typed access to the raw shop tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of part
files) and is read with its declared schema, so Parquet column pruning and
filter pushdown apply to every report built on top.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from subsight.schema import SCHEMAS
from subsight.session import checkpoint_root, ensure_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class Tables:
    """The raw tables of one data set, read lazily with declared schemas.

    Operators take a ``Tables`` and pick the tables they need; a DataFrame is
    only a plan, so unused tables cost nothing. ``Tables.from_frames`` wraps
    DataFrames that already exist (tests, streaming micro-batches).
    """

    spark: SparkSession
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            frames = self.__dict__["frames"]
            if name not in frames:
                if self.root is None:
                    raise KeyError(f"table {name} was not given")
                frames[name] = read_table(self.spark, self.root, name)
            return frames[name]
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        unknown = set(frames) - set(SCHEMAS)
        if unknown:
            raise KeyError(f"unknown tables: {sorted(unknown)}")
        return cls(spark=spark, root=None, frames=dict(frames))


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Tables of the data set under ``root``; pins the session to UTC
    and makes sure that there is a checkpoint folder."""
    ensure_utc(spark)
    checkpoint_root(spark)
    return Tables(spark=spark, root=root)
