"""Reading and writing warehouse tables stored as one Parquet dataset per table."""

from __future__ import annotations

import os
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``root`` as ``<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A table of a few given rows. They are part of the query plan, so that reading them
    takes no Python worker."""
    names = [field.split()[0] for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in names]
    return spark.createDataFrame(pa.table({name: list(values) for name, values in zip(names, columns)}), schema)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Store ``df`` as Parquet at ``path`` and return the stored table read back.

    Loads build the next state of a table from its current one, so the result
    must go to a path the plan does not read; callers pass a new path per run.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: dict[str, DataFrame], base: str) -> dict[str, DataFrame]:
    """Store every table as its own folder under ``base``; returns the stored tables."""
    return {name: write_table(table, f"{base}/{name}") for name, table in tables.items()}
