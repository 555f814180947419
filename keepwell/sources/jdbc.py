"""Reading a database table in parallel partitions above a modified-time mark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_incremental(
    spark: SparkSession,
    url: str,
    table: str,
    modified_column: str,
    mark: dt.datetime,
    partition_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of ``table`` changed strictly after ``mark``, read by ``partitions``
    parallel range queries over ``partition_column``. The mark is pushed into every
    range query as a predicate, so the database only returns changed rows."""
    predicate = f"{modified_column} > '{mark.strftime('%Y-%m-%d %H:%M:%S.%f')}'"
    query = f"(SELECT * FROM {table} WHERE {predicate}) AS changed"
    return spark.read.jdbc(
        url=url,
        table=query,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )
