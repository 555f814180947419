"""A table kept as parts, one for each micro-batch, where a part restates the tail of all
earlier ones.

A micro-batch writes only its own rows, however large the table is. Which older rows it
replaces follows from its earliest time, which is listed with the part; readers leave
those rows out. A part counts once it is listed. A batch that failed on the way is written
again to a new folder, and one that was listed before is not applied twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keepwell.sources.tables import write_table
from keepwell.streaming.versions import has_path

PART = "_part"


def append_part(rows: DataFrame, table: str, batch_id: int, ts: str) -> None:
    """Adds the rows of a micro-batch; they replace stored rows at or after their earliest ``ts``."""
    spark = rows.sparkSession
    listing = f"{table}/parts"
    if has_path(spark, listing) and not spark.read.parquet(listing).where(F.col("batch") == batch_id).isEmpty():
        return
    name = f"{batch_id}-{uuid.uuid4().hex[:12]}"
    stored = write_table(rows, f"{table}/rows/{PART}={name}")
    listed = stored.agg(F.lit(batch_id).cast("long").alias("batch"), F.lit(name).alias(PART), F.min(ts).alias("start"))
    listed.write.mode("append").parquet(listing)


def current_rows(spark: SparkSession, table: str, schema: StructType, ts: str) -> DataFrame:
    """The table after all listed parts. Rows without a time are never replaced."""
    if not has_path(spark, f"{table}/parts"):
        return spark.createDataFrame([], schema)
    later = Window.orderBy("batch").rowsBetween(1, Window.unboundedFollowing)  # one row a part
    cutoffs = spark.read.parquet(f"{table}/parts").select(PART, F.min("start").over(later).alias("_cutoff"))
    rows = spark.read.schema(StructType(schema.fields).add(PART, "string")).parquet(f"{table}/rows")
    kept = rows.join(cutoffs, PART).where(F.col(ts).isNull() | F.col("_cutoff").isNull() | (F.col(ts) < F.col("_cutoff")))
    return kept.select(schema.names)
