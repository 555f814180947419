"""Exports: dated CSV snapshots of warehouse tables with retention, and JSON
documents per entity."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keepwell.functions.text import safe_name
from keepwell.sources.reports import UNUSED_NULL_MARKER

# Snapshots come back exactly as saved: outer spaces, quotes, line breaks and microseconds
# survive, and NULL (nothing) differs from empty text (quoted).
SNAPSHOT_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def export_snapshot(df: DataFrame, root: str, table: str, snapshot_date: dt.date) -> str:
    """Writes the table as a CSV snapshot dated ``snapshot_date`` under
    ``root/table/snapshot_date=...``. A rerun on the same day replaces that day's
    snapshot only (dynamic partition overwrite); other days are untouched."""
    target = os.path.join(root, table)
    (
        df.withColumn("snapshot_date", F.lit(snapshot_date))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**SNAPSHOT_OPTIONS)
        .partitionBy("snapshot_date")
        .csv(target)
    )
    return os.path.join(target, f"snapshot_date={snapshot_date.isoformat()}")


def snapshot_dates(spark: SparkSession, root: str, table: str) -> list[dt.date]:
    """The snapshot dates stored for a table, from its folder listing."""
    path, fs = _fs(spark, os.path.join(root, table))
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot_date="):
            out.append(dt.date.fromisoformat(name.split("=", 1)[1]))
    return sorted(out)


def expire_snapshots(spark: SparkSession, root: str, table: str, keep: int, made_here: set[str]) -> list[tuple[dt.date, bool]]:
    """Keeps the ``keep`` newest snapshot dates of a table and deletes the older ones.
    Only snapshot folders written by this run (``made_here``) are deleted; older
    ones are reported as expired and left in place. Returns (date, kept) pairs."""
    dates = snapshot_dates(spark, root, table)
    kept = set(dates[-keep:]) if keep > 0 else set()
    out = []
    for d in dates:
        folder = os.path.join(root, table, f"snapshot_date={d.isoformat()}")
        if d not in kept and folder in made_here:
            path, fs = _fs(spark, folder)
            fs.delete(path, True)
        out.append((d, d in kept))
    return out


def restore_snapshot(spark: SparkSession, root: str, table: str, schema: StructType, as_of: dt.date) -> DataFrame:
    """The table as its newest snapshot dated ``as_of`` or before has it, read from the CSV
    files alone. Without such a snapshot the restore is refused."""
    dates = [day for day in snapshot_dates(spark, root, table) if day <= as_of]
    if not dates:
        raise ValueError(f"no snapshot of {table} on or before {as_of} is left")
    folder = os.path.join(root, table, f"snapshot_date={dates[-1].isoformat()}")
    return spark.read.schema(schema).options(**SNAPSHOT_OPTIONS, multiLine="true", mode="FAILFAST", nullValue=UNUSED_NULL_MARKER).csv(folder)


def export_documents(df: DataFrame, name_col: str, id_col: str, path: str) -> DataFrame:
    """One JSON document per entity, labelled with its cleaned name and id, written
    as a JSON-lines dataset. NULL fields are kept in the documents."""
    docs = df.select(
        F.concat_ws("_", safe_name(F.coalesce(F.col(name_col).cast("string"), F.lit(""))), F.col(id_col).cast("string")).alias("label"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("document"),
    )
    docs.write.mode("overwrite").json(path)
    return df.sparkSession.read.json(path)
