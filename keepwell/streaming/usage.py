"""The daily usage rollup maintained from arriving telemetry pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.functions.dates import date_start_utc, utc_date
from keepwell.plans import telemetry
from keepwell.streaming.versions import complete_versions, has_path, version_path

VERSION = "v"


def usage_updates(pages: DataFrame, lateness_days: int = 2) -> DataFrame:
    """Per device and UTC day, the running rollup of the distinct samples seen so far.

    The watermark trails the latest sample time by the allowed lateness plus one
    day, so a sample is dropped only after an earlier page held a sample more than
    ``lateness_days`` after the end of the sample's day, and the de-duplication
    state of a sample outlives its day's window: a repeated sample is never
    counted twice.
    """
    samples = telemetry.usage_records(pages).filter(F.col("net_device_id").isNotNull() & F.col("created_at").isNotNull())
    delay = f"{lateness_days + 1} days"
    deduped = samples.withWatermark("created_at", delay).dropDuplicatesWithinWatermark([*telemetry.USAGE_FIELDS, "net_device_id"])
    return deduped.groupBy("net_device_id", F.window("created_at", "1 day").alias("w")).agg(
        F.sum("bytes_in").alias("bytes_in"), F.sum("bytes_out").alias("bytes_out"), F.sum("period").alias("period"),
        F.max("created_at").alias("created_at"), F.max("uptime").alias("uptime"),
    ).select("net_device_id", utc_date(F.col("w.start")).alias("day"), "bytes_in", "bytes_out", "period", "created_at", "uptime")


def current_usage(spark: SparkSession, table: str) -> DataFrame:
    """The rollup as of the last complete version: every final day, which stands in the
    version that closed it, and the days still open, which only the last version has."""
    versions = complete_versions(spark, table)
    empty = telemetry.empty_usage(spark)
    if not versions:
        return empty.withColumn("final", F.lit(False))
    stored = spark.read.schema(f"{empty.schema.simpleString()[7:-1].replace(':', ' ')}, {VERSION} long, final boolean").parquet(table)
    last = F.lit(versions[-1])
    return stored.where((F.col(VERSION) == last) | (F.col("final") & (F.col(VERSION) < last))).drop(VERSION)


def stream_daily_usage(pages: DataFrame, table: str, checkpoint: str, lateness_days: int = 2) -> DataFrame:
    """Runs the rollup over everything available and returns it.

    Each micro-batch stores a version with the days it closes and the days that can still
    change. A day is closed, and so written for the last time, once the samples seen
    before the micro-batch put it behind the watermark. A replayed micro-batch starts from
    the same open days and overwrites its own version.
    """
    spark = pages.sparkSession
    names = telemetry.empty_usage(spark).columns

    def apply(updates: DataFrame, batch_id: int) -> None:
        earlier = [v for v in complete_versions(spark, table) if v < batch_id]
        still_open = f"{version_path(table, earlier[-1])}/final=false" if earlier else None
        before = telemetry.empty_usage(spark)
        if still_open and has_path(spark, still_open):
            before = spark.read.schema(before.schema).parquet(still_open)
        # The updates are read once: they come from stateful operators.
        both = before.withColumn("_new", F.lit(False)).unionByName(updates.withColumn("_new", F.lit(True)))
        days = both.groupBy("net_device_id", "day").agg(F.max_by(F.struct(*names), "_new").alias("row")).select("row.*")
        watermark = before.agg(F.max("created_at")).first()[0]
        over = date_start_utc(F.date_add("day", 1)) + F.expr(f"INTERVAL {24 * (lateness_days + 1)} HOURS") <= F.lit(watermark)
        days.withColumn("final", F.coalesce(over, F.lit(False))).write.mode("overwrite").partitionBy("final").parquet(version_path(table, batch_id))

    query = (
        usage_updates(pages, lateness_days).writeStream.outputMode("update").foreachBatch(apply)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return current_usage(spark, table).drop("final")
