"""Export jobs: daily CSV snapshots of warehouse tables with a retention of five,
and JSON documents of router configurations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.sources.exports import expire_snapshots, export_documents, export_snapshot
from keepwell.sources.tables import read_table

SNAPSHOT_TABLES = ["source_jobs", "accounts", "help_users"]
SNAPSHOTS_KEPT = 5


def snapshot_schedule(spark: SparkSession, tables: dict[str, DataFrame], out: str, run_days: list[dt.date], keep: int = SNAPSHOTS_KEPT) -> DataFrame:
    """Runs the snapshot job once per day in ``run_days`` (a day may repeat), then
    applies retention. Returns one row per table and snapshot date written, with
    the table's row count and whether the snapshot is kept."""
    counts = {name: df.count() for name, df in tables.items()}
    made: set[str] = set()
    for day in run_days:
        for name, df in tables.items():
            made.add(export_snapshot(df, out, name, day))
    rows = []
    for name in tables:
        for day, kept in expire_snapshots(spark, out, name, keep, made):
            rows.append((name, day, counts[name], kept))
    return spark.createDataFrame(rows, "table_name string, snapshot_date date, rows bigint, kept boolean")


def run_export_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Snapshots on each day from 2027-01-01 to 2027-01-07, the third day run twice."""
    from keepwell.session import scratch_path

    days = [dt.date(2027, 1, d) for d in (1, 2, 3, 3, 4, 5, 6, 7)]
    tables = {name: read_table(spark, root, name) for name in SNAPSHOT_TABLES}
    return snapshot_schedule(spark, tables, out or scratch_path(spark, "snapshots"), days)


# Routers in this state have not been set up yet.
UNCONFIGURED_STATE = "initialized"


def router_backup(routers: DataFrame, groups: DataFrame, configs: DataFrame) -> dict[str, DataFrame]:
    """What the latest backup run saves: ``routers``, one row per router that has been set
    up, with the label of its group and its settings, and ``groups``, each group that they
    refer to, once.

    Settings differ from model to model, so they are kept as variant values and written as
    JSON of their own shape. A router without a known group has the label ``null``; one
    whose settings are missing or no valid JSON has none.
    """
    run = routers.agg(F.max("run_date")).scalar()
    live = routers.where((F.col("run_date") == run) & F.coalesce(F.lower("state") != UNCONFIGURED_STATE, F.lit(True))).dropDuplicates(["id"])
    settings = configs.where(F.col("run_date") == run).dropDuplicates(["router_id"]).select(F.col("router_id").alias("id"), F.try_parse_json("configuration").alias("configuration"))
    labels = groups.select(F.col("id").alias("group_id"), F.col("name").alias("group"))
    saved = live.join(labels, "group_id", "left").join(settings, "id", "left").select(
        "id", "name", F.coalesce("group", F.lit("null")).alias("group"), "description", "full_product_name", "serial_number", "mac", "state", "ipv4_address", "run_date", "configuration",
    )
    used = groups.join(live.select(F.col("group_id").alias("id")), "id", "left_semi")
    return {"routers": saved, "groups": used.withColumn("configuration", F.try_parse_json("configuration"))}


def run_backup_router_configs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes a JSON document per router and per group, and returns the routers'."""
    from keepwell.session import scratch_path

    out = out or scratch_path(spark, "router-configs")
    saved = router_backup(*(read_table(spark, root, name) for name in ("routers", "router_groups", "router_configs")))
    documents = {name: export_documents(rows, "name", "id", f"{out}/{name}") for name, rows in saved.items()}
    return documents["routers"]


EXPORT_SNAPSHOTS_SQL = """
WITH t AS (SELECT 'source_jobs' AS table_name, count(*) AS rows FROM source_jobs
           UNION ALL SELECT 'accounts', count(*) FROM accounts UNION ALL SELECT 'help_users', count(*) FROM help_users),
d AS (SELECT DATE '2027-01-01' + i::INTEGER AS snapshot_date FROM range(7) r(i))
SELECT table_name, snapshot_date, rows::BIGINT AS rows, snapshot_date >= DATE '2027-01-03' AS kept FROM t, d
"""
