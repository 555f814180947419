"""Router telemetry: device listings and usage and signal samples landed as API
pages, compacted into one row per device and UTC day.

Each refresh rebuilds the rollups from the start of the latest stored day (or a
week back on a first run), only for known devices, and keeps a year of history.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from keepwell.functions.dates import date_start_utc, parse_iso_utc, utc_date
from keepwell.functions.text import resource_id
from keepwell.sources.pages import read_json_pages
from keepwell.sources.tables import read_table, write_table

DEVICES = "net_devices"
USAGE = "net_device_usage_samples"
SIGNAL = "net_device_signal_samples"

DEVICE_RECORD = (
    StructType().add("id", IntegerType()).add("name", StringType()).add("carrier", StringType())
    .add("connection_state", StringType()).add("router", StringType()).add("mode", StringType())
    .add("updated_at", StringType()).add("uptime", DoubleType())
)
USAGE_RECORD = (
    StructType().add("bytes_in", LongType()).add("bytes_out", LongType()).add("created_at", StringType())
    .add("net_device", StringType()).add("period", DoubleType()).add("uptime", DoubleType())
)
# Signal metrics averaged per day; those stored as integers are rounded.
SIGNAL_DOUBLE_METRICS = ["cinr", "rsrp", "rsrp5g", "rsrp5g_highband", "rsrq", "rsrq5g", "rsrq5g_highband", "sinr", "sinr5g", "sinr5g_highband"]
SIGNAL_INT_METRICS = ["dbm", "ecio", "rssi", "rssnr", "signal_percent"]
SIGNAL_COLUMNS = [
    "cinr", "dbm", "ecio", "rsrp", "rsrp5g", "rsrp5g_highband", "rsrq", "rsrq5g", "rsrq5g_highband", "rssi", "rssnr",
    "signal_percent", "sinr", "sinr5g", "sinr5g_highband",
]
SIGNAL_RECORD = StructType()
for _name in SIGNAL_COLUMNS[:1] + ["created_at"] + SIGNAL_COLUMNS[1:]:
    SIGNAL_RECORD = SIGNAL_RECORD.add(_name, StringType() if _name == "created_at" else DoubleType())
SIGNAL_RECORD = SIGNAL_RECORD.add("net_device", StringType()).add("uptime", DoubleType())

USAGE_FIELDS = ["bytes_in", "bytes_out", "created_at", "net_device", "period", "uptime"]
LOOKBACK_DAYS = 7
RETENTION_DAYS = 365


def usage_records(pages: DataFrame) -> DataFrame:
    """Typed usage samples, one per record occurrence, with the device id parsed
    from the device URL."""
    recs = read_json_pages(pages.filter(F.col("endpoint") == F.lit(USAGE)), USAGE_RECORD)
    return recs.select(
        "page_id", "pos", "bytes_in", "bytes_out", parse_iso_utc("created_at").alias("created_at"), "net_device", "period",
        "uptime", resource_id("net_device").alias("net_device_id"),
    )


def signal_records(pages: DataFrame) -> DataFrame:
    recs = read_json_pages(pages.filter(F.col("endpoint") == F.lit(SIGNAL)), SIGNAL_RECORD)
    return recs.select(
        "page_id", "pos", *SIGNAL_COLUMNS, parse_iso_utc("created_at").alias("created_at"), "net_device", "uptime",
        resource_id("net_device").alias("net_device_id"),
    )


def device_records(pages: DataFrame) -> DataFrame:
    recs = read_json_pages(pages.filter(F.col("endpoint") == F.lit(DEVICES)), DEVICE_RECORD, keep=("page_id", "fetched_at"))
    return recs.select(
        "page_id", "fetched_at", "pos", "id", "name", "carrier", "connection_state", "mode",
        resource_id("router").alias("router_id"), parse_iso_utc("updated_at").alias("updated_at"), "uptime",
    )


def device_listing(pages: DataFrame) -> DataFrame:
    """The devices of the latest full listing (the listing pages fetched last)."""
    listings = pages.filter(F.col("endpoint") == F.lit(DEVICES))
    latest = listings.agg(F.max("fetched_at")).scalar()
    return device_records(listings.filter(F.col("fetched_at") == latest)).select(
        "id", "name", "carrier", "connection_state", "mode", "router_id", "updated_at", "uptime"
    )


def _usable(samples: DataFrame, fields: list[str]) -> DataFrame:
    """Distinct samples (equal records count once) with a device id and a time."""
    return samples.select(*fields, "net_device_id").dropDuplicates(fields).filter(
        F.col("net_device_id").isNotNull() & F.col("created_at").isNotNull()
    )


def daily_usage(samples: DataFrame) -> DataFrame:
    """Per device and UTC day: summed bytes and period, latest time and uptime."""
    return _usable(samples, USAGE_FIELDS).groupBy("net_device_id", utc_date("created_at").alias("day")).agg(
        F.sum("bytes_in").alias("bytes_in"), F.sum("bytes_out").alias("bytes_out"), F.sum("period").alias("period"),
        F.max("created_at").alias("created_at"), F.max("uptime").alias("uptime"),
    )


def daily_signal(samples: DataFrame) -> DataFrame:
    """Per device and UTC day: averaged signal metrics (integer metrics rounded half
    away from zero), latest time and uptime."""
    fields = [*SIGNAL_COLUMNS, "created_at", "net_device", "uptime"]
    aggs = {m: F.avg(m).alias(m) for m in SIGNAL_DOUBLE_METRICS}
    aggs.update({m: F.round(F.avg(m), 0).cast("int").alias(m) for m in SIGNAL_INT_METRICS})
    return _usable(samples, fields).groupBy("net_device_id", utc_date("created_at").alias("day")).agg(
        *[aggs[m] for m in SIGNAL_COLUMNS], F.max("created_at").alias("created_at"), F.max("uptime").alias("uptime"),
    )


def refresh_cutoff(stored: DataFrame, as_of: Column, lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Start (00:00 UTC) of the latest stored day, or ``lookback_days`` before
    ``as_of`` when nothing is stored. One instant for all devices."""
    latest_day = stored.agg(F.max("day")).scalar()
    return F.coalesce(date_start_utc(latest_day), as_of - F.expr(f"INTERVAL {24 * lookback_days} HOURS"))


def refresh_rollup(stored: DataFrame, samples: DataFrame, known_devices: DataFrame, rollup, as_of: Column,
                   lookback_days: int = LOOKBACK_DAYS, keep_days: int = RETENTION_DAYS) -> DataFrame:
    """Rebuilds the rollup from the cut-off on: stored days before the cut-off that
    are inside the retention period stay; samples at or after the cut-off of known
    devices are rolled up again. The cut-off instant itself is included."""
    cutoff = refresh_cutoff(stored, as_of, lookback_days)
    oldest = utc_date(as_of - F.expr(f"INTERVAL {24 * keep_days} HOURS"))
    kept = stored.filter((date_start_utc("day") < cutoff) & (F.col("day") >= oldest))
    known = known_devices.select(F.col("id").alias("net_device_id")).distinct()
    fresh = samples.filter(F.col("created_at") >= cutoff).join(known, "net_device_id", "left_semi")
    return kept.unionByName(rollup(fresh))


def empty_usage(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "net_device_id int, day date, bytes_in bigint, bytes_out bigint, period double, created_at timestamp, uptime double")


def empty_signal(spark: SparkSession) -> DataFrame:
    cols = ", ".join(f"{m} {'int' if m in SIGNAL_INT_METRICS else 'double'}" for m in SIGNAL_COLUMNS)
    return spark.createDataFrame([], f"net_device_id int, day date, {cols}, created_at timestamp, uptime double")


def load_telemetry(spark: SparkSession, pages: DataFrame, stored_usage: DataFrame, stored_signal: DataFrame, as_of: Column) -> dict[str, DataFrame]:
    """One refresh: the device table from the latest listing, then both rollups
    refreshed for the devices in it."""
    devices = device_listing(pages)
    return {
        "devices": devices,
        "usage": refresh_rollup(stored_usage, usage_records(pages), devices, daily_usage, as_of),
        "signal": refresh_rollup(stored_signal, signal_records(pages), devices, daily_signal, as_of),
    }


def commit_tables(tables: dict[str, DataFrame], warehouse: str) -> dict[str, DataFrame]:
    """Writes every table of one refresh under a new version folder, and only after
    all succeeded records that version as current; a failure leaves the previous
    version current. ``current_table`` reads what is current."""
    version = f"v-{uuid.uuid4().hex}"
    stored = {name: write_table(df, f"{warehouse}/{version}/{name}") for name, df in tables.items()}
    spark = next(iter(tables.values())).sparkSession
    pointer = spark._jvm.org.apache.hadoop.fs.Path(f"{warehouse}/CURRENT")
    out = pointer.getFileSystem(spark._jsc.hadoopConfiguration()).create(pointer, True)
    out.write(bytearray(version.encode()))
    out.close()
    return stored


def current_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The table ``name`` of the last refresh that ``commit_tables`` completed."""
    version = spark.read.text(f"{warehouse}/CURRENT").first().value
    return spark.read.parquet(f"{warehouse}/{version}/{name}")


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables.

def run_telemetry_records(spark: SparkSession, root: str) -> DataFrame:
    return usage_records(read_table(spark, root, "telemetry_pages"))


def run_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    return daily_usage(usage_records(read_table(spark, root, "telemetry_pages")))


def run_daily_signal(spark: SparkSession, root: str) -> DataFrame:
    return daily_signal(signal_records(read_table(spark, root, "telemetry_pages")))


def run_device_listing(spark: SparkSession, root: str) -> DataFrame:
    return device_listing(read_table(spark, root, "telemetry_pages"))


def run_load_telemetry(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """A first refresh on an empty store as of 2027-01-02 00:00 UTC; writes the
    device table and both rollups and returns the stored usage rollup."""
    from keepwell.session import scratch_path

    base = warehouse or scratch_path(spark, "telemetry")
    as_of = F.lit(dt.datetime(2027, 1, 2, tzinfo=dt.timezone.utc))
    tables = load_telemetry(spark, read_table(spark, root, "telemetry_pages"), empty_usage(spark), empty_signal(spark), as_of)
    return commit_tables(tables, base)["usage"]


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), used by the tests to check the jobs above.

_DEVICE_ID_SQL = "TRY_CAST(nullif(regexp_extract(r.net_device, '([0-9]+)/$', 1), '') AS INTEGER)"

TELEMETRY_RECORDS_SQL = f"""
WITH p AS (SELECT page_id, unnest(range(len(CAST(json_extract(body, '$.data') AS JSON[])))) AS pos,
                  CAST(json_extract(body, '$.data') AS JSON[]) AS arr
           FROM telemetry_pages WHERE endpoint = 'net_device_usage_samples' AND json_valid(body)),
r AS (SELECT page_id, pos::INTEGER AS pos, arr[pos + 1] AS j FROM p),
t AS (SELECT page_id, pos, TRY_CAST(j->>'bytes_in' AS BIGINT) AS bytes_in, TRY_CAST(j->>'bytes_out' AS BIGINT) AS bytes_out,
        TRY_CAST(j->>'created_at' AS TIMESTAMPTZ) AS created_at, j->>'net_device' AS net_device,
        TRY_CAST(j->>'period' AS DOUBLE) AS period, TRY_CAST(j->>'uptime' AS DOUBLE) AS uptime FROM r)
SELECT t.*, {_DEVICE_ID_SQL.replace('r.net_device', 't.net_device')} AS net_device_id FROM t
"""

DAILY_USAGE_SQL = f"""
WITH s AS (SELECT DISTINCT bytes_in, bytes_out, created_at, net_device, period, uptime, net_device_id FROM ({TELEMETRY_RECORDS_SQL}))
SELECT net_device_id, CAST(timezone('UTC', created_at) AS DATE) AS day, sum(bytes_in)::BIGINT AS bytes_in, sum(bytes_out)::BIGINT AS bytes_out,
  sum(period) AS period, max(created_at) AS created_at, max(uptime) AS uptime
FROM s WHERE net_device_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
"""

DEVICE_LISTING_SQL = """
WITH p AS (SELECT page_id, CAST(json_extract(body, '$.data') AS JSON[]) AS arr FROM telemetry_pages
           WHERE endpoint = 'net_devices' AND fetched_at = (SELECT max(fetched_at) FROM telemetry_pages WHERE endpoint = 'net_devices')),
r AS (SELECT unnest(arr) AS j FROM p)
SELECT TRY_CAST(j->>'id' AS INTEGER) AS id, j->>'name' AS name, j->>'carrier' AS carrier, j->>'connection_state' AS connection_state,
  j->>'mode' AS mode, TRY_CAST(nullif(regexp_extract(j->>'router', '([0-9]+)/$', 1), '') AS INTEGER) AS router_id,
  TRY_CAST(j->>'updated_at' AS TIMESTAMPTZ) AS updated_at, TRY_CAST(j->>'uptime' AS DOUBLE) AS uptime
FROM r
"""


def _signal_field_sql(name: str) -> str:
    kind = "VARCHAR" if name in ("created_at", "net_device") else "DOUBLE"
    if name == "created_at":
        return "TRY_CAST(j->>'created_at' AS TIMESTAMPTZ) AS created_at"
    return f"TRY_CAST(j->>'{name}' AS {kind}) AS {name}"


_SIGNAL_FIELDS = [*SIGNAL_COLUMNS, "created_at", "net_device", "uptime"]

DAILY_SIGNAL_SQL = f"""
WITH p AS (SELECT CAST(json_extract(body, '$.data') AS JSON[]) AS arr FROM telemetry_pages
           WHERE endpoint = 'net_device_signal_samples' AND json_valid(body)),
r AS (SELECT unnest(arr) AS j FROM p),
t AS (SELECT DISTINCT {', '.join(_signal_field_sql(n) for n in _SIGNAL_FIELDS)} FROM r),
s AS (SELECT *, TRY_CAST(nullif(regexp_extract(net_device, '([0-9]+)/$', 1), '') AS INTEGER) AS net_device_id FROM t)
SELECT net_device_id, CAST(timezone('UTC', created_at) AS DATE) AS day,
  {', '.join(f"round(avg({m}))::INTEGER AS {m}" if m in SIGNAL_INT_METRICS else f"avg({m}) AS {m}" for m in SIGNAL_COLUMNS)},
  max(created_at) AS created_at, max(uptime) AS uptime
FROM s WHERE net_device_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
"""
