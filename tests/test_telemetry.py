import datetime as dt

import pytest
from pyspark.sql import functions as F

from keepwell.plans import telemetry as T
from tests.oracle import assert_same

CASES = [
    ("telemetry_records", T.run_telemetry_records, T.TELEMETRY_RECORDS_SQL),
    ("daily_usage", T.run_daily_usage, T.DAILY_USAGE_SQL),
    ("device_listing", T.run_device_listing, T.DEVICE_LISTING_SQL),
    ("daily_signal", T.run_daily_signal, T.DAILY_SIGNAL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), root, sql)


def test_signal_rounding_and_dedup(spark):
    pages = spark.createDataFrame(
        [
            (1, "net_device_signal_samples", dt.datetime(2026, 1, 2), '{"data": [{"dbm": -70, "cinr": 1.0, "created_at": "2026-01-01T00:00:00+00:00", "net_device": "https://h/net_devices/7/"}, {"dbm": -71, "created_at": "2026-01-01T05:00:00+02:00", "net_device": "https://h/net_devices/7/"}]}'),
            (2, "net_device_signal_samples", dt.datetime(2026, 1, 3), '{"data": [{"dbm": -71, "created_at": "2026-01-01T05:00:00+02:00", "net_device": "https://h/net_devices/7/"}, {"dbm": -50, "created_at": "2026-01-01T01:00:00+00:00", "net_device": "https://h/net_devices/7"}]}'),
        ],
        "page_id long, endpoint string, fetched_at timestamp, body string",
    )
    rows = T.daily_signal(T.signal_records(pages)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.net_device_id, r.day, r.dbm, r.cinr) == (7, dt.date(2026, 1, 1), -71, 1.0)


def test_refresh_keeps_old_days_and_rebuilds_from_cutoff(spark, sf001):
    pages = T.read_table(spark, sf001, "telemetry_pages")
    full = T.daily_usage(T.usage_records(pages))
    stored = full.filter(F.col("day") < F.lit(dt.date(2026, 7, 1)))
    devices = T.device_records(pages).select("id")
    as_of = F.lit(dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc))
    out = T.refresh_rollup(stored, T.usage_records(pages), devices, T.daily_usage, as_of)
    latest = stored.agg(F.max("day")).collect()[0][0]
    got = {(r.net_device_id, r.day): r for r in out.collect()}
    assert max(d for _, d in got) > latest
    for (dev, day), r in got.items():
        assert day >= dt.date(2026, 1, 1)
    before = {(r.net_device_id, r.day) for r in stored.filter(F.col("day") < F.lit(latest)).filter(F.col("day") >= F.lit(dt.date(2026, 1, 1))).collect()}
    assert before <= set(got)


def test_failed_refresh_leaves_the_last_one_current(spark, tmp_path):
    base = str(tmp_path)
    T.commit_tables({"devices": spark.range(2), "usage": spark.range(3)}, base)
    broken = spark.range(5).select(F.raise_error(F.lit("made up for this test")).cast("long").alias("id"))
    with pytest.raises(Exception):
        T.commit_tables({"devices": spark.range(4), "usage": broken}, base)
    assert T.current_table(spark, base, "devices").count() == 2
    T.commit_tables({"devices": spark.range(6), "usage": spark.range(7)}, base)
    assert T.current_table(spark, base, "devices").count() == 6
    assert T.current_table(spark, base, "usage").count() == 7
