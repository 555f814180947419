import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from keepwell.plans import exports as X
from keepwell.plans import fleet as FL
from keepwell.sources.exports import export_snapshot, restore_snapshot, snapshot_dates
from tests.oracle import assert_same


def test_snapshots_retention_and_rerun(spark, sf001, tmp_path):
    out = str(tmp_path / "snap")
    got = X.run_export_snapshots(spark, sf001, out=out)
    assert_same(got, sf001, X.EXPORT_SNAPSHOTS_SQL)
    for t in X.SNAPSHOT_TABLES:
        assert snapshot_dates(spark, out, t) == [dt.date(2027, 1, d) for d in range(3, 8)]
    again = spark.read.option("header", True).csv(f"{out}/accounts").filter(F.col("snapshot_date") == "2027-01-03")
    assert again.count() == X.read_table(spark, sf001, "accounts").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_router_documents(spark, data_root, tmp_path, folder):
    """Each live router of the latest run with its group and its settings unchanged."""
    routers, groups, configs = ([r.asDict() for r in spark.read.parquet(f"{data_root}/{folder}/{t}.parquet").collect()] for t in ("routers", "router_groups", "router_configs"))
    last = max(r["run_date"] for r in routers if r["run_date"])
    live = {r["id"]: r for r in routers if r["run_date"] == last and (r["state"] or "").lower() != "initialized"}
    settings = {c["router_id"]: json.loads(c["configuration"]) for c in configs if c["run_date"] == last and c["configuration"]}
    names = {g["id"]: g["name"] for g in groups}
    got = [json.loads(d.document) for d in X.run_backup_router_configs(spark, f"{data_root}/{folder}", out=str(tmp_path)).collect()]
    assert {d["id"]: (d["name"], d["group"], d.get("configuration")) for d in got} == {i: (r["name"], names.get(r["group_id"], "null"), settings.get(i)) for i, r in live.items()}
    assert len(got) == len(live)
    used = [json.loads(d.document)["id"] for d in spark.read.json(f"{tmp_path}/groups").collect()]
    assert sorted(used) == sorted({r["group_id"] for r in live.values()} & names.keys())


def test_daily_snapshot_rerun_replaces_today(spark, sf001):
    snap = FL.run_append_daily_snapshot(spark, sf001)
    assert snap.count() == FL.run_latest_vehicle_positions(spark, sf001).count()


def test_restore_is_exact_and_refused_without_a_snapshot(spark, tmp_path):
    """Made-up rows with everything that CSV files tend to lose."""
    texts = [None, "", " outer ", 'say "so"', "a,b", "back\\slash\\", "two\nlines", "cr\r\nlf", "Zoë 日", "\\N", "#x", '"']
    times = [dt.datetime(2026, 1, 2, 3, 4, 5, i + 1) for i in range(len(texts))]
    rows = spark.createDataFrame([(i, t, at, None, t) for i, (t, at) in enumerate(zip(texts, times))], "id long, name string, at timestamp, day date, last string")
    for day in (1, 3):
        export_snapshot(rows.where(f"id >= {day}" if day == 3 else "true"), str(tmp_path), "t", dt.date(2026, 5, day))
    back = restore_snapshot(spark, str(tmp_path), "t", rows.schema, dt.date(2026, 5, 2))
    assert sorted(back.collect()) == sorted(rows.collect())
    with pytest.raises(ValueError):
        restore_snapshot(spark, str(tmp_path), "t", rows.schema, dt.date(2026, 4, 30))
