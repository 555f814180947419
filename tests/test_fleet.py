import datetime as dt

import pytest
from pyspark.sql import functions as F

from keepwell.plans import fleet as FL
from tests.oracle import assert_same

CASES = [
    ("canonical_vehicle_names", FL.run_canonical_vehicle_names, FL.CANONICAL_VEHICLE_NAMES_SQL),
    ("propagate_renames", FL.run_propagate_renames, FL.PROPAGATED_RENAMES_SQL),
    ("latest_vehicle_positions", FL.run_latest_vehicle_positions, FL.LATEST_POSITIONS_SQL),
    ("missing_reports", FL.run_missing_reports, FL.MISSING_REPORTS_SQL),
    ("restated_movements", FL.run_restated_movements, FL.RESTATED_MOVEMENTS_SQL),
    ("load_fleet", FL.run_load_fleet, FL.LOAD_FLEET_SQL),
    ("speeding_episodes", FL.run_speeding_episodes, FL.SPEEDING_EPISODES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), root, sql)


def test_closed_form_equals_file_by_file_loading(spark):
    """Loading files one at a time with the tail rule equals the closed form."""
    def t(d, h):
        return dt.datetime(2026, 1, d, h)

    rows = [
        ("V1", t(1, 8), "movements_20260101_0600.csv"),
        ("V1", t(1, 9), "movements_20260101_0600.csv"),
        ("V1", t(1, 9), "movements_20260101_0600.csv"),
        ("V2", t(2, 8), "movements_20260102_0600.csv"),
        ("V1", t(1, 9), "movements_20260103_0600.csv"),
        ("V3", t(3, 7), "movements_20260103_0600.csv"),
        ("V2", t(2, 9), "movements_20260104_0600.csv"),
    ]
    df = spark.createDataFrame(rows, "vehicle_number string, datetime timestamp_ntz, report_file string")
    files = sorted({r[2] for r in rows})
    state = df.limit(0)
    for f in files:
        state = FL.restate_movements(state, df.filter(F.col("report_file") == f))
    want = sorted(map(tuple, state.collect()))
    got = sorted(map(tuple, FL.restate_in_file_order(df).collect()))
    assert got == want
    # the third file restates the first file's 09:00 pings; the fourth, starting on the 2nd, restates V3
    assert len(got) == 3


def test_rename_map_prefers_most_recent_vehicle(spark):
    rows = [
        ("1", "Truck A", dt.datetime(2026, 1, 1), "movements_20260101_0600.csv"),
        ("1", "Truck B", dt.datetime(2026, 2, 1), "movements_20260201_0600.csv"),
        ("2", "Truck A", dt.datetime(2026, 1, 5), "movements_20260105_0600.csv"),
        ("2", "Truck C", dt.datetime(2026, 3, 1), "movements_20260301_0600.csv"),
    ]
    df = spark.createDataFrame(rows, "vehicle_number string, vehicle_name string, datetime timestamp_ntz, report_file string")
    m = {r.old_name: r.new_name for r in FL.rename_map(FL.vehicle_names(df)).collect()}
    assert m == {"Truck A": "Truck C"}


def test_speeding_episodes_cross_midnight_and_end_at_calm_moments(spark):
    def at(day, hour):
        return dt.datetime(2026, 1, day, hour)

    rows = [
        ("1", at(1, 22), 50, 60), ("1", at(1, 23), 70, 60), ("1", at(1, 23), 70, 60), ("1", at(3, 1), 75, 70),
        ("1", at(3, 2), None, 60), ("1", at(3, 3), 90, None), ("1", at(3, 4), 61, 60), ("1", at(3, 4), 30, 60), ("2", at(1, 5), 60, 60), ("2", None, 99, 60),
    ]
    df = spark.createDataFrame([(v, "van", t, s, limit) for v, t, s, limit in rows], "vehicle_number string, vehicle_name string, datetime timestamp_ntz, speed smallint, speed_limit smallint")
    got = sorted(tuple(r) for r in FL.speeding_episodes(df).collect())
    assert got == [("1", "van", at(1, 23), at(3, 1), 2, 75, 10), ("1", "van", at(3, 4), at(3, 4), 1, 61, 1)]
    assert FL.speeding_episodes(df.limit(0)).collect() == []
