import datetime as dt

from keepwell.plans.services import load_vehicle_services


def test_kind_follows_the_header_only(spark, tmp_path):
    """Made-up files whose names and data lines point the wrong way."""
    (tmp_path / "in").mkdir()
    for name, text in {
        "services_20260101.csv": 'Service Name,Vehicle Name,Due Date,Notes\n"Oil","Van 1",2026-02-01,"a ""b"""\n"Oil","Van 2",,""\n"Oil","Van 3",2026-01-01,\n',
        "maintenance_20260102.csv": 'Service Name,Vehicle Name,Due Date\n"Notes","Van 1",2026-03-01\n"Notes","Van 1",2026-03-01\n',
        "services_20260103.csv": 'Service Name,Vehicle Name,Due Date,Notes\n"Brakes","Van 1",2026-01-15,"x"\n',
    }.items():
        (tmp_path / "in" / name).write_text(text)
    tables = load_vehicle_services(spark, f"{tmp_path}/in/*.csv", str(tmp_path / "out"))
    day = dt.date
    assert sorted(map(tuple, tables["maintenance"].collect()), key=str) == sorted([
        ("Oil", "Van 2", None, "", day(2026, 1, 1)), ("Oil", "Van 3", day(2026, 1, 1), None, day(2026, 1, 1)), ("Brakes", "Van 1", day(2026, 1, 15), "x", day(2026, 1, 3)),
    ], key=str)
    assert sorted(map(tuple, tables["services"].collect())) == [("Notes", "Van 1", day(2026, 3, 1), day(2026, 1, 2))] * 2
