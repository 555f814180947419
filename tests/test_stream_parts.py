import datetime as dt

from keepwell.session import scratch_path
from keepwell.streaming.parts import append_part, current_rows


def test_parts_restate_the_tail_and_apply_once(spark):
    def rows(*days, tag):
        return spark.createDataFrame([(d and dt.datetime(2026, 1, d), tag) for d in days], "at timestamp_ntz, tag string")

    base = scratch_path(spark, "parts-test")
    schema = rows(1, tag="").schema

    def state():
        return sorted((r.at.day if r.at else 0, r.tag) for r in current_rows(spark, base, schema, "at").collect())

    assert state() == []
    append_part(rows(1, 3, 5, None, tag="a"), base, 0, "at")
    append_part(rows(4, 4, 6, tag="b"), base, 1, "at")
    assert state() == [(0, "a"), (1, "a"), (3, "a"), (4, "b"), (4, "b"), (6, "b")]
    append_part(rows(4, 4, 6, tag="b"), base, 1, "at")  # the same batch after a restart
    rows(1, tag="lost").write.parquet(f"{base}/rows/_part=2-unlisted")  # written, but never listed
    append_part(rows(None, tag="c"), base, 2, "at")
    append_part(rows(3, tag="d"), base, 10, "at")
    assert state() == [(0, "a"), (0, "c"), (1, "a"), (3, "d")]
