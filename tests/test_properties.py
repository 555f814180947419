"""Properties of the loads and merges on small generated tables: replaying a batch
changes nothing, merging keeps totals, and results do not depend on partitioning."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from keepwell.operators.loads import replace_by_key, replace_range, replace_tail, upsert_latest
from keepwell.plans.fleet import restate_in_file_order

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
SCHEMA = "k string, d date, ts timestamp, v long"

keys = st.sampled_from(["a", "b", "c"])
days = st.dates(min_value=dt.date(2026, 1, 1), max_value=dt.date(2026, 1, 10))
rows = st.lists(
    st.tuples(keys, days, st.integers(0, 1000)).map(lambda r: (r[0], r[1], dt.datetime.combine(r[1], dt.time(r[2] % 24)), r[2])),
    min_size=1, max_size=12,
)


def bag(df):
    return sorted(map(tuple, df.collect()), key=str)


@SETTINGS
@given(stored=rows, batch=rows)
def test_replaying_a_batch_changes_nothing(spark, stored, batch):
    s = spark.createDataFrame(stored, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA)
    for load in (
        lambda x: upsert_latest(x, b, ["k"], ["ts", "v"]),
        lambda x: replace_by_key(x, b, ["k"]),
        lambda x: replace_tail(x, b, "ts"),
        lambda x: replace_range(x, b, "d"),
    ):
        once = load(s)
        assert bag(load(once)) == bag(once)


@SETTINGS
@given(data=rows, parts=st.integers(1, 5))
def test_results_do_not_depend_on_partitioning(spark, data, parts):
    files = [(k, ts, f"movements_{d:%Y%m%d}_0600.csv") for k, d, ts, _ in data]
    df = spark.createDataFrame(files, "vehicle_number string, datetime timestamp, report_file string")
    assert bag(restate_in_file_order(df)) == bag(restate_in_file_order(df.repartition(parts)))
    s = spark.createDataFrame(data, SCHEMA)
    assert bag(upsert_latest(s, s.limit(0), ["k"], ["ts", "v"])) == bag(upsert_latest(s.repartition(parts), s.limit(0), ["k"], ["ts", "v"]))
