import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keepwell.functions.money import is_strict_amount, parse_amount
from keepwell.functions.text import job_code
from keepwell.plans import accounting as A
from tests.oracle import assert_same

CASES = [
    ("current_jobs", A.run_current_jobs, A.CURRENT_JOBS_SQL, False),
    ("conform_jobs", A.run_conform_jobs, A.CONFORMED_JOBS_SQL, False),
    ("extract_changed_jobs", A.run_extract_changed_jobs, A.CHANGED_JOBS_SQL, False),
    ("income_lines", A.run_income_lines, A.INCOME_LINES_SQL, False),
    ("jobs_billed_totals", A.run_jobs_billed_totals, A.JOBS_BILLED_TOTALS_SQL, False),
    ("monthly_billing", A.run_monthly_billing, A.MONTHLY_BILLING_SQL, False),
    ("ordered_billing_report", A.run_ordered_billing_report, A.ORDERED_BILLING_REPORT_SQL, True),
    ("audit_jobs", A.run_audit_jobs, A.AUDIT_JOBS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql, ordered):
    assert_same(job(spark, sf001), sf001, sql, ordered=ordered)


def test_job_code_examples(spark):
    df = spark.createDataFrame(
        [("AB-12/3 Roof",), ("AB12 Roof",), ("AB-12: Roof",), ("PL-0000077-R&D x",), ("AB-1",), (None,), ("AB-12/3x Roof",)],
        "name string",
    )
    got = [r[0] for r in df.select(job_code("name")).collect()]
    assert got == ["AB-12/3", None, None, "PL-0000077-R&D", "AB-1", None, None]


def test_money_grammars(spark):
    df = spark.createDataFrame(
        [("1,2345.675",), ("-5",), ("$5",), (" 5",), ("",), (None,), ("12.004999",), ("1,234.5",), ("0.005",)], "t string"
    )
    got = df.select(parse_amount("t").alias("u"), parse_amount("t", True).alias("s"), is_strict_amount("t").alias("k")).collect()
    assert [r.u for r in got] == [Decimal("12345.68"), None, None, None, None, None, Decimal("12.00"), Decimal("1234.50"), Decimal("0.01")]
    assert got[1].s == Decimal("-5.00")
    assert [r.k for r in got] == [False, False, False, False, False, None, False, True, False]


def test_balance_examples(spark):
    jobs = spark.createDataFrame(
        [("A-1", "100", None, "100"), ("B-1", "100", "-5", "90"), ("C-1", "100", "-5", "95"), ("D-1", "1,00", "1", "2")],
        "code string, proposal_price string, change_orders string, contract_price string",
    )
    got = {(r.code, r.value) for r in A.validate_balance(jobs).collect()}
    assert got == {("B-1", "100-5 != 90")}


def test_change_history_adds_only_changes(spark):
    history = spark.createDataFrame([("A", Decimal("1.00"), dt.date(2026, 1, 1)), ("B", Decimal("2.00"), dt.date(2026, 1, 1))], "id string, change_orders decimal(19,2), date date")
    current = spark.createDataFrame([("A", Decimal("1.00")), ("B", Decimal("3.00")), ("C", None)], "id string, change_orders decimal(19,2)")
    from keepwell.operators.loads import append_changes

    out = append_changes(history, current, "id", "change_orders", "date", F.lit(dt.date(2026, 2, 1)))
    got = sorted((r.id, r.change_orders, r.date) for r in out.collect())
    assert got == [
        ("A", Decimal("1.00"), dt.date(2026, 1, 1)),
        ("B", Decimal("2.00"), dt.date(2026, 1, 1)),
        ("B", Decimal("3.00"), dt.date(2026, 2, 1)),
        ("C", None, dt.date(2026, 2, 1)),
    ]
    # a rerun on the same date replaces that date's rows and changes nothing else
    again = append_changes(out, current, "id", "change_orders", "date", F.lit(dt.date(2026, 2, 1)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_sync_jobs_returns_current_codes(spark, sf001):
    jobs = A.run_sync_jobs(spark, sf001)
    current = A.run_current_jobs(spark, sf001)
    assert jobs.count() == current.count()
    assert jobs.select("id").subtract(current.select("code")).count() == 0
