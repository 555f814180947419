import datetime as dt
from decimal import Decimal

import pytest

from keepwell.plans import benefits
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same(benefits.run_load_benefits(spark, root), root, benefits.LOAD_BENEFITS_SQL)


def test_overlapping_and_refused_files(spark):
    """Made-up deliveries: the second restates a range, the third holds a bad amount."""
    day = lambda d: dt.date(2026, 1, d)
    line = lambda d, who, amount, file: (day(d), who, "N", "P", "Plan", amount, None, "0", file)
    rows = [line(2, "A", "1", "benefits_20260109.csv"), line(9, "A", "2", "benefits_20260109.csv"), line(9, "A", "2", "benefits_20260109.csv"), line(9, "B", "3", "benefits_20260109.csv"),
            line(8, "A", "($4.00)", "benefits_20260123.csv"), line(23, "A", "5", "benefits_20260123.csv"),
            line(9, "C", "6", "benefits_20260130.csv"), line(23, "C", "n/a", "benefits_20260130.csv"), line(1, "D", "7", "benefits.csv")]
    names = "pay_date date, employee_id string, employee_name string, plan_id string, plan_description string, amount_billed string, employee_contribution string, net_amount_billed string, report_file string"
    tables = benefits.load_benefits(spark.createDataFrame(rows, names))
    assert sorted((r.pay_date.day, r.employee_id, r.amount_billed) for r in tables["benefits"].collect()) == [(2, "A", Decimal(1)), (8, "A", Decimal(-4)), (23, "A", Decimal(5))]
    assert {r.report_file: (r.unread_amounts, r.example) for r in tables["refused_files"].collect()} == {"benefits_20260130.csv": (1, "n/a"), "benefits.csv": (0, None)}
