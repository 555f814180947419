import datetime as dt
from collections import defaultdict

import pytest

from keepwell.plans import labor
from keepwell.plans.accounting import run_sync_jobs
from keepwell.plans.timekeeping import run_load_timecards


def test_job_progress_keeps_every_job_and_every_hour(spark, data_root):
    for folder in ("sf0.001", "odd"):
        root = f"{data_root}/{folder}"
        jobs = {r.id: r for r in run_sync_jobs(spark, root).collect()}
        cards = defaultdict(list)
        for r in run_load_timecards(spark, root).collect():
            cards[r.job].append(r)
        got = {r.job_id: r for r in labor.run_job_progress(spark, root).collect()}
        assert set(got) == set(jobs) | set(cards)
        for job_id, row in got.items():
            job, mine = jobs.get(job_id), cards.get(job_id, [])
            assert (row.active, row.contract_price, row.est_cost, row.billed_to_date) == (
                (job.active, job.contract_price, job.est_cost, job.billed_to_date) if job else (None,) * 4
            )
            assert row.hours == pytest.approx(sum(r.hours for r in mine))
            assert row.overtime_hours == pytest.approx(sum(r.hours for r in mine if r.overtime_flag))
            assert row.employees == len({r.employee_number for r in mine} - {None})
            assert row.first_day == min((r.date for r in mine if r.date), default=None)
            assert row.last_day == max((r.date for r in mine if r.date), default=None)


def test_reconcile_hours_by_pay_week(spark):
    saturday, sunday = dt.date(2026, 1, 10), dt.date(2026, 1, 11)
    cards = [("a", saturday, 8.0), ("a", saturday, 8.0), ("a", sunday, 4.0), (None, sunday, 1.0), ("b", sunday, None)]
    paid = [("a", saturday, 16.005), ("A", saturday, 5.0), (None, sunday, 1.5), ("b", sunday, 0.0)]
    got = labor.reconcile_hours(
        spark.createDataFrame(cards, "employee_number string, date date, hours float"),
        spark.createDataFrame(paid, "employee_id string, charge_date date, hours_worked double"),
    )
    next_saturday = dt.date(2026, 1, 17)
    assert {tuple(r) for r in got.collect()} == {
        ("a", saturday, 16.0, 16.005, True), ("A", saturday, None, 5.0, False), ("a", next_saturday, 4.0, None, False),
        (None, next_saturday, 1.0, 1.5, False), ("b", next_saturday, 0.0, 0.0, True),
    }
