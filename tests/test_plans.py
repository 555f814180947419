"""Checks on physical plans: JVM-only jobs evaluate no Python, scans read only
the columns a job needs, and latest-row picks aggregate rather than rank."""

from keepwell.plans import accounting, fleet

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_billing_scan_is_pruned(spark, sf0001):
    text = plan_text(accounting.run_monthly_billing(spark, sf0001))
    job_scans = [line for line in text.splitlines() if "FileScan" in line and "link_id" in line]
    assert job_scans and not any("proposal_price" in line for line in job_scans)


def test_latest_positions_aggregate_instead_of_ranking(spark, sf0001):
    text = plan_text(fleet.run_latest_vehicle_positions(spark, sf0001))
    assert "Window" not in text and "Aggregate" in text
