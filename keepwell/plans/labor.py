"""Labor: hours on timecards set against the jobs they were worked on and against payroll."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.functions.dates import pay_period_end
from keepwell.plans.accounting import run_sync_jobs
from keepwell.plans.timekeeping import run_load_timecards

# Hours that the two sides of a pay week may differ by, exclusive, and still agree.
HOURS_TOLERANCE = 0.01


def job_progress(jobs: DataFrame, timecards: DataFrame) -> DataFrame:
    """Contract value, estimate, billing and hours worked of every job in ``jobs``, and a
    row for each job text on timecards that names no job, such as overhead.

    Timecards are summed per job text before the join, so a text that holds much of all
    hours sends one row per task and employee. Texts compare exactly. A NULL text is a
    row of its own, and hours that are NULL count as none.
    """
    hours = F.coalesce(F.col("hours").cast("double"), F.lit(0.0))
    worked = timecards.groupBy(F.col("job").alias("_text")).agg(
        F.sum(hours).alias("hours"), F.sum(F.when(F.col("overtime_flag"), hours)).alias("overtime_hours"),
        F.count_distinct("employee_number").alias("employees"), F.min("date").alias("first_day"), F.max("date").alias("last_day"),
    )
    joined = jobs.select("id", "active", "contract_price", "est_cost", "billed_to_date").join(worked, F.col("id") == F.col("_text"), "full")
    return joined.select(
        F.coalesce("id", "_text").alias("job_id"), "active", "contract_price", "est_cost", "billed_to_date",
        F.coalesce("hours", F.lit(0.0)).alias("hours"), F.coalesce("overtime_hours", F.lit(0.0)).alias("overtime_hours"),
        F.coalesce("employees", F.lit(0)).cast("bigint").alias("employees"), "first_day", "last_day",
    )


def reconcile_hours(timecards: DataFrame, compensation: DataFrame) -> DataFrame:
    """Hours on timecards and hours paid, per employee and pay week (Sunday to Saturday),
    with whether they agree.

    Both tables go through one aggregation instead of a join, so employees without a code
    form one week like any other. A side without rows that week is NULL and never agrees;
    rows whose hours are NULL count as none.
    """
    def side(rows: DataFrame, employee: str, date: str, hours: str, name: str, other: str) -> DataFrame:
        value: Column = F.coalesce(F.col(hours).cast("double"), F.lit(0.0))
        return rows.select(
            F.col(employee).alias("employee_number"), pay_period_end(date).alias("week_end"),
            value.alias(name), F.lit(None).cast("double").alias(other),
        )

    both = side(timecards, "employee_number", "date", "hours", "timecard_hours", "paid_hours").unionByName(
        side(compensation, "employee_id", "charge_date", "hours_worked", "paid_hours", "timecard_hours")
    )
    weeks = both.groupBy("employee_number", "week_end").agg(F.sum("timecard_hours").alias("timecard_hours"), F.sum("paid_hours").alias("paid_hours"))
    agrees = F.abs(F.col("timecard_hours") - F.col("paid_hours")) < HOURS_TOLERANCE
    return weeks.withColumn("agrees", F.coalesce(agrees, F.lit(False)))


def run_job_progress(spark: SparkSession, root: str) -> DataFrame:
    """Syncs the jobs and loads the timecards, then sets them side by side."""
    return job_progress(run_sync_jobs(spark, root), run_load_timecards(spark, root))
