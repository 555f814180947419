"""Timekeeping: timecards, time off and leave balances from landed API responses.

Timecard responses cover one pay week for a slice of employees; each one restates
its employees' rows inside that week. Time off refreshes from today on for the
employees fetched, and balances are replaced whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from keepwell.functions.dates import parse_iso_date, parse_iso_utc, pay_period_end, pay_periods, utc_date, weekly_backfill
from keepwell.functions.text import fold_accents, format_name, lookup_item
from keepwell.operators.loads import full_refresh, replace_future
from keepwell.sources.tables import read_table, write_table

TIMECARDS, TIME_OFF, BALANCES = "timecards", "time_off", "balances"

_EMPLOYEE = StructType().add("EmployeeCode", StringType()).add("LastName", StringType()).add("FirstName", StringType())
_ITEM = StructType().add("name", StringType()).add("type", StringType()).add("value", StringType())
_LINE = (
    StructType().add("BaseCategoryR", StringType()).add("Seconds", StringType())
    .add("EditEvents", ArrayType(StructType().add("EditComment", StringType())))
    .add("Variables", StructType().add("Items", ArrayType(_ITEM)))
)
_DATE = StructType().add("Date", StructType().add("Value", StringType())).add("Lines", ArrayType(_LINE))
TIMECARD_BODY = (
    StructType().add("PayPeriodBeginDate", StringType()).add("PayPeriodEndDate", StringType())
    .add("TimeCards", ArrayType(StructType().add("Employee", _EMPLOYEE).add("Dates", ArrayType(_DATE))))
)
_DAY = (
    StructType().add("ApprovedBy", StringType()).add("ApprovedDate", StringType()).add("Category", StringType())
    .add("Comments", StringType()).add("Date", StringType()).add("DateRequestMade", StringType())
    .add("ProposedHours", DoubleType()).add("Hours", DoubleType()).add("Status", StringType())
)
_PERSON = StructType().add("FirstName", StringType()).add("LastName", StringType()).add("EmployeeCode", StringType())
TIME_OFF_BODY = StructType().add("Results", ArrayType(StructType(_PERSON.fields).add("Days", ArrayType(_DAY))))
BALANCE_BODY = StructType().add(
    "Results", ArrayType(StructType(_PERSON.fields).add("Balances", ArrayType(StructType().add("category", StringType()).add("value", StringType()))))
)

# Pay types meaning overtime, compared ignoring case after accent folding.
OVERTIME_PAY_TYPES = ["overtime", "ot", "o/t"]
DEFAULT_PAY_TYPE = "Regular"
DEFAULT_WORK_CATEGORY = "NO CATEGORY SELECTED"
DEFAULT_JOB = "01-Office Time Overhead"
TIMECARD_COLUMNS = [
    "response_id", "card_pos", "date_pos", "line_pos", "employee_number", "employee_name", "date", "hours",
    "pay_type", "regular_flag", "overtime_flag", "work_category", "job", "notes",
]
TIME_OFF_COLUMNS = [
    "response_id", "result_pos", "day_pos", "employee_number", "employee_name", "created_at", "date", "category",
    "hours", "status", "approved_by", "approved_at", "comments",
]


def _responses(responses: DataFrame, endpoint: str, schema: StructType) -> DataFrame:
    return responses.filter(F.col("endpoint") == F.lit(endpoint)).select(
        "response_id", "requested_at", F.from_json("body", schema).alias("b")
    )


def timecard_lines(responses: DataFrame) -> DataFrame:
    """Every timecard line with its positions, employee, pay period and raw fields."""
    r = _responses(responses, TIMECARDS, TIMECARD_BODY)
    cards = r.select(
        "response_id", "requested_at", parse_iso_date("b.PayPeriodBeginDate").alias("period_begin"),
        parse_iso_date("b.PayPeriodEndDate").alias("period_end"), F.posexplode("b.TimeCards").alias("card_pos", "card"),
    )
    dates = cards.select("*", F.posexplode("card.Dates").alias("date_pos", "d")).drop("card.Dates")
    lines = dates.select(
        "response_id", "requested_at", "period_begin", "period_end", "card_pos", "date_pos",
        F.col("card.Employee").alias("employee"), F.col("d.Date.Value").alias("date_text"),
        F.posexplode("d.Lines").alias("line_pos", "line"),
    )
    return lines


def _typed_lines(responses: DataFrame) -> DataFrame:
    lines = timecard_lines(responses)
    items = F.col("line.Variables.Items")
    raw_seconds = F.coalesce(F.col("line.Seconds"), lookup_item(items, "SECONDS"))
    pay_type = F.coalesce(fold_accents(F.col("line.BaseCategoryR")), F.lit(DEFAULT_PAY_TYPE))
    overtime = F.lower(pay_type).isin(*OVERTIME_PAY_TYPES)
    comments = F.filter(F.transform(F.coalesce(F.col("line.EditEvents"), F.array()), lambda e: e["EditComment"]),
                        lambda c: c.isNotNull() & ~c.rlike(r"\A[\s\x1C-\x1F]*\z"))
    return lines.select(
        "response_id", "requested_at", "period_begin", "period_end",
        F.col("card_pos").cast("int"), F.col("date_pos").cast("int"), F.col("line_pos").cast("int"),
        F.col("employee.EmployeeCode").alias("employee_number"),
        format_name(F.col("employee.LastName"), F.col("employee.FirstName")).alias("employee_name"),
        parse_iso_date(F.col("date_text")).alias("date"),
        raw_seconds.alias("raw_seconds"),
        F.when(raw_seconds.rlike(r"\A[+-]?[0-9]+\z"), raw_seconds).alias("_seconds"),
        pay_type.alias("pay_type"), (~overtime).alias("regular_flag"), overtime.alias("overtime_flag"),
        F.coalesce(fold_accents(lookup_item(items, "WorkCategory")), F.lit(DEFAULT_WORK_CATEGORY)).alias("work_category"),
        F.coalesce(fold_accents(lookup_item(items, "Job")), F.lit(DEFAULT_JOB)).alias("job"),
        F.to_json(comments).alias("notes"),
    )


def flatten_timecards(responses: DataFrame) -> dict[str, DataFrame]:
    """Typed timecard lines, and the rejected lines whose seconds are not an integer."""
    return _split_lines(_typed_lines(responses))


def _split_lines(typed: DataFrame) -> dict[str, DataFrame]:
    hours = (F.col("_seconds").cast("decimal(38,0)").cast("double") / F.lit(3600.0)).cast("float")
    good = typed.filter(F.col("_seconds").isNotNull()).withColumn("hours", hours)
    rejects = typed.filter(F.col("_seconds").isNull()).select(
        "response_id", "card_pos", "date_pos", "line_pos", "employee_number", "date", "raw_seconds"
    )
    return {"lines": good, "rejects": rejects}


def flatten_time_off(responses: DataFrame) -> DataFrame:
    """One row per requested day with positive hours (actual, else proposed)."""
    r = _responses(responses, TIME_OFF, TIME_OFF_BODY)
    res = r.select("response_id", "requested_at", F.posexplode("b.Results").alias("result_pos", "p"))
    days = res.select("*", F.posexplode("p.Days").alias("day_pos", "d"))
    hours = F.coalesce(F.col("d.Hours"), F.col("d.ProposedHours"))
    return days.filter(hours > 0).select(
        "response_id", F.col("result_pos").cast("int"), F.col("day_pos").cast("int"),
        F.col("p.EmployeeCode").alias("employee_number"), format_name(F.col("p.LastName"), F.col("p.FirstName")).alias("employee_name"),
        parse_iso_utc("d.DateRequestMade").alias("created_at"), parse_iso_date("d.Date").alias("date"),
        F.col("d.Category").alias("category"), hours.alias("hours"), F.col("d.Status").alias("status"),
        F.col("d.ApprovedBy").alias("approved_by"), parse_iso_utc("d.ApprovedDate").alias("approved_at"),
        F.col("d.Comments").alias("comments"),
    )


def employee_roster(responses: DataFrame) -> DataFrame:
    """Distinct employee codes of all timecard responses, exactly as written."""
    r = _responses(responses, TIMECARDS, TIMECARD_BODY)
    return r.select(F.explode("b.TimeCards.Employee.EmployeeCode").alias("employee_number")).filter(
        F.col("employee_number").isNotNull()
    ).distinct()


def latest_response(responses: DataFrame, endpoint: str) -> DataFrame:
    of_kind = responses.filter(F.col("endpoint") == F.lit(endpoint))
    latest = of_kind.agg(F.max_by("response_id", F.struct("requested_at", "response_id"))).scalar()
    return of_kind.filter(F.col("response_id") == latest)


def balance_entries(responses: DataFrame) -> DataFrame:
    r = _responses(responses, BALANCES, BALANCE_BODY)
    res = r.select(F.explode("b.Results").alias("p"))
    return res.select(
        F.col("p.EmployeeCode").alias("employee_number"),
        format_name(F.col("p.LastName"), F.col("p.FirstName")).alias("employee_name"),
        F.explode("p.Balances").alias("bal"),
    ).select("employee_number", "employee_name", F.col("bal.category").alias("category"), F.col("bal.value").alias("value"))


def flatten_balances(responses: DataFrame, roster: DataFrame) -> DataFrame:
    """Numeric leave balances of rostered employees from the latest balances response."""
    entries = balance_entries(latest_response(responses, BALANCES)).join(roster, "employee_number", "left_semi")
    value = F.regexp_replace("value", r"\A +| +\z", "")
    return entries.filter(value.rlike(r"\A[+-]?(\d+\.?\d*|\.\d+)\z")).select(
        "employee_number", "employee_name", "category", value.cast("double").alias("hours")
    )


def purge_unlisted(stored: DataFrame, roster: DataFrame, key: str, date: str, start: Column, end: Column) -> DataFrame:
    """Drops in-window rows of employees missing from the roster; rows outside the
    window and rows with no employee stay. An empty roster is refused."""
    if roster.limit(1).count() == 0:
        raise ValueError("the roster is empty; refusing to purge every employee")
    listed = roster.select(F.col(roster.columns[0]).alias("_listed")).distinct().withColumn("_on", F.lit(True))
    joined = stored.join(listed, stored[key] == listed["_listed"], "left")
    drop = F.col(date).between(start, end) & F.col(key).isNotNull() & F.col("_on").isNull()
    return joined.filter(~F.coalesce(drop, F.lit(False))).drop("_listed", "_on")


def restate_pay_periods(lines: DataFrame) -> DataFrame:
    """The timecards table after applying every response in order (requested time,
    then response id): each response replaces, for each employee it carries, that
    employee's rows inside its pay period.

    Closed form: a row survives unless a later response carrying the same employee
    covers its date. Each (response, employee) period is expanded to its dates,
    the latest covering response per employee and date is kept, and one join
    decides every row.
    """
    order = F.struct("requested_at", "response_id")
    periods = lines.filter(F.col("employee_number").isNotNull()).select(
        "employee_number", order.alias("_order"), "period_begin", "period_end"
    ).distinct()
    covered = periods.select(
        "employee_number", "_order", F.explode(F.sequence("period_begin", "period_end")).alias("date")
    ).groupBy("employee_number", "date").agg(F.max("_order").alias("_last_cover"))
    rows = lines.withColumn("_order", order)
    joined = rows.join(covered, ["employee_number", "date"], "left")
    keep = F.col("_last_cover").isNull() | (F.col("_last_cover") <= F.col("_order"))
    return joined.filter(keep).drop("_last_cover", "_order")


TIMECARD_TABLE_COLUMNS = [
    "employee_number", "employee_name", "date", "hours", "pay_type", "regular_flag", "overtime_flag", "work_category",
    "job", "notes", "last_modified",
]


def plan_backfill(responses: DataFrame, start: Column, as_of: Column) -> DataFrame:
    """Every pay week that a backfill from ``start`` requests for each rostered employee,
    with the number of lines already landed, so gaps show. ``recent`` marks weeks that
    the daily run of ``as_of`` requests anyway."""
    landed = flatten_timecards(responses)["lines"].groupBy("employee_number", pay_period_end("date").alias("week_end")).agg(F.count("*").alias("lines"))
    daily = pay_periods(as_of)
    requests = employee_roster(responses).select("employee_number", F.explode(weekly_backfill(start, as_of)).alias("request_date"))
    weeks = requests.withColumn("week_end", pay_period_end("request_date"))
    return weeks.join(landed, ["employee_number", "week_end"], "left").select(
        "employee_number", "request_date", F.date_sub("week_end", 6).alias("week_begin"), "week_end", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.col("week_end").isin(daily["current_end"], daily["previous_end"], pay_period_end(daily["window_start"])).alias("recent"),
    )


def load_timecards(responses: DataFrame, stored_time_off: DataFrame, stored_balances: DataFrame, as_of: Column, stage=None) -> dict[str, DataFrame]:
    """The timekeeping load: timecards restated per pay period from every response,
    time off refreshed from today on, balances replaced (kept when the fetch is empty),
    and rejected lines set aside. Then timecards of employees whom the latest balances
    no longer list are purged in the two pay weeks that ended before ``as_of``.
    ``stage(df, name)`` may store the typed lines, which both outputs read."""
    typed = _typed_lines(responses)
    if stage is not None:
        typed = stage(typed, "typed_lines")
    flat = _split_lines(typed)
    restated = restate_pay_periods(flat["lines"]).withColumn("last_modified", utc_date("requested_at"))
    roster = employee_roster(responses)
    listed = balance_entries(latest_response(responses, BALANCES)).select("employee_number").where("employee_number IS NOT NULL")
    window = pay_periods(as_of)
    timecards = purge_unlisted(restated, listed, "employee_number", "date", window["window_start"], window["previous_end"])
    fetched_off = latest_response(responses, TIME_OFF)
    today = utc_date(F.lit(fetched_off.agg(F.max("requested_at")).scalar()))
    time_off = replace_future(stored_time_off, flatten_time_off(fetched_off), ["employee_number"], "date", today)
    balances = full_refresh(stored_balances, flatten_balances(responses, roster), keep_if_empty=True)
    return {
        "timecards": timecards.select(*TIMECARD_TABLE_COLUMNS),
        "time_off": time_off,
        "balances": balances,
        "rejects": flat["rejects"],
    }


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables.

# The day that the jobs below run for.
RUN_DATE = dt.date(2026, 12, 30)


def _responses_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "timecard_responses")


def run_flatten_timecards(spark: SparkSession, root: str) -> DataFrame:
    return flatten_timecards(_responses_table(spark, root))["lines"].select(*TIMECARD_COLUMNS)


def run_flatten_time_off(spark: SparkSession, root: str) -> DataFrame:
    return flatten_time_off(_responses_table(spark, root))


def run_employee_roster(spark: SparkSession, root: str) -> DataFrame:
    return employee_roster(_responses_table(spark, root))


def run_flatten_balances(spark: SparkSession, root: str) -> DataFrame:
    responses = _responses_table(spark, root)
    return flatten_balances(responses, employee_roster(responses))


def empty_time_off(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "response_id long, result_pos int, day_pos int, employee_number string, employee_name string, created_at timestamp, "
        "date date, category string, hours double, status string, approved_by string, approved_at timestamp, comments string",
    )


def empty_balances(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "employee_number string, employee_name string, category string, hours double")


def run_timecard_rejects(spark: SparkSession, root: str) -> DataFrame:
    return flatten_timecards(_responses_table(spark, root))["rejects"]


def run_plan_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The weeks of 2026 as of the run date."""
    return plan_backfill(_responses_table(spark, root), F.lit(dt.date(2026, 1, 1)), F.lit(RUN_DATE))


def run_load_timecards(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """A load from empty tables; writes timecards, time off, balances and rejects,
    and returns the stored timecards."""
    from keepwell.session import scratch_path

    base = warehouse or scratch_path(spark, "timekeeping")
    def stage(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, f"{base}/staged/{name}")

    tables = load_timecards(_responses_table(spark, root), empty_time_off(spark), empty_balances(spark), F.lit(RUN_DATE), stage=stage)
    stored = {name: write_table(df, f"{base}/{name}") for name, df in tables.items()}
    return stored["timecards"]


# The same results stated in SQL (DuckDB dialect), used by the tests to check the jobs above.

EMPLOYEE_ROSTER_SQL = """
WITH c AS (SELECT unnest(json_extract_string(body, '$.TimeCards[*].Employee.EmployeeCode')) AS employee_number
           FROM timecard_responses WHERE endpoint = 'timecards' AND json_valid(body))
SELECT DISTINCT employee_number FROM c WHERE employee_number IS NOT NULL
"""
