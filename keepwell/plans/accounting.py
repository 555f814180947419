"""Accounting: current job records, typed job columns, income, billing and audits.

Job records come from the accounting system with free-text money and may be
re-created under the same job code; the ledger links lines to jobs through a
record id whose two-letter prefix differs between systems.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.functions.dates import date_from_key, month_index, utc
from keepwell.functions.money import is_strict_amount, parse_amount
from keepwell.functions.text import job_code
from keepwell.operators.keys import latest_per_key
from keepwell.operators.loads import append_changes, high_water_mark, incremental_extract, replace_by_key
from keepwell.sources.tables import read_table, write_table

CURRENT_JOB_COLUMNS = ["code", "link_id", "name", "status", "type", "created", "modified"]
MONEY_FIELDS = ["proposal_price", "change_orders", "contract_price", "billed_to_date", "previous_invoices", "est_cost"]
# Money fields that may carry a leading minus sign when loaded.
SIGNED_ON_LOAD = {"change_orders"}
# Fields checked by the weekly format audit, and those allowed a minus sign there.
AUDITED_FIELDS = ["proposal_price", "change_orders", "contract_price", "billed_to_date", "previous_invoices"]
SIGNED_IN_AUDIT = {"change_orders", "previous_invoices"}
# Placeholder texts the source uses for "none".
NO_PROJECT_MANAGER = "No Customer Type"
NO_SALESPERSON = "n/a"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def link_core(link: Column | str) -> Column:
    """A record link without its two-character system prefix."""
    c = F.col(link) if isinstance(link, str) else link
    return F.substring(c, 3, 1 << 30)


def current_job_records(jobs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per job code, the record created last (ties: greatest link_id), among records
    with a vertical and a parsable code. Codes compare exactly (case-sensitive).

    ``keep`` names the record columns the caller needs; the rest are pruned before
    the aggregation, so the scan reads only those columns.
    """
    if keep is not None:
        needed = ["link_id", "name", "vertical", "created"]
        jobs = jobs.select(*needed, *[c for c in keep if c not in needed])
    coded = jobs.withColumn("code", job_code("name")).filter(F.col("vertical").isNotNull() & F.col("code").isNotNull())
    return latest_per_key(coded, ["code"], [F.col("created"), F.col("link_id")])


def current_jobs(jobs: DataFrame) -> DataFrame:
    """The current record of every job code."""
    return current_job_records(jobs, keep=["status", "type", "modified"]).select(*CURRENT_JOB_COLUMNS)


def conform_jobs(jobs: DataFrame) -> DataFrame:
    """Typed warehouse columns for raw job records: the status flag, placeholders as
    NULL and money parsed leniently to cents."""
    money = {f: parse_amount(f, signed=f in SIGNED_ON_LOAD).alias(f) for f in MONEY_FIELDS}
    return jobs.select(
        "link_id",
        "name",
        F.coalesce(F.col("status") == F.lit("Active"), F.lit(False)).alias("active"),
        "end_user",
        "vertical",
        F.nullif(F.col("customer_type"), F.lit(NO_PROJECT_MANAGER)).alias("project_manager"),
        F.nullif(F.col("sales_rep"), F.lit(NO_SALESPERSON)).alias("salesperson"),
        "type",
        money["proposal_price"],
        money["change_orders"],
        money["contract_price"],
        money["billed_to_date"],
        money["previous_invoices"],
        money["est_cost"],
        "created",
        "modified",
        "start_date",
        "end_date",
        "projected_end_date",
    )


def extract_changed_jobs(jobs: DataFrame, mark: Column) -> DataFrame:
    """Current job records modified strictly after the high-water mark. The current
    record is chosen first, so an older record's change alone does not qualify."""
    return incremental_extract(current_job_records(jobs), "modified", mark)


def income_lines(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger lines posted to accounts of type exactly ``Income``, with
    amount = credit - debit. The account table is a small dimension; adaptive
    execution broadcasts it when its measured size allows."""
    income_accounts = accounts.filter(F.col("account_type") == F.lit("Income")).select("account_link").distinct()
    return ledger.join(income_accounts, on="account_link", how="left_semi").select(
        "txn_line_id", "job_link", "date_key", "credit", "debit", (F.col("credit") - F.col("debit")).alias("amount")
    )


def billed_totals(income: DataFrame) -> DataFrame:
    """Net income per job link core, summed before any join with jobs so the join
    sees one row per job rather than one per ledger line."""
    return (
        income.filter(F.col("job_link").isNotNull())
        .groupBy(link_core("job_link").alias("link_core"))
        .agg(F.sum("amount").alias("ledger_total"))
    )


def attach_billed_totals(current: DataFrame, totals: DataFrame) -> DataFrame:
    """Current job records with their ledger total, and billed_to_date taken from the
    ledger when it has lines for the job, else from the typed figure."""
    joined = current.withColumn("link_core", link_core("link_id")).join(totals, on="link_core", how="left")
    return joined.withColumn(
        "billed_to_date",
        F.coalesce(F.round(F.col("ledger_total"), 2).cast("decimal(19,2)"), parse_amount("billed_to_date")),
    ).drop("link_core")


def jobs_billed_totals(jobs: DataFrame, ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    totals = billed_totals(income_lines(ledger, accounts))
    current = current_job_records(jobs, keep=["billed_to_date"])
    return attach_billed_totals(current, totals).select("code", "link_id", "ledger_total", "billed_to_date")


def billing_jobs(jobs: DataFrame) -> DataFrame:
    """Active Contract and NTE jobs for billing. The filter runs before the latest
    record is picked, so an older active record can stand for its code."""
    eligible = jobs.filter(
        (F.col("status") == F.lit("Active")) & F.col("type").isin("Contract", "NTE") & F.col("vertical").isNotNull()
    )
    return current_job_records(eligible, keep=[])


def monthly_billing(jobs: DataFrame, ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Net income in cents per billing job code and calendar month.

    Lines with equal credit and debit or without a date are dropped; months that
    sum to zero stay. Lines are summed per (link core, month) before the join with
    the jobs, so the shuffle carries one row per job and month, not per line.
    Each link core belongs to at most one job, which makes this exact.
    """
    lines = income_lines(ledger, accounts).filter((F.col("credit") != F.col("debit")) & F.col("date_key").isNotNull())
    per_month = lines.groupBy(
        link_core("job_link").alias("link_core"), month_index(date_from_key("date_key")).alias("month")
    ).agg(F.sum("amount").alias("net"))
    job_keys = billing_jobs(jobs).select(F.col("code").alias("job_id"), link_core("link_id").alias("link_core"))
    return per_month.join(job_keys, on="link_core", how="inner").select(
        "job_id", "month", (F.col("net") * F.lit(100)).cast("bigint").alias("amount")
    )


def ordered_billing_report(billing: DataFrame) -> DataFrame:
    """The billing report in published order: job ascending, newest month first."""
    return billing.orderBy(F.col("job_id").asc(), F.col("month").desc())


def effective_change_orders(conformed_current: DataFrame) -> DataFrame:
    """Per job with a positive contract price: the upper-cased code and its change
    orders, else contract minus proposal, else zero."""
    value = F.coalesce(
        F.col("change_orders"),
        (F.col("contract_price") - F.col("proposal_price")).cast("decimal(19,2)"),
        F.lit(0).cast("decimal(19,2)"),
    )
    return conformed_current.filter(F.col("contract_price") > 0).select(
        F.upper("code").alias("id"), value.alias("change_orders")
    )


def _conformed_current(jobs: DataFrame) -> DataFrame:
    current = current_job_records(jobs)
    return conform_jobs(current).join(current.select("link_id", "code"), on="link_id")


def change_history_run(history: DataFrame, jobs: DataFrame, run_time: Column, run_date: Column) -> DataFrame:
    """One history run: the jobs as known at ``run_time`` give the effective change
    orders, recorded under ``run_date`` where they changed."""
    known = jobs.filter(F.col("created") <= run_time)
    current = effective_change_orders(_conformed_current(known))
    return append_changes(history, current, "id", "change_orders", "date", run_date)


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "id string, change_orders decimal(19,2), date date")


JOB_TABLE_COLUMNS = [
    "id", "link_for_job_id", "active", "name", "end_user", "vertical", "project_manager", "salesperson", "type",
    "proposal_price", "change_orders", "contract_price", "billed_to_date", "previous_invoices",
    "time_created", "time_modified", "start_date", "end_date", "projected_end_date", "est_cost",
]


def empty_jobs_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "id string, link_for_job_id string, active boolean, name string, end_user string, vertical string, "
        "project_manager string, salesperson string, type string, proposal_price decimal(19,2), "
        "change_orders decimal(19,2), contract_price decimal(19,2), billed_to_date decimal(19,2), "
        "previous_invoices decimal(19,2), time_created timestamp, time_modified timestamp, start_date date, "
        "end_date date, projected_end_date date, est_cost decimal(19,2)",
    )


def changed_job_rows(jobs: DataFrame, ledger: DataFrame, accounts: DataFrame, mark: Column) -> DataFrame:
    """Job table rows for the codes changed after ``mark``, with ledger totals."""
    changed = extract_changed_jobs(jobs, mark)
    totals = billed_totals(income_lines(ledger, accounts))
    with_totals = attach_billed_totals(changed, totals).select("link_id", "code", F.col("billed_to_date").alias("_billed"))
    typed = conform_jobs(changed).drop("billed_to_date").join(with_totals, on="link_id")
    return typed.select(
        F.col("code").alias("id"), F.col("link_id").alias("link_for_job_id"), "active", "name", "end_user", "vertical",
        "project_manager", "salesperson", "type", "proposal_price", "change_orders", "contract_price",
        F.col("_billed").alias("billed_to_date"), "previous_invoices", F.col("created").alias("time_created"),
        F.col("modified").alias("time_modified"), "start_date", "end_date", "projected_end_date", "est_cost",
    )


def sync_jobs(
    stored_jobs: DataFrame,
    stored_history: DataFrame,
    jobs: DataFrame,
    ledger: DataFrame,
    accounts: DataFrame,
    as_of: Column,
    run_date: Column,
) -> dict[str, DataFrame]:
    """The accounting sync: returns the next jobs, billing and change history tables.

    Jobs changed after the stored high-water mark replace the rows of their codes;
    billing is rebuilt in full; the change history gets one run dated ``run_date``.
    """
    mark = high_water_mark(stored_jobs, "time_modified", F.lit(EPOCH))
    next_jobs = replace_by_key(stored_jobs, changed_job_rows(jobs, ledger, accounts, mark), ["id"])
    return {
        "jobs": next_jobs.select(*JOB_TABLE_COLUMNS),
        "billing": monthly_billing(jobs, ledger, accounts),
        "change_history": change_history_run(stored_history, jobs, as_of, run_date),
    }


def validate_formats(current: DataFrame) -> DataFrame:
    """One finding per non-NULL audited money field that fails the strict grammar."""
    stacked = current.select(
        "code",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"), is_strict_amount(f, f in SIGNED_IN_AUDIT).alias("ok")) for f in AUDITED_FIELDS])
        ).alias("c"),
    ).select("code", "c.*")
    return stacked.filter(F.col("value").isNotNull() & ~F.col("ok")).select("code", "field", "value")


def validate_balance(current: DataFrame) -> DataFrame:
    """Proposal plus change orders must equal contract exactly. Missing change
    orders count as zero; any other missing or malformed part skips the check."""
    change = F.when(
        F.col("change_orders").isNull() & F.col("proposal_price").isNotNull() & F.col("contract_price").isNotNull(),
        F.lit("0"),
    ).otherwise(F.col("change_orders"))
    c = current.select("code", "proposal_price", "contract_price", change.alias("change"))
    checkable = (
        F.col("proposal_price").isNotNull() & F.col("change").isNotNull() & F.col("contract_price").isNotNull()
        & is_strict_amount("proposal_price") & is_strict_amount("change", True) & is_strict_amount("contract_price")
    )

    def num(name: str) -> Column:
        return F.regexp_replace(name, ",", "").try_cast("decimal(38,2)")

    mismatch = checkable & (num("proposal_price") + num("change") != num("contract_price"))
    value = F.concat(
        F.col("proposal_price"),
        F.when(F.col("change").startswith("-"), F.lit("")).otherwise(F.lit("+")),
        F.col("change"),
        F.lit(" != "),
        F.col("contract_price"),
    )
    return c.filter(mismatch).select("code", F.lit("balance").alias("field"), value.alias("value"))


def audit_jobs(jobs: DataFrame) -> DataFrame:
    """Weekly audit of every current job record: format findings and balance mismatches."""
    current = current_job_records(jobs, keep=AUDITED_FIELDS)
    return validate_formats(current).unionByName(validate_balance(current))


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables.

def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def run_current_jobs(spark: SparkSession, root: str) -> DataFrame:
    (jobs,) = _tables(spark, root, "source_jobs")
    return current_jobs(jobs)


def run_conform_jobs(spark: SparkSession, root: str) -> DataFrame:
    (jobs,) = _tables(spark, root, "source_jobs")
    return conform_jobs(jobs)


def run_extract_changed_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Jobs changed after the mark 2026-07-01 00:00 UTC."""
    (jobs,) = _tables(spark, root, "source_jobs")
    return extract_changed_jobs(jobs, utc(2026, 7, 1)).select(*CURRENT_JOB_COLUMNS)


def run_income_lines(spark: SparkSession, root: str) -> DataFrame:
    ledger, accounts = _tables(spark, root, "ledger", "accounts")
    return income_lines(ledger, accounts).select("txn_line_id", "job_link", "date_key", "amount")


def run_jobs_billed_totals(spark: SparkSession, root: str) -> DataFrame:
    return jobs_billed_totals(*_tables(spark, root, "source_jobs", "ledger", "accounts"))


def run_monthly_billing(spark: SparkSession, root: str) -> DataFrame:
    return monthly_billing(*_tables(spark, root, "source_jobs", "ledger", "accounts"))


def run_ordered_billing_report(spark: SparkSession, root: str) -> DataFrame:
    return ordered_billing_report(run_monthly_billing(spark, root))


# The change history is kept by two runs, at 2026-07-01 and at 2027-01-01.
HISTORY_RUNS = [(dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc), dt.date(2026, 7, 1)),
                (dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc), dt.date(2027, 1, 1))]


def run_append_change_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Two history runs from an empty history, each run's table written before the next."""
    from keepwell.session import scratch_path

    (jobs,) = _tables(spark, root, "source_jobs")
    base = warehouse or scratch_path(spark, "change-history")
    history = empty_history(spark)
    for i, (run_time, run_date) in enumerate(HISTORY_RUNS):
        history = write_table(change_history_run(history, jobs, F.lit(run_time), F.lit(run_date)), f"{base}/run{i}")
    return history


def run_sync_jobs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """A first sync on an empty warehouse at 2027-01-01 00:00 UTC; writes the jobs,
    billing and change history tables and returns the stored jobs."""
    from keepwell.session import scratch_path

    jobs, ledger, accounts = _tables(spark, root, "source_jobs", "ledger", "accounts")
    base = warehouse or scratch_path(spark, "accounting")
    result = sync_jobs(
        empty_jobs_table(spark), empty_history(spark), jobs, ledger, accounts,
        utc(2027, 1, 1), F.lit(dt.date(2027, 1, 1)),
    )
    stored = {name: write_table(df, f"{base}/{name}") for name, df in result.items()}
    return stored["jobs"]


def run_audit_jobs(spark: SparkSession, root: str) -> DataFrame:
    (jobs,) = _tables(spark, root, "source_jobs")
    return audit_jobs(jobs)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect, source tables as views under their names),
# used by the tests to check the jobs above.

JOB_CODE_SQL = r"nullif(regexp_extract(name, '^([a-zA-Z][A-Za-z0-9_]*(-[A-Za-z0-9_&]+)+(/[0-9]+)?)(\s|$)', 1), '')"


def _lenient_sql(col: str, signed: bool) -> str:
    sign = "-?" if signed else ""
    return (
        f"CASE WHEN regexp_full_match({col}, '{sign}[0-9]+(,[0-9]+)*(\\.[0-9]+)?') "
        f"THEN round(CAST(replace({col}, ',', '') AS DECIMAL(38,12)), 2)::DECIMAL(19,2) END"
    )


CURRENT_JOBS_SQL = f"""
WITH coded AS (SELECT *, {JOB_CODE_SQL} AS code FROM source_jobs WHERE vertical IS NOT NULL)
SELECT code, link_id, name, status, type, created, modified FROM coded WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY created DESC, link_id DESC) = 1
"""

CONFORMED_JOBS_SQL = f"""
SELECT link_id, name, coalesce(status = 'Active', false) AS active, end_user, vertical,
  nullif(customer_type, 'No Customer Type') AS project_manager, nullif(sales_rep, 'n/a') AS salesperson, type,
  {_lenient_sql('proposal_price', False)} AS proposal_price, {_lenient_sql('change_orders', True)} AS change_orders,
  {_lenient_sql('contract_price', False)} AS contract_price, {_lenient_sql('billed_to_date', False)} AS billed_to_date,
  {_lenient_sql('previous_invoices', False)} AS previous_invoices, {_lenient_sql('est_cost', False)} AS est_cost,
  created, modified, start_date, end_date, projected_end_date
FROM source_jobs
"""

CHANGED_JOBS_SQL = f"""
SELECT * FROM ({CURRENT_JOBS_SQL}) WHERE modified > TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""

INCOME_LINES_SQL = """
SELECT l.txn_line_id, l.job_link, l.date_key, l.credit - l.debit AS amount
FROM ledger l WHERE l.account_link IN (SELECT account_link FROM accounts WHERE account_type = 'Income')
"""

JOBS_BILLED_TOTALS_SQL = f"""
WITH cur AS (
  SELECT * FROM (SELECT *, {JOB_CODE_SQL} AS code FROM source_jobs WHERE vertical IS NOT NULL) WHERE code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY created DESC, link_id DESC) = 1),
inc AS ({INCOME_LINES_SQL}),
tot AS (SELECT c.code, sum(i.amount) AS ledger_total FROM cur c JOIN inc i ON substr(i.job_link, 3) = substr(c.link_id, 3) GROUP BY c.code)
SELECT c.code, c.link_id, t.ledger_total,
  coalesce(round(t.ledger_total, 2)::DECIMAL(19,2), {_lenient_sql('c.billed_to_date', False)}) AS billed_to_date
FROM cur c LEFT JOIN tot t USING (code)
"""

MONTHLY_BILLING_SQL = f"""
WITH jobs AS (
  SELECT * FROM (SELECT *, {JOB_CODE_SQL} AS code FROM source_jobs
                 WHERE vertical IS NOT NULL AND status = 'Active' AND type IN ('Contract', 'NTE'))
  WHERE code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY created DESC, link_id DESC) = 1),
lines AS (
  SELECT l.job_link, l.credit, l.debit, DATE '1997-01-01' + (l.date_key - 1097) AS d
  FROM ledger l JOIN accounts a ON a.account_link = l.account_link AND a.account_type = 'Income'
  WHERE l.credit <> l.debit AND l.date_key IS NOT NULL)
SELECT j.code AS job_id, (12 * (year(d) - 2000) + month(d) - 1)::INTEGER AS month,
  trunc(100 * sum(credit - debit))::BIGINT AS amount
FROM lines JOIN jobs j ON substr(lines.job_link, 3) = substr(j.link_id, 3)
GROUP BY 1, 2
"""

ORDERED_BILLING_REPORT_SQL = MONTHLY_BILLING_SQL + "ORDER BY job_id, month DESC\n"


def _strict_sql(col: str, signed: bool) -> str:
    sign = "-?" if signed else ""
    return f"regexp_full_match({col}, '{sign}[0-9]+(,[0-9]{{3}})*(\\.[0-9]{{1,2}})?')"


AUDIT_JOBS_SQL = f"""
WITH cur AS (
  SELECT * FROM (SELECT *, {JOB_CODE_SQL} AS code FROM source_jobs WHERE vertical IS NOT NULL) WHERE code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY created DESC, link_id DESC) = 1),
fields AS (
  SELECT code, 'proposal_price' AS field, proposal_price AS value, {_strict_sql('proposal_price', False)} AS ok FROM cur
  UNION ALL SELECT code, 'change_orders', change_orders, {_strict_sql('change_orders', True)} FROM cur
  UNION ALL SELECT code, 'contract_price', contract_price, {_strict_sql('contract_price', False)} FROM cur
  UNION ALL SELECT code, 'billed_to_date', billed_to_date, {_strict_sql('billed_to_date', False)} FROM cur
  UNION ALL SELECT code, 'previous_invoices', previous_invoices, {_strict_sql('previous_invoices', True)} FROM cur),
bal AS (
  SELECT code, proposal_price AS p, contract_price AS c,
    CASE WHEN change_orders IS NULL AND proposal_price IS NOT NULL AND contract_price IS NOT NULL THEN '0' ELSE change_orders END AS ch
  FROM cur)
SELECT code, field, value FROM fields WHERE value IS NOT NULL AND NOT ok
UNION ALL
SELECT code, 'balance', p || CASE WHEN starts_with(ch, '-') THEN '' ELSE '+' END || ch || ' != ' || c FROM bal
WHERE p IS NOT NULL AND c IS NOT NULL AND ch IS NOT NULL
  AND {_strict_sql('p', False)} AND {_strict_sql('c', False)} AND {_strict_sql('ch', True)}
  AND CAST(replace(p, ',', '') AS DECIMAL(38,2)) + CAST(replace(ch, ',', '') AS DECIMAL(38,2)) <> CAST(replace(c, ',', '') AS DECIMAL(38,2))
"""
