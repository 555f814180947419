"""Benefits: billed plans from the third payroll feed.

A billing file restates the pay dates from its first to its last. A file with an amount
that can't be read is refused as a whole, so a half-read delivery never replaces a good
one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.functions.money import parse_currency
from keepwell.functions.text import file_date
from keepwell.operators.loads import replay_ranges
from keepwell.session import scratch_path
from keepwell.sources.tables import read_table, write_tables

log = logging.getLogger(__name__)

AMOUNTS = ["amount_billed", "employee_contribution", "net_amount_billed"]


def load_benefits(lines: DataFrame) -> dict[str, DataFrame]:
    """All billing files loaded in order of the date in their names: ``benefits``, the
    final table, and ``refused_files`` with the number of unreadable amounts and one of
    them. Files without a date in their name are refused too. A NULL amount stays NULL,
    and repeated lines stay repeated."""
    values = {name: parse_currency(name) for name in AMOUNTS}
    unread = F.filter(F.array(*[F.when(value.isNull(), F.col(name)) for name, value in values.items()]), lambda x: x.isNotNull())
    files = lines.withColumn("_unread", unread).groupBy("report_file").agg(F.sum(F.size("_unread")).alias("unread_amounts"), F.max(F.get("_unread", F.lit(0))).alias("example"))
    refused = files.where((F.col("unread_amounts") > 0) | file_date("report_file").isNull())
    accepted = lines.withColumns(values).join(refused.select("report_file"), "report_file", "left_anti").select(lines.columns)
    return {"benefits": replay_ranges(accepted, "pay_date", "report_file", [file_date("report_file")]), "refused_files": refused}


def run_load_benefits(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Stores both tables and returns the benefits."""
    warehouse = warehouse or scratch_path(spark, "benefits")
    tables = write_tables(load_benefits(read_table(spark, root, "benefit_lines")), warehouse)
    for file in tables["refused_files"].toLocalIterator():
        log.warning("benefits file %s refused: %d unreadable amounts, such as %r", file.report_file, file.unread_amounts, file.example)
    return tables["benefits"]


_AMOUNT = r"\$?[0-9][0-9,]*(\.[0-9]+)?"
_PARSED = ", ".join(
    f"(round(regexp_replace({a}, '[^0-9.]', '', 'g')::DECIMAL(34,8), 2) * CASE WHEN trim({a}, ' ')[1] IN ('-', '(') THEN -1 ELSE 1 END)::DECIMAL(19,2) AS {a}" for a in AMOUNTS
)
_READABLE = " AND ".join(rf"coalesce(regexp_full_match(trim({a}, ' '), '-?{_AMOUNT}|\({_AMOUNT}\)'), true)" for a in AMOUNTS)

LOAD_BENEFITS_SQL = f"""
WITH f AS (
  SELECT report_file, regexp_extract(report_file, '[0-9]{{8}}') AS d, min(pay_date) AS first, max(pay_date) AS last
  FROM benefit_lines GROUP BY report_file HAVING bool_and({_READABLE}))
SELECT pay_date, employee_id, employee_name, plan_id, plan_description, {_PARSED}, report_file
FROM benefit_lines b JOIN f USING (report_file)
WHERE NOT EXISTS (SELECT 1 FROM f later WHERE later.d > f.d AND b.pay_date BETWEEN later.first AND later.last)
"""
