"""Vehicle service reports: maintenance histories and lists of planned services.

Both arrive as CSV files under any name; only the header line tells them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.functions.text import file_date
from keepwell.operators.loads import replay_tails
from keepwell.sources.reports import first_lines, read_report_csv
from keepwell.sources.tables import write_tables

SERVICE_SCHEMA = "service_name string, vehicle_name string, due_date date"
# A header with this column belongs to a maintenance history.
NOTES = "Notes"


def load_vehicle_services(spark: SparkSession, path: str, warehouse: str) -> dict[str, DataFrame]:
    """Loads the report files matching ``path`` in order of the date in their names, and
    stores the tables ``maintenance`` and ``services`` under ``warehouse``.

    A maintenance history replaces the stored maintenance due from its earliest due date
    on; entries without a due date stay. A service list is added to what is there.
    ``report_date`` is the file's date. Without files of a kind, its table is empty.
    """
    headers = first_lines(spark, path).collect()  # a row for each file, as in Spark's own listing
    histories = [r.file for r in headers if NOTES in r.line]
    lists = [r.file for r in headers if NOTES not in r.line]

    def rows(files: list[str], schema: str) -> DataFrame:
        read = read_report_csv(spark, files, schema) if files else spark.createDataFrame([], f"{schema}, report_file string")
        return read.withColumn("report_date", file_date("report_file"))

    maintenance = replay_tails(rows(histories, f"{SERVICE_SCHEMA}, notes string"), "due_date", "report_file", [F.col("report_date")])
    return write_tables({"maintenance": maintenance.drop("report_file"), "services": rows(lists, SERVICE_SCHEMA).drop("report_file")}, warehouse)
