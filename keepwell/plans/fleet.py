"""Fleet: vehicle position reports and driver-behaviour incidents.

Daily report files restate the tail of their table: a file replaces every stored
row at or after its earliest time. Vehicles are renamed over time; incidents
carry only the name a vehicle had when they happened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepwell.functions.text import file_date, file_feed
from keepwell.operators.keys import latest_per_key
from keepwell.operators.loads import replace_tail
from keepwell.sources.tables import read_table, write_table

MOVEMENT_COLUMNS = [
    "vehicle_number", "vehicle_name", "registration_number", "driver_number", "driver_name", "employee_id",
    "datetime", "timezone_offset", "timezone", "status", "latitude", "longitude", "address", "city", "state",
    "postal_code", "speed", "speed_limit", "heading", "odometer", "delta_time_text", "delta_time_seconds",
    "delta_distance", "accumulated_time_text", "accumulated_time_seconds", "accumulated_distance", "place_id",
    "place_name", "ignition", "daily_accumulated_distance", "esn", "is_asset", "fuel_type", "report_file",
]
INCIDENT_COLUMNS = ["vehicle", "driver", "datetime", "event", "location", "initial_speed", "duration", "severity", "report_file"]
# Reports every fleet delivery must hold.
REQUIRED_FLEET_REPORTS = ["movements", "incidents"]


def restate_movements(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Loads one report: every stored ping at or after the report's earliest time
    is replaced, across all vehicles."""
    return replace_tail(stored, batch, "datetime")


def restate_in_file_order(rows: DataFrame, ts: str = "datetime", file_col: str = "report_file") -> DataFrame:
    """The table left after loading every report file in ascending file date, each
    one removing the stored rows at or after its earliest ``ts`` and adding its own.

    That sequence has a closed form: a row of file f survives exactly when no later
    file starts at or before the row's time. So one aggregation gives each file's
    earliest time, a window over the (small) file list gives the earliest start of
    all later files, and a join keeps the surviving rows - no loop over deliveries.
    Rows with a NULL time always survive.
    """
    files = rows.groupBy(file_col).agg(F.min(ts).alias("_start"))
    later = Window.orderBy(file_date(file_col), F.col(file_col)).rowsBetween(1, Window.unboundedFollowing)
    cutoffs = files.select(file_col, F.min("_start").over(later).alias("_cutoff"))
    joined = rows.join(cutoffs, on=file_col, how="left")
    keep = F.col("_cutoff").isNull() | F.col(ts).isNull() | (F.col(ts) < F.col("_cutoff"))
    return joined.filter(keep).select(*rows.columns)


def vehicle_names(movements: DataFrame) -> DataFrame:
    """Per vehicle: its latest name (from the latest file, then the latest ping, then
    the greatest name; a NULL name can win), the sorted distinct other names it had,
    and the position of its latest row for settling shared old names.

    One aggregation: the partial step runs before the shuffle, so a vehicle with a
    large share of the pings does not load one task.
    """
    fd = file_date("report_file")
    latest = F.struct(fd.alias("fd"), F.col("datetime").alias("dt"), F.col("vehicle_name").alias("nm"))
    named = movements.groupBy("vehicle_number").agg(
        F.max_by(F.col("vehicle_name"), latest).alias("vehicle_name"),
        F.max(latest).alias("_latest"),
        F.collect_set("vehicle_name").alias("_names"),
    )
    old = F.array_sort(F.filter("_names", lambda n: ~n.eqNullSafe(F.col("vehicle_name"))))
    return named.select("vehicle_number", "vehicle_name", old.alias("old_names"), F.col("_latest.fd").alias("latest_file_date"), F.col("_latest.dt").alias("latest_datetime"))


def canonical_vehicle_names(movements: DataFrame) -> DataFrame:
    return vehicle_names(movements).select("vehicle_number", "vehicle_name", "old_names")


def rename_map(names: DataFrame) -> DataFrame:
    """Old name to new name, one hop. A name left by several vehicles maps to the
    name of the vehicle seen most recently (file date, ping time, vehicle number)."""
    pairs = names.select(
        F.explode("old_names").alias("old_name"),
        F.col("vehicle_name").alias("new_name"),
        F.struct("latest_file_date", "latest_datetime", "vehicle_number").alias("_recency"),
    )
    return pairs.groupBy("old_name").agg(F.max_by("new_name", "_recency").alias("new_name"))


def propagate_renames(incidents: DataFrame, renames: DataFrame, name_col: str = "vehicle") -> DataFrame:
    """Replaces old vehicle names by new ones; other names and NULL stay. The map has
    one row per old name, so every incident row appears once."""
    joined = incidents.join(renames, incidents[name_col] == renames["old_name"], "left")
    return joined.withColumn(
        name_col, F.when(F.col("old_name").isNotNull(), F.col("new_name")).otherwise(F.col(name_col))
    ).select(*incidents.columns)


def relabel_vehicles(movements: DataFrame, names: DataFrame) -> DataFrame:
    """Every row takes its vehicle's latest name."""
    current = names.select("vehicle_number", F.col("vehicle_name").alias("_current"))
    return movements.join(current, "vehicle_number", "left").withColumn("vehicle_name", F.col("_current")).select(*movements.columns)


def latest_vehicle_positions(movements: DataFrame) -> DataFrame:
    """Latest ping per vehicle: greatest time, then the latest file (so a restated
    ping shows its corrected values), then greatest speed, latitude, longitude and
    address, NULL lowest."""
    picked = latest_per_key(
        movements.select("vehicle_number", "vehicle_name", "datetime", "latitude", "longitude", "speed", "address", "report_file"),
        ["vehicle_number"],
        [F.col("datetime"), file_date("report_file"), F.col("speed"), F.col("latitude"), F.col("longitude"), F.col("address")],
    )
    return picked.select("vehicle_number", "vehicle_name", "datetime", "latitude", "longitude", "speed", "address", "report_file")


def missing_reports(report_files: DataFrame, required: list[str] = REQUIRED_FLEET_REPORTS) -> DataFrame:
    """Per delivery date, the required report kinds that did not arrive."""
    present = report_files.select(file_date("report_file").alias("delivery"), file_feed("report_file").alias("report")).filter(
        F.col("delivery").isNotNull()
    ).distinct()
    expected = present.select("delivery").distinct().select("delivery", F.explode(F.array(*[F.lit(r) for r in required])).alias("report"))
    return expected.join(present, ["delivery", "report"], "left_anti")


def speeding_episodes(movements: DataFrame) -> DataFrame:
    """Unbroken stretches in which a vehicle drove above the speed limit.

    All rows of a vehicle at one time form a moment, which is speeding if any of its rows
    is above its limit (never with a NULL speed or limit). Only a moment that isn't
    speeding ends an episode; gaps in time, midnight and new report files don't. Repeated
    rows change nothing, and rows without a time are left out.

    An episode is known by the number of other moments before it. Those are counted
    within each vehicle's day, and a window over one row per day carries the count on, so
    no task ever sorts all moments of a busy vehicle.
    """
    over = F.col("speed") > F.col("speed_limit")
    excess = F.col("speed").cast("int") - F.col("speed_limit").cast("int")
    moments = movements.where("datetime IS NOT NULL").groupBy("vehicle_number", "datetime").agg(
        F.max("vehicle_name").alias("vehicle_name"), F.max(F.when(over, F.col("speed"))).alias("top_speed"), F.max(F.when(over, excess)).alias("most_over"),
    ).select("*", F.to_date("datetime").alias("_day"), F.col("top_speed").isNull().cast("long").alias("_calm"))

    before_day = Window.partitionBy("vehicle_number").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("vehicle_number", "_day").agg(F.sum("_calm").alias("_calm_in_day"))
    days = days.select("vehicle_number", "_day", F.coalesce(F.sum("_calm_in_day").over(before_day), F.lit(0)).alias("_calm_before"))

    within_day = Window.partitionBy("vehicle_number", "_day").orderBy("datetime").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.withColumn("_calm_so_far", F.sum("_calm").over(within_day)).where("_calm = 0")
    figures = [
        F.max("vehicle_name").alias("vehicle_name"), F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("moments").alias("moments"), F.max("top_speed").alias("top_speed"), F.max("most_over").alias("most_over"),
    ]
    single = counted.withColumns({"started_at": F.col("datetime"), "ended_at": F.col("datetime"), "moments": F.lit(1).cast("long")})
    pieces = single.groupBy("vehicle_number", "_day", "_calm_so_far").agg(*figures)
    whole = pieces.join(days, ["vehicle_number", "_day"]).groupBy("vehicle_number", (F.col("_calm_before") + F.col("_calm_so_far")).alias("_episode")).agg(*figures)
    return whole.select("vehicle_number", "vehicle_name", "started_at", "ended_at", "moments", "top_speed", "most_over")


def load_fleet(movements: DataFrame, incidents: DataFrame) -> dict[str, DataFrame]:
    """The daily fleet load over all deliveries: both tables restated file by file,
    then the rename map is taken from the restated positions before any name is
    overwritten, carried into incidents, and every position row is relabelled."""
    stored_movements = restate_in_file_order(movements)
    stored_incidents = restate_in_file_order(incidents)
    names = vehicle_names(stored_movements)
    return {
        "movements": relabel_vehicles(stored_movements, names),
        "incidents": propagate_renames(stored_incidents, rename_map(names)),
    }


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables.

def run_canonical_vehicle_names(spark: SparkSession, root: str) -> DataFrame:
    return canonical_vehicle_names(read_table(spark, root, "movements"))


def run_propagate_renames(spark: SparkSession, root: str) -> DataFrame:
    names = vehicle_names(read_table(spark, root, "movements"))
    return propagate_renames(read_table(spark, root, "incidents"), rename_map(names))


def run_latest_vehicle_positions(spark: SparkSession, root: str) -> DataFrame:
    return latest_vehicle_positions(read_table(spark, root, "movements"))


def run_missing_reports(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "movements").select("report_file").unionByName(
        read_table(spark, root, "incidents").select("report_file")
    )
    return missing_reports(files)


def run_load_fleet(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Loads every delivery from empty tables, writes both tables and returns the
    stored positions."""
    from keepwell.session import scratch_path

    base = warehouse or scratch_path(spark, "fleet")
    tables = load_fleet(read_table(spark, root, "movements"), read_table(spark, root, "incidents"))
    stored = {name: write_table(df, f"{base}/{name}") for name, df in tables.items()}
    return stored["movements"]


def run_speeding_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Loads every delivery, then finds the episodes in the stored positions."""
    return speeding_episodes(run_load_fleet(spark, root))


def run_append_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The vehicle report of 2027-01-02 (each vehicle's latest position) appended
    to an empty snapshot table twice, the rerun clearing the day's earlier rows."""
    import datetime as dt

    from keepwell.operators.loads import append_daily_snapshot

    report = latest_vehicle_positions(read_table(spark, root, "movements"))
    today = F.lit(dt.date(2027, 1, 2))
    stored = report.limit(0).withColumn("date", today)
    for _ in range(2):
        stored = append_daily_snapshot(stored, report, "date", today, replace_today=True)
    return stored


def run_restated_movements(spark: SparkSession, root: str) -> DataFrame:
    """All movement report files loaded in file-date order (the streaming job's batch form)."""
    return restate_in_file_order(read_table(spark, root, "movements"))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), used by the tests to check the jobs above.

FILE_DATE_SQL = "try_strptime(nullif(regexp_extract(report_file, '^[^_]*_([0-9]{8})', 1), ''), '%Y%m%d')::DATE"

CANONICAL_VEHICLE_NAMES_SQL = f"""
WITH r AS (SELECT vehicle_number, vehicle_name, datetime, {FILE_DATE_SQL} AS fd FROM movements),
latest AS (SELECT vehicle_number, vehicle_name FROM r
           QUALIFY row_number() OVER (PARTITION BY vehicle_number ORDER BY fd DESC NULLS LAST, datetime DESC NULLS LAST, vehicle_name DESC NULLS LAST) = 1)
SELECT l.vehicle_number, l.vehicle_name,
  coalesce((SELECT list(DISTINCT r.vehicle_name ORDER BY r.vehicle_name) FROM r
            WHERE r.vehicle_number = l.vehicle_number AND r.vehicle_name IS NOT NULL
              AND r.vehicle_name IS DISTINCT FROM l.vehicle_name), []) AS old_names
FROM latest l
"""

LATEST_POSITIONS_SQL = f"""
SELECT vehicle_number, vehicle_name, datetime, latitude, longitude, speed, address, report_file FROM movements
QUALIFY row_number() OVER (PARTITION BY vehicle_number ORDER BY datetime DESC NULLS LAST, {FILE_DATE_SQL} DESC NULLS LAST,
  speed DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, address DESC NULLS LAST) = 1
"""

PROPAGATED_RENAMES_SQL = f"""
WITH r AS (SELECT vehicle_number, vehicle_name, datetime, {FILE_DATE_SQL} AS fd FROM movements),
latest AS (SELECT vehicle_number, vehicle_name, fd, datetime FROM r
           QUALIFY row_number() OVER (PARTITION BY vehicle_number ORDER BY fd DESC NULLS LAST, datetime DESC NULLS LAST, vehicle_name DESC NULLS LAST) = 1),
pairs AS (SELECT DISTINCT r.vehicle_name AS old_name, l.vehicle_name AS new_name, l.fd, l.datetime, l.vehicle_number
          FROM r JOIN latest l USING (vehicle_number)
          WHERE r.vehicle_name IS NOT NULL AND r.vehicle_name IS DISTINCT FROM l.vehicle_name),
m AS (SELECT old_name, new_name FROM pairs
      QUALIFY row_number() OVER (PARTITION BY old_name ORDER BY fd DESC NULLS LAST, datetime DESC NULLS LAST, vehicle_number DESC) = 1)
SELECT CASE WHEN m.old_name IS NOT NULL THEN m.new_name ELSE i.vehicle END AS vehicle,
  i.driver, i.datetime, i.event, i.location, i.initial_speed, i.duration, i.severity, i.report_file
FROM incidents i LEFT JOIN m ON i.vehicle = m.old_name
"""

MISSING_REPORTS_SQL = f"""
WITH files AS (SELECT report_file FROM movements UNION SELECT report_file FROM incidents),
present AS (SELECT DISTINCT {FILE_DATE_SQL} AS delivery, split_part(report_file, '_', 1) AS report FROM files),
d AS (SELECT DISTINCT delivery FROM present WHERE delivery IS NOT NULL),
k AS (SELECT * FROM (VALUES ('movements'), ('incidents')) t(report))
SELECT d.delivery, k.report FROM d, k
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.delivery = d.delivery AND p.report = k.report)
"""


def _restated_sql(table: str) -> str:
    return f"""
WITH files AS (SELECT report_file, min(datetime) AS start, {FILE_DATE_SQL} AS fd FROM {table} GROUP BY report_file),
cut AS (SELECT f.report_file, (SELECT min(g.start) FROM files g WHERE (g.fd, g.report_file) > (f.fd, f.report_file)) AS cutoff FROM files f)
SELECT t.* FROM {table} t JOIN cut USING (report_file)
WHERE cut.cutoff IS NULL OR t.datetime IS NULL OR t.datetime < cut.cutoff
"""


RESTATED_MOVEMENTS_SQL = _restated_sql("movements")

LOAD_FLEET_SQL = f"""
WITH st AS ({_restated_sql('movements')}),
r AS (SELECT vehicle_number, vehicle_name, datetime, {FILE_DATE_SQL} AS fd FROM st),
latest AS (SELECT vehicle_number, vehicle_name FROM r
           QUALIFY row_number() OVER (PARTITION BY vehicle_number ORDER BY fd DESC NULLS LAST, datetime DESC NULLS LAST, vehicle_name DESC NULLS LAST) = 1)
SELECT st.* REPLACE (latest.vehicle_name AS vehicle_name) FROM st JOIN latest USING (vehicle_number)
"""

SPEEDING_EPISODES_SQL = f"""
WITH m AS (
  SELECT vehicle_number, datetime, max(vehicle_name) AS vehicle_name, max(speed) FILTER (WHERE speed > speed_limit) AS top_speed,
    max(speed::INTEGER - speed_limit) FILTER (WHERE speed > speed_limit) AS most_over
  FROM ({LOAD_FLEET_SQL}) GROUP BY ALL),
e AS (SELECT *, count(*) FILTER (WHERE top_speed IS NULL) OVER (PARTITION BY vehicle_number ORDER BY datetime) AS episode FROM m)
SELECT vehicle_number, max(vehicle_name) AS vehicle_name, min(datetime) AS started_at, max(datetime) AS ended_at,
  count(*) AS moments, max(top_speed) AS top_speed, max(most_over) AS most_over
FROM e WHERE top_speed IS NOT NULL GROUP BY vehicle_number, episode
"""
