"""Loads and merges: given the stored table and an incoming batch, the next stored table.

They differ in which stored rows a batch displaces. Every operator is a plain
anti join plus union, so Spark streams both sides and never needs the whole
table in one place. Scalars derived from the batch (its earliest time, its date
range) are scalar subqueries, computed once and compared inside the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwell.operators.keys import latest_per_key


def stamp_rows(df: DataFrame, column: str, value: Column, only_null: bool = False) -> DataFrame:
    """Sets a load date or time on every row, or only where it is missing."""
    if only_null and column in df.columns:
        return df.withColumn(column, F.coalesce(F.col(column), value))
    return df.withColumn(column, value)


def append_feeds(*feeds: DataFrame) -> DataFrame:
    """Bag union of feeds whose columns differ (a column a feed lacks is NULL)."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def upsert_latest(stored: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Adds the batch, then keeps the newest row per key (NULL keys group together).
    Replaying a batch gives the same table when ``order`` decides every tie."""
    return latest_per_key(stored.unionByName(batch), keys, order)


def replace_by_key(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Removes every stored row whose key occurs in the batch, then adds the batch.
    A key may hold many rows; NULL keys never match."""
    incoming = batch.select(*keys).distinct()
    return stored.join(incoming, on=list(keys), how="left_anti").unionByName(batch)


def replace_tail(stored: DataFrame, batch: DataFrame, ts: str) -> DataFrame:
    """Removes stored rows at or after the batch's earliest ``ts``, across all
    entities, then adds the batch. Stored rows with NULL ``ts`` stay; an empty
    batch changes nothing (its minimum is NULL and removes no row)."""
    earliest = batch.agg(F.min(ts)).scalar()
    kept = stored.filter(F.col(ts).isNull() | ~(F.col(ts) >= earliest) | earliest.isNull())
    return kept.unionByName(batch)


def replace_range(stored: DataFrame, batch: DataFrame, date: str, scope: Column | None = None) -> DataFrame:
    """Replaces the closed range from the batch's first to last ``date``. A date in
    the range that the batch lacks is cleared too. ``scope`` limits removal to the
    stored rows it is true for (one feed's rows); NULL dates stay."""
    first = batch.agg(F.min(date)).scalar()
    last = batch.agg(F.max(date)).scalar()
    in_range = F.col(date).between(first, last)
    if scope is not None:
        in_range = in_range & scope
    return stored.filter(~F.coalesce(in_range, F.lit(False))).unionByName(batch)


def replay_ranges(rows: DataFrame, date: str, batch: str, order: Sequence[Column]) -> DataFrame:
    """The table after ``replace_range`` has loaded every batch in turn, in one pass.

    ``batch`` names the column that tells the batches apart, ``order`` sorts them. A day
    belongs to the last batch whose range covers it, so exactly that batch's rows of the
    day are left. Rows with a NULL date all stay. Only a row for each batch and for each
    covered day is gathered; no batch is loaded on its own.
    """
    spans = rows.groupBy(F.col(batch).alias("_batch")).agg(F.min(date).alias("_first"), F.max(date).alias("_last"), F.max(F.struct(*order)).alias("_order"))
    days = spans.select("_batch", "_order", F.explode(F.sequence("_first", "_last")).alias("_day"))
    owners = days.groupBy("_day").agg(F.max_by("_batch", F.struct("_order", "_batch")).alias("_owner"))
    owned = rows.join(owners, F.col(date) == F.col("_day"), "left")
    return owned.where(F.col(date).isNull() | (F.col(batch) == F.col("_owner"))).select(*rows.columns)


def replay_tails(rows: DataFrame, date: str, batch: str, order: Sequence[Column]) -> DataFrame:
    """The table after ``replace_tail`` has loaded every batch in turn, in one pass: a row
    stays if no later batch starts at its time or before. Rows with a NULL time all stay."""
    starts = rows.groupBy(F.col(batch).alias("_batch")).agg(F.min(date).alias("_first"), F.max(F.struct(*order)).alias("_order"))
    later = Window.orderBy("_order", "_batch").rowsBetween(1, Window.unboundedFollowing)  # one row a batch
    cutoffs = starts.select("_batch", F.min("_first").over(later).alias("_cutoff"))
    kept = rows.join(cutoffs, F.col(batch) == F.col("_batch"))
    return kept.where(F.col(date).isNull() | F.col("_cutoff").isNull() | (F.col(date) < F.col("_cutoff"))).select(*rows.columns)


def replace_future(stored: DataFrame, batch: DataFrame, keys: Sequence[str], date: str, today: Column) -> DataFrame:
    """For keys present in the batch, removes their stored rows dated ``today`` or
    later, then adds the whole batch. Past rows stay even when the batch repeats them."""
    incoming = batch.select(*keys).distinct().withColumn("_in_batch", F.lit(True))
    joined = stored.join(incoming, on=list(keys), how="left")
    keep = F.col("_in_batch").isNull() | F.col(date).isNull() | (F.col(date) < today)
    return joined.filter(keep).drop("_in_batch").unionByName(batch)


def full_refresh(stored: DataFrame, batch: DataFrame, keep_if_empty: bool = False) -> DataFrame:
    """Replaces everything. With ``keep_if_empty`` an empty batch keeps the stored rows."""
    if not keep_if_empty:
        return batch
    batch_empty = batch.select(F.lit(1).alias("_one")).limit(1).agg(F.count("*")).scalar() == F.lit(0)
    return stored.filter(batch_empty).unionByName(batch)


def append_daily_snapshot(stored: DataFrame, batch: DataFrame, date_col: str, today: Column, replace_today: bool = False) -> DataFrame:
    """Appends the batch dated ``today``; with ``replace_today`` stored rows dated
    today or later are cleared first."""
    dated = batch.withColumn(date_col, today)
    if replace_today:
        stored = stored.filter(F.col(date_col).isNull() | (F.col(date_col) < today))
    return stored.unionByName(dated)


def high_water_mark(stored: DataFrame, column: str, default: Column) -> Column:
    """The latest value of ``column`` in the stored table, or ``default`` when there is none."""
    return F.coalesce(stored.agg(F.max(column)).scalar(), default)


def incremental_extract(source: DataFrame, modified: str, mark: Column) -> DataFrame:
    """Source rows changed strictly after the mark; NULL times never pass."""
    return source.filter(F.col(modified) > mark)


def append_changes(history: DataFrame, current: DataFrame, key: str, value: str, date_col: str, run_date: Column) -> DataFrame:
    """Keeps a dated history of a value per key. Discards history dated ``run_date``
    or later, then adds a row for each key that is new or whose value differs from
    its latest stored value. Keys that vanished get no row."""
    kept = history.filter(F.col(date_col) < run_date)
    latest = latest_per_key(kept.select(key, value, date_col), [key], [F.col(date_col)]).select(
        F.col(key), F.col(value).alias("_previous"), F.lit(True).alias("_seen")
    )
    changed = (
        current.select(key, value)
        .join(latest, on=key, how="left")
        .filter(F.col("_seen").isNull() | ~F.col(value).eqNullSafe(F.col("_previous")))
        .select(key, value, run_date.alias(date_col))
    )
    return kept.unionByName(changed)


def retain_snapshots(catalog: DataFrame, keys: Sequence[str], ts: str, keep: int | None = None, max_age_days: int | None = None, as_of: Column | None = None) -> DataFrame:
    """Marks each snapshot kept or expired: the newest ``keep`` per key, and those
    younger than ``max_age_days`` at ``as_of``."""
    kept = F.lit(True)
    if keep is not None:
        w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
        kept = kept & (F.row_number().over(w) <= keep)
    if max_age_days is not None and as_of is not None:
        kept = kept & (F.datediff(as_of, F.col(ts)) <= max_age_days)
    return catalog.withColumn("kept", kept)
