"""Picking rows per key: the latest version of a record, or the best k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One whole row per key: the row whose ``order`` values are greatest, compared
    left to right with NULL below every value. NULL keys form one group.

    Written as an aggregation (``max_by`` over a struct) rather than a ranking
    window: the partial aggregate runs before the shuffle, so a key holding a
    large share of the rows is reduced on the map side instead of being sorted
    in one task. ``order`` should make the choice unique; the result is then
    deterministic.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*_cols(order)))
    out = df.groupBy(*keys).agg(picked.alias("_latest")).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest])
    return out.select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One whole row per key: the first under a sort order that may mix directions
    and NULL placement (``F.col(c).asc_nulls_last()`` and so on)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` best rows per group with their rank (1 = best). Spark plans the
    filter on the rank as a per-partition group limit before the shuffle, so each
    task keeps at most ``k`` rows per group. With no keys, the best ``k`` overall."""
    if not keys:
        return df.orderBy(*order).limit(k)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
