"""Bids: estimate allocations and margins upserted per key, and material lists
replaced whole per bid, after checking that the delivery is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwell.operators.loads import replace_by_key, upsert_latest

ALLOCATION_KEYS = ["bid_id", "cost_code", "cost_description"]
# Newest wins; ties go to the greatest amount, then hours, then title.
ALLOCATION_ORDER = ["last_processed", "amount", "hours", "bid_title"]
MARGIN_KEYS = ["bid_id"]
MARGIN_ORDER = ["last_processed", "contract", "cost", "margin"]
REQUIRED_BID_REPORTS = ["allocations", "margins", "materials"]


def upsert_allocations(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert_latest(stored, batch, ALLOCATION_KEYS, ALLOCATION_ORDER)


def upsert_margins(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert_latest(stored, batch, MARGIN_KEYS, MARGIN_ORDER)


def replace_materials(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """A bid's whole material list is replaced when a new list for it arrives."""
    return replace_by_key(stored, batch, ["bid_id"])


def missing_reports(delivered: list[str], required: list[str] = REQUIRED_BID_REPORTS) -> list[str]:
    return [r for r in required if r not in delivered]


def load_bids(stored: dict[str, DataFrame], delivery: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Upserts allocations and margins and replaces materials; a delivery that
    lacks a required report is refused before anything changes."""
    missing = missing_reports([name for name, df in delivery.items() if df is not None])
    if missing:
        raise ValueError(f"bid delivery refused, missing reports: {', '.join(missing)}")
    return {
        "allocations": upsert_allocations(stored["allocations"], delivery["allocations"]),
        "margins": upsert_margins(stored["margins"], delivery["margins"]),
        "materials": replace_materials(stored["materials"], delivery["materials"]),
    }


def with_stamp(df: DataFrame, ts) -> DataFrame:
    return df.withColumn("last_processed", F.lit(ts))
