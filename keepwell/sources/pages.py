"""Landed API responses: JSON pages holding a list of records under ``data``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def read_json_pages(pages: DataFrame, record_schema: StructType, body: str = "body", keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """One row per record of each page's ``data`` list, with its 0-based position.

    Fields bind by name; unknown fields are ignored and absent or null fields are
    NULL. A body that is not valid JSON gives no rows.
    """
    envelope = StructType().add("data", ArrayType(record_schema))
    parsed = pages.select(*keep, F.from_json(F.col(body), envelope).alias("_page"))
    return parsed.select(*keep, F.posexplode(F.col("_page.data")).alias("pos", "_r")).select(
        *keep, F.col("pos").cast("int").alias("pos"), "_r.*"
    )
