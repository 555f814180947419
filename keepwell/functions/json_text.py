"""JSON text checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def try_json(text: Column) -> Column:
    """The parsed JSON value of the text, or NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def is_json(text: Column) -> Column:
    """Whether the text is valid JSON; NULL text is not."""
    return F.coalesce(F.try_parse_json(text).isNotNull(), F.lit(False))
