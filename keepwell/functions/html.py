"""Escaping text for HTML documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters with named entities in markup.
MARKUP_ENTITIES = [("&", "&amp;"), ('"', "&quot;"), ("'", "&apos;"), ("<", "&lt;"), (">", "&gt;")]


def escape_html(text: Column) -> Column:
    """Escapes the five markup characters and writes every character outside
    printable ASCII (controls included) as a numeric reference of its whole code
    point; NULL becomes the empty string. Only texts with such characters are taken apart."""
    text = F.coalesce(text, F.lit(""))
    chars = F.regexp_extract_all(text, F.lit(r"(?s)(.)"), 1)

    def one(c: Column) -> Column:
        code = F.ascii(c)
        out = F.when((code < 32) | (code > 126), F.concat(F.lit("&#"), code.cast("string"), F.lit(";")))
        for ch, entity in MARKUP_ENTITIES:
            out = out.when(c == F.lit(ch), F.lit(entity))
        return out.otherwise(c)

    printable = text
    for ch, entity in MARKUP_ENTITIES:  # "&" comes first, so no entity is escaped again
        printable = F.replace(printable, F.lit(ch), F.lit(entity))
    return F.when(text.rlike(r"\A[ -~]*\z"), printable).otherwise(F.array_join(F.transform(chars, one), ""))
