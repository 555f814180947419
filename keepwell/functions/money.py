"""Parsing money and number text from source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lenient number grammar of the accounting source: digits, comma groups of any
# width, any number of decimals. The whole text must match.
LENIENT_NUMBER = r"\d+(,\d+)*(\.\d+)?"
# Strict grammar used by the weekly audit: three digits per comma group and at
# most two decimals; the first group may have any length.
STRICT_NUMBER = r"\d+(,\d{3})*(\.\d{1,2})?"

# Money as billing reports print it; the groups are the first digit, the other digits
# with their commas, and the decimals.
CURRENCY = r"\A(?=-?\$?\d[\d,]*(?:\.\d+)?\z|\(\$?\d[\d,]*(?:\.\d+)?\)\z)[-(]?\$?(\d)([\d,]*)((?:\.\d+)?)\)?\z"


def _whole(pattern: str, signed: bool) -> str:
    return r"\A" + ("-?" if signed else "") + pattern + r"\z"


def parse_amount(text: Column | str, signed: bool = False) -> Column:
    """Money from lenient text, rounded half away from zero to cents.

    Text that does not match the lenient grammar as a whole (spaces, ``$`` or
    words included), empty text and NULL give NULL. Only the first three
    decimals decide the rounding, so the text is cut there before the cast;
    that avoids rounding twice on long fractions.
    """
    t = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_replace(t, ",", "")
    cut = F.regexp_extract(digits, r"\A(-?\d+(\.\d{1,3})?)", 1)
    value = F.round(cut.try_cast("decimal(38,3)"), 2).try_cast("decimal(19,2)")
    return F.when(t.rlike(_whole(LENIENT_NUMBER, signed)), value)


def is_strict_amount(text: Column | str, signed: bool = False) -> Column:
    """True when the whole text follows the strict audit grammar; NULL for NULL text."""
    t = F.col(text) if isinstance(text, str) else text
    return t.rlike(_whole(STRICT_NUMBER, signed))


def parse_currency(text: Column | str) -> Column:
    """Report money text to decimal(19,2), rounded half away from zero: an optional
    ``$``, digits with commas anywhere after the first, optional decimals. A leading
    minus sign or parentheses around it all make it negative, e.g. ``$1,234.50`` or
    ``(12.00)``. Spaces around the text are ignored; any other text gives NULL."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    value = parse_amount(F.concat(F.regexp_extract(t, CURRENCY, 1), F.regexp_replace(F.regexp_extract(t, CURRENCY, 2), ",", ""), F.regexp_extract(t, CURRENCY, 3)))
    return F.when(t.rlike(CURRENCY), F.when(t.rlike(r"\A[-(]"), -value).otherwise(value))
