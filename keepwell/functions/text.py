"""Text normalisation: codes, accents, phones, names and links."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A job code leads the job name: a word starting with a letter, one or more
# hyphenated parts (which may hold '&'), an optional '/digits' suffix, then
# whitespace or the end of the text. \w is ASCII here, as in Java.
JOB_CODE_PATTERN = r"^([a-zA-Z]\w*(?:-[\w&]+)+(?:/\d+)?)(?=\s|\z)"


def job_code(name: Column | str) -> Column:
    """The leading job code of a job name, or NULL when the name has none."""
    return F.nullif(F.regexp_extract(_col(name), JOB_CODE_PATTERN, 1), F.lit(""))


def strip_non_ascii(text: Column | str) -> Column:
    """Deletes every character outside ASCII."""
    return F.regexp_replace(_col(text), r"[^\x00-\x7F]", "")


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Characters of the Basic Multilingual Plane whose canonical decomposition
    keeps an ASCII base letter, and that letter. Derived from Unicode data."""
    source, target = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ascii_part = "".join(c for c in unicodedata.normalize("NFD", ch) if ord(c) < 0x80)
        if len(ascii_part) == 1:
            source.append(ch)
            target.append(ascii_part)
    return "".join(source), "".join(target)


def fold_accents(text: Column | str) -> Column:
    """Canonical decomposition (NFD) followed by deleting non-ASCII characters,
    so accented letters keep their base letter: ``Peña`` becomes ``Pena``."""
    source, target = _accent_table()
    return strip_non_ascii(F.translate(_col(text), source, target))


def normalize_phone(text: Column | str) -> Column:
    """The last ten ASCII digits of a phone text; NULL when it has no digit."""
    digits = F.regexp_replace(_col(text), r"[^0-9]", "")
    return F.nullif(F.right(digits, F.lit(10)), F.lit(""))


def resource_id(url: Column | str) -> Column:
    """The integer written just before the final slash of a resource URL such as
    ``https://host/api/v2/net_devices/123/``; NULL when the URL does not end with
    a slash after digits."""
    digits = F.regexp_extract(_col(url), r"(\d+)/\z", 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def safe_name(text: Column | str) -> Column:
    """A file-system-safe label: everything but word characters, space, hyphen and
    dot becomes ``_``, then surrounding spaces are trimmed."""
    return F.trim(F.regexp_replace(_col(text), r"(?U)[^\w \-.]", "_"))


def extract_link(html: Column | str, label: str) -> Column:
    """Target of the first ``<a href="TARGET">label</a>`` anchor, exactly as written."""
    import re

    pattern = r'<a href="([^"]+)">' + re.escape(label) + r"</a>"
    return F.nullif(F.regexp_extract(_col(html), pattern, 1), F.lit(""))


def lookup_item(items: Column | str, name: str, name_field: str = "name", value_field: str = "value") -> Column:
    """Value of the first item of an array of name/value structs whose name equals
    ``name`` ignoring case; NULL when there is none."""
    wanted = name.lower()
    matches = F.filter(_col(items), lambda it: F.lower(it[name_field]) == F.lit(wanted))
    return F.try_element_at(matches, F.lit(1))[value_field]


def compact_values(*cols: Column | str) -> Column:
    """The values in order, without NULL, empty or repeated ones (first kept)."""
    arr = F.array(*[_col(c) for c in cols])
    return F.array_distinct(F.filter(arr, lambda v: v.isNotNull() & (v != F.lit(""))))


def format_name(last: Column | str, first: Column | str) -> Column:
    """``Last, First`` with a missing part written as empty text."""
    return F.concat(F.coalesce(_col(last), F.lit("")), F.lit(", "), F.coalesce(_col(first), F.lit("")))


def trim_controls(text: Column | str) -> Column:
    """Removes characters up to U+0020 from both ends, as Java's ``String.trim``."""
    return F.regexp_replace(_col(text), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def file_feed(report_file: Column | str) -> Column:
    """The text of a report file name before its first underscore."""
    return F.substring_index(_col(report_file), "_", 1)


def file_date(report_file: Column | str) -> Column:
    """The date written as the eight digits after the first underscore of a report
    file name (``movements_20260105_0600.csv``); NULL when absent or invalid."""
    digits = F.regexp_extract(_col(report_file), r"\A[^_]*_(\d{8})", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")
