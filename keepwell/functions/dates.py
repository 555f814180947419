"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc(*args: int) -> Column:
    """A timestamp literal for the given UTC wall-clock time."""
    return F.lit(dt.datetime(*args, tzinfo=dt.timezone.utc))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(ts: Column | str) -> Column:
    """00:00 UTC of the instant's UTC day."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY))
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY))


def date_start_utc(d: Column | str) -> Column:
    """00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def wall_clock_as_utc(ts_ntz: Column | str) -> Column:
    """Reads a wall-clock timestamp (no zone) as a UTC instant."""
    c = _col(ts_ntz)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.date_part(F.lit("SECOND"), c), F.lit("UTC"),
    )


def date_from_key(key: Column | str) -> Column:
    """Accounting day numbers to dates: day 1097 is 1997-01-01."""
    return F.date_add(F.lit(dt.date(1997, 1, 1)), _col(key) - F.lit(1097))


def month_index(d: Column | str) -> Column:
    """Months since January 2000, counting from zero."""
    c = _col(d)
    return (F.lit(12) * (F.year(c) - F.lit(2000)) + F.month(c) - F.lit(1)).cast("int")


def parse_iso_date(text: Column | str) -> Column:
    """The date written before ``T`` in ISO text."""
    return F.try_to_date(F.substring_index(_col(text), "T", 1), "yyyy-MM-dd")


def parse_iso_utc(text: Column | str) -> Column:
    """An ISO timestamp; text without a zone is read as UTC, text with an offset
    as that instant."""
    t = _col(text)
    has_zone = t.rlike(r"(Z|[+-]\d{2}:?\d{2})\z")
    return F.try_to_timestamp(F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z"))))


def pay_period_end(d: Column | str) -> Column:
    """The Saturday on or after the date: the end of its weekly pay period."""
    return F.next_day(F.date_sub(_col(d), 1), "SAT")


def pay_periods(d: Column | str) -> Column:
    """The pay weeks a timekeeping fetch covers for a date: the period ending on the
    Saturday on or after it, the one ending a week earlier, and the start of the
    window reaching twenty days before that end."""
    end = pay_period_end(d)
    return F.struct(end.alias("current_end"), F.date_sub(end, 7).alias("previous_end"), F.date_sub(end, 20).alias("window_start"))


def weekly_backfill(start: Column | str, today: Column | str) -> Column:
    """Dates from ``start`` in steps of a week, up to the first one on or after ``today``."""
    s, t = _col(start), _col(today)
    weeks = F.greatest(F.ceil(F.datediff(t, s) / F.lit(7)), F.lit(0)).cast("int")
    return F.sequence(s, F.date_add(s, weeks * 7), F.expr("INTERVAL 7 DAYS"))
