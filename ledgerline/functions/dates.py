"""Strict YYYYMMDD date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date8(c: Column) -> Column:
    """Date from exactly eight ASCII digits forming a valid calendar date with
    year at least 1; null otherwise (including spaces or a one-digit month)."""
    ok = c.rlike(r"^[0-9]{8}$") & (F.substring(c, 1, 4) != F.lit("0000"))
    iso = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when(ok, iso.try_cast("date"))


def date8_text(c: Column) -> Column:
    """A date written as YYYYMMDD text; null stays null."""
    return F.date_format(c, "yyyyMMdd")


def jst_date(ts: Column) -> Column:
    """Calendar date of an instant in Japan time (UTC+9, no daylight saving),
    independent of the session time zone."""
    day_micros = 86_400 * 1_000_000
    shifted = F.unix_micros(ts) + F.lit(9 * 3600 * 1_000_000)
    return F.date_from_unix_date(F.floor(shifted / F.lit(day_micros)).cast("int"))
