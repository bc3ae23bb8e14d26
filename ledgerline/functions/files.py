"""Landing-path helpers: which files the loader accepts and what day they carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_date8

# A daily sales file: base name exactly sales_ + 8 digits + .csv, case-sensitive.
DAILY_FILE_PATTERN = r"(^|/)sales_[0-9]{8}\.csv$"


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def feed_of(path: Column) -> Column:
    """Directory part of a landing path (text before the last '/'), empty when none."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def is_daily_file(path: Column) -> Column:
    """Whether ``DAILY_FILE_PATTERN`` finds the path; only the base name is matched, so folders cost nothing."""
    name = F.substring_index(path, "/", -1)
    return F.coalesce(name.rlike(r"^sales_[0-9]{8}\.csv$"), F.lit(False))


def file_day(path: Column) -> Column:
    """The date named by a daily file, null when not a valid date or not a daily file.

    The digits are cut out by position: every silver row carries its file's day,
    and the date parser reads them several times.
    """
    digits = F.substring(F.substring_index(path, "sales_", -1), 1, 8)
    return F.when(is_daily_file(path), parse_date8(digits))
