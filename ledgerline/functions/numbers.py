"""Number parsing and rounding for delivered text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain or exponent notation, optional sign, surrounding white space allowed.
# Thousands separators, currency signs, hex floats and suffixes like 1d are not numbers.
NUMBER_PATTERN = r"(?U)^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# What nearly every cell looks like; such a cell needs neither the full pattern nor stripping.
PLAIN_NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?$"

# First double beyond a 64-bit integer.
_LONG_LIMIT = float(2 ** 63)


def parse_number(c: Column) -> Column:
    """The cell as a double when it is a number, else null."""
    stripped = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.when(c.rlike(PLAIN_NUMBER_PATTERN), c.try_cast("double")).when(
        c.rlike(NUMBER_PATTERN), stripped.try_cast("double"))


def truncate_to_long(x: Column) -> Column:
    """A double truncated toward zero as a bigint; null when it does not fit."""
    return F.when(fits_long(x), x.cast("long"))


def fits_long(x: Column) -> Column:
    return F.abs(x) < F.lit(_LONG_LIMIT)


def fits_double(x: Column) -> Column:
    return F.abs(x) < F.lit(float("inf"))


def round_half_up(x: Column, places: int) -> Column:
    """Round a double half up to the given decimals, as floor(x * 10^k + 0.5) / 10^k."""
    scale = float(10 ** places)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def percent_text(x: Column) -> Column:
    """A percentage with one decimal and a percent sign, e.g. 12.2%."""
    return F.concat(F.format_string("%.1f", x), F.lit("%"))
