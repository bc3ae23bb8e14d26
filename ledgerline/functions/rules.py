"""The four line rules that send a delivered line to quarantine.

Each rule is a boolean Column over the missing-normalised cells (see
``cells.missing_to_null``); the tag is the failed rule names joined by ','
in the fixed order below.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.cells import is_blank
from ledgerline.functions.dates import parse_date8
from ledgerline.functions.numbers import fits_double, fits_long, parse_number

# Rule names, in the order they appear in a joined reason string.
REASONS = ("bad_date", "missing_geo", "neg_or_zero_qty", "neg_or_zero_price")


def bad_date(order_date: Column) -> Column:
    return parse_date8(order_date).isNull()


def missing_geo(geo_id: Column) -> Column:
    return geo_id.isNull() | is_blank(geo_id)


# Whole part from 1 to 15 digits: positive and within every number type, so no parsing is needed.
PLAIN_POSITIVE_PATTERN = r"^[1-9][0-9]{0,14}(\.[0-9]+)?$"


def not_positive_number(c: Column, fits: Callable[[Column], Column]) -> Column:
    """Present and either not a number, at most 0 or too large for its silver
    type (``fits``); a missing cell passes."""
    value = parse_number(c)
    return c.isNotNull() & ~c.rlike(PLAIN_POSITIVE_PATTERN) & (value.isNull() | (value <= F.lit(0.0)) | ~fits(value))


def rule_columns(absent: Iterable[str] = (), absent_text: Column | None = None) -> list[tuple[str, Column]]:
    """(reason name, failing predicate) over normalised columns, in tag order.

    A quantity or price column that a file never had fails on every line:
    ``absent`` names such columns for all lines, ``absent_text`` for each line.
    """
    absent = set(absent)

    def lacks(name: str) -> Column:
        if absent_text is None:
            return F.lit(name in absent)
        return F.coalesce(F.array_contains(F.split(absent_text, ","), name), F.lit(name in absent))

    return [
        ("bad_date", bad_date(F.col("order_date"))),
        ("missing_geo", missing_geo(F.col("geo_id"))),
        ("neg_or_zero_qty", lacks("quantity") | not_positive_number(F.col("quantity"), fits_long)),
        ("neg_or_zero_price", lacks("unit_price") | not_positive_number(F.col("unit_price"), fits_double)),
    ]


def reason_text(rules: list[tuple[str, Column]]) -> Column:
    """Failed rule names joined by ',' in rule order; empty text when none failed."""
    return F.concat_ws(",", *[F.when(pred, F.lit(name)) for name, pred in rules])
