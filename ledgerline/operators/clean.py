"""Raw to silver: conform, drop exact copies, tag, split, first per order id.

The steps run per file, in this order, which decides the result: an exact
copy of a line is dropped before the rules, so a repeated bad line reaches
quarantine once; the order-id rule runs on valid lines only, so a rejected
line never displaces a valid one, and an order id may recur in another file.

Both the copies of a line and the lines of an order share their file version and
order id, so the lines are dealt out by these once and no later step moves them
again.  They go to more tasks as the input grows, up to the session's number of
shuffle partitions, so that a task's memory does not follow the size of the input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.cells import (
    ABSENT_COLUMNS, EXPECTED_COLUMNS, delivered_text, missing_to_null, packed_codes, unpacked_code,
)
from ledgerline.functions.dates import parse_date8
from ledgerline.functions.files import file_day
from ledgerline.functions.numbers import parse_number, truncate_to_long
from ledgerline.functions.rules import REASONS, reason_text, rule_columns
from ledgerline.session import dealt_by

META_COLUMNS = ("source_file", "delivered_at", "line_no")
ORDER_KEY = ("source_file", "delivered_at", "order_id")

# Stored input of one cleaning task.  Its lines take some hundred times as much memory
# when they are unpacked to find copies and sorted to number the lines of an order.
TASK_BYTES = 4 * 1024 * 1024

SILVER_COLUMNS = (
    "source_file", "line_no", "order_id", "order_date", "geo_id", "product_id",
    "quantity", "unit_price", "revenue_jpy", "processed_at",
)


def conform_columns(lines: DataFrame, expected: Iterable[str] = EXPECTED_COLUMNS):
    """Give every line the expected sales columns as text.

    Returns ``(df, cells, absent)``: ``cells`` lists the expected columns and
    then any delivered extras (such as ``note``); ``absent`` names the expected
    columns the input lacked, which were added as null.  An absent quantity or
    price column makes every line fail its number rule.
    """
    expected = list(expected)
    have = {c.lower(): c for c in lines.columns}
    absent = [c for c in expected if c.lower() not in have]
    extras = [c for c in lines.columns if c not in META_COLUMNS and c.lower() not in {e.lower() for e in expected}]
    cols = [F.col(c) for c in META_COLUMNS if c in lines.columns]
    for c in expected:
        src = have.get(c.lower())
        cols.append((F.col(src) if src else F.lit(None)).cast("string").alias(c))
    cols += [F.col(c).cast("string").alias(c) for c in extras]
    return lines.select(*cols), expected + extras, absent


def drop_exact_copies(lines: DataFrame, cells: list[str]) -> DataFrame:
    """Keep the lowest line of each group of lines equal in every text cell.

    Cells are compared after missing tokens become null, so missing equals
    missing while '100' and '100.0' stay different.  Replays of a stored line
    fall in the same group, so they collapse here too.

    The delivered text differs from the normalised cell only by which missing
    token was used, so the aggregate keeps ``min(line_no)`` and the token codes
    of that line (``min_by``), several packed into one number.  All buffers are
    fixed-width, so Spark runs a codegen hash aggregate.  The output carries the
    normalised cells and the codes, from which ``quarantine_projection`` restores
    the delivered text of the few lines that need it.
    """
    packs = packed_codes(cells)
    normalised = lines.select(
        *META_COLUMNS,
        *[pack.alias(f"_codes_{i}") for i, pack in enumerate(packs)],
        *[missing_to_null(F.col(c)).alias(c) for c in cells],
    )
    dealt = dealt_by(normalised, ORDER_KEY, TASK_BYTES)
    first = dealt.groupBy("source_file", "delivered_at", *cells).agg(
        F.min("line_no").alias("line_no"),
        *[F.min_by(f"_codes_{i}", "line_no").alias(f"_codes_{i}") for i in range(len(packs))],
    )
    return first.select(
        "source_file", "delivered_at", "line_no", *cells, *[f"_codes_{i}" for i in range(len(packs))],
    )


def tag_reasons(kept: DataFrame, absent: Iterable[str] = ()) -> DataFrame:
    """Add ``_bad_reason``: failed rule names joined by ',', empty when valid."""
    by_line = F.col(ABSENT_COLUMNS) if ABSENT_COLUMNS in kept.columns else None
    return kept.withColumn("_bad_reason", reason_text(rule_columns(absent, by_line)))


def clean_lines(current: DataFrame) -> tuple[DataFrame, list[str]]:
    """Conform, drop exact copies, tag and number: one row per remaining line.

    ``current`` holds the lines of the files to load (latest delivery each).
    ``_order_place`` counts the valid lines of a file version with one order id,
    missing ids as one, from the lowest; rejected lines are counted apart.
    Returns the tagged lines and the list of text cells.
    """
    conformed, cells, absent = conform_columns(current)
    tagged = tag_reasons(drop_exact_copies(conformed, cells), absent)
    order = Window.partitionBy(*ORDER_KEY, F.col("_bad_reason") == F.lit("")).orderBy(
        "line_no", *[c for c in cells if c != "order_id"])
    return tagged.withColumn("_order_place", F.row_number().over(order)), cells


def valid_lines(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("_bad_reason") == F.lit(""))


def rejected_lines(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("_bad_reason") != F.lit(""))


def first_per_order(valid: DataFrame, cells: list[str]) -> DataFrame:
    """The lowest valid line per (file version, order id); missing ids are one group."""
    rest = [c for c in cells if c != "order_id"]
    first = valid.groupBy("source_file", "delivered_at", "order_id").agg(
        F.min(F.struct("line_no", *rest)).alias("_first")
    )
    return first.select(
        "source_file", F.col("_first.line_no").alias("line_no"), "order_id", "delivered_at",
        *[F.col(f"_first.{c}").alias(c) for c in rest],
    )


def silver_projection(first: DataFrame, *also: str) -> DataFrame:
    """Typed silver row: numbers parsed (missing as 0), quantity truncated toward
    zero, revenue = quantity x unit_price, processed_at = the file's day.
    ``also`` names further columns to keep."""
    quantity = F.coalesce(truncate_to_long(parse_number(F.col("quantity"))), F.lit(0).cast("long"))
    price = F.coalesce(parse_number(F.col("unit_price")), F.lit(0.0))
    return first.select(
        "source_file", "line_no", "order_id",
        parse_date8(F.col("order_date")).alias("order_date"),
        "geo_id", "product_id",
        quantity.alias("quantity"), price.alias("unit_price"),
        (quantity * price).alias("revenue_jpy"),
        file_day(F.col("source_file")).alias("processed_at"), *also,
    )


def quarantine_projection(rejected: DataFrame, cells: list[str], *also: str) -> DataFrame:
    """Rejected lines with their delivered text, reasons, source file and the columns ``also``."""
    return rejected.select(
        "source_file", "line_no",
        *[delivered_text(F.col(c), unpacked_code(i)).alias(c) for i, c in enumerate(cells)],
        "_bad_reason", *also,
    )


def silver_from_tagged(tagged: DataFrame, *also: str) -> DataFrame:
    """Silver of lines from ``clean_lines``: the first valid one of each order id."""
    return silver_projection(valid_lines(tagged).filter("_order_place = 1"), *also)


def quarantine_from_tagged(tagged: DataFrame, cells: list[str], *also: str) -> DataFrame:
    return quarantine_projection(rejected_lines(tagged), cells, *also)


def reason_list(reasons: Column) -> Column:
    """The reason names of a joined reason string as an array (empty for '')."""
    return F.filter(F.split(reasons, ","), lambda r: r != F.lit(""))


__all__ = [
    "REASONS", "SILVER_COLUMNS", "conform_columns", "drop_exact_copies", "tag_reasons",
    "clean_lines", "valid_lines", "rejected_lines", "first_per_order", "silver_projection",
    "quarantine_projection", "silver_from_tagged", "quarantine_from_tagged", "reason_list",
]
