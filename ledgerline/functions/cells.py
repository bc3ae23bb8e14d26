"""Missing-cell handling for delivered text cells."""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a delivered CSV uses for "no value"; they count as missing,
# the same as a null cell.  Matching is exact (no trimming, case-sensitive).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The seven text cells of a delivered sales line, in file order.
SALES_CELLS = ("order_id", "order_date", "geo_id", "product_id", "quantity", "unit_price", "note")

# The six columns every sales file is expected to carry.
EXPECTED_COLUMNS = ("order_id", "order_date", "geo_id", "product_id", "quantity", "unit_price")

# Columns of lines that come from files of differing layouts: the expected columns
# that the line's file lacks, and the cells of its further columns.
ABSENT_COLUMNS = "absent_columns"
FURTHER_CELLS = "further_cells"


def missing_to_null(c: Column, tokens=MISSING_TOKENS) -> Column:
    """The cell with every missing token turned into null."""
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def is_missing(c: Column, tokens=MISSING_TOKENS) -> Column:
    """True when the cell is null or a missing token; never null itself."""
    return c.isNull() | c.isin(*tokens)


def is_blank(c: Column) -> Column:
    """True when the text holds only Unicode white space (tab and U+3000 included)."""
    return c.rlike(r"(?U)^\s*$")


def trimmed(c: Column) -> Column:
    """The text without surrounding Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def missing_token_code(c: Column, tokens=MISSING_TOKENS) -> Column:
    """Which missing token a cell holds: 0 for null, i for ``tokens[i - 1]``,
    -1 when the cell has a real value."""
    pos = F.array_position(F.array(*[F.lit(t) for t in tokens]), c).cast("int")
    return F.when(c.isNull(), F.lit(0)).when(c.isin(*tokens), pos).otherwise(F.lit(-1))


def delivered_text(normalised: Column, code: Column, tokens=MISSING_TOKENS) -> Column:
    """The delivered cell text back from its normalised value and token code."""
    token = F.element_at(F.array(*[F.lit(t) for t in tokens]), F.greatest(code, F.lit(1)))
    return F.when(code == -1, normalised).when(code > 0, token)


# A token code takes 5 bits of a 64-bit number.
CODES_PER_NUMBER = 12


def packed_codes(cells: list[str]) -> list[Column]:
    """The token codes of all ``cells``, ``CODES_PER_NUMBER`` of them in each number."""
    codes = [F.shiftleft((missing_token_code(F.col(c)) + 1).cast("long"), 5 * (i % CODES_PER_NUMBER))
             for i, c in enumerate(cells)]
    return [functools.reduce(Column.bitwiseOR, codes[i:i + CODES_PER_NUMBER])
            for i in range(0, len(codes), CODES_PER_NUMBER)]


def unpacked_code(i: int) -> Column:
    """The token code of the ``i``-th cell from the columns ``_codes_0``, ``_codes_1`` ... of packed codes."""
    number = F.shiftright(F.col(f"_codes_{i // CODES_PER_NUMBER}"), 5 * (i % CODES_PER_NUMBER))
    return number.bitwiseAND(31).cast("int") - 1
