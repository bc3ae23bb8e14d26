"""Seeded synthetic sales lines for load tests, and defect injection.

Every random choice is a function of (seed, row identity) through a hash, so
the output does not depend on partitioning and the same seed gives the same
rows.  Generation is ``spark.range`` plus joins to the (small, size-checked)
product and area dictionaries; nothing is built on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import rules as R
from ledgerline.functions.cells import missing_to_null
from ledgerline.functions.numbers import fits_double, fits_long
from ledgerline.functions.rules import REASONS, reason_text
from ledgerline.session import broadcast_if_small, materialize

_SCALE = float(1 << 30)


def uniform(seed: int, salt: str, *cols) -> Column:
    """A value in [0, 1) from a seeded hash of the given columns."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), *cols), F.lit(1 << 30)) / F.lit(_SCALE)


def _indexed(df: DataFrame, name: str) -> DataFrame:
    """A small, already ordered dictionary numbered 0.. in that order."""
    numbered = df.rdd.zipWithIndex().map(lambda p: (*p[0], p[1]))
    return numbered.toDF([*df.columns, name])


def generate_sales(spark: SparkSession, products: DataFrame, geo_areas: DataFrame, rows: int, seed: int = 42,
                   start: dt.date = dt.date(2025, 1, 1), days: int = 90, lines_per_file: int = 500,
                   late_share: float = 0.03) -> DataFrame:
    """``rows`` clean delivered lines shaped like raw_sales.

    Line i belongs to file i div ``lines_per_file`` (line i mod ``lines_per_file`` + 1);
    files cycle through the ``days`` from ``start`` and then through feeds.
    Products and areas are drawn with a skew toward the first entries; a small
    share of lines carry an order date up to two weeks before the file's day.
    """
    prods = products.select("product_id", "list_price_jpy").orderBy("product_id")
    areas = geo_areas.select("geo_id").orderBy("geo_id")
    n_prod, n_geo = prods.count(), areas.count()
    prods = broadcast_if_small(_indexed(prods, "p_idx"))
    areas = broadcast_if_small(_indexed(areas, "g_idx"))
    ids = spark.range(rows)
    file_no = F.floor(F.col("id") / F.lit(lines_per_file))
    base = ids.select(
        "id",
        (F.col("id") % F.lit(lines_per_file) + 1).alias("line_no"),
        (file_no % F.lit(days)).cast("int").alias("day_idx"),
        F.floor(file_no / F.lit(days)).cast("int").alias("feed"),
        F.floor(F.pow(uniform(seed, "product", "id"), F.lit(2.0)) * F.lit(n_prod)).cast("long").alias("p_idx"),
        F.floor(F.pow(uniform(seed, "geo", "id"), F.lit(1.5)) * F.lit(n_geo)).cast("long").alias("g_idx"),
    )
    day = F.date_add(F.lit(start), F.col("day_idx"))
    late = F.when(uniform(seed, "late", "id") < F.lit(late_share),
                  F.floor(uniform(seed, "lag", "id") * F.lit(14)).cast("int") + 1).otherwise(F.lit(0))
    ymd = F.date_format(day, "yyyyMMdd")
    return base.join(prods, "p_idx").join(areas, "g_idx").select(
        F.concat(F.lit("landing/feed_"), F.lpad(F.col("feed").cast("string"), 4, "0"),
                 F.lit("/sales_"), ymd, F.lit(".csv")).alias("source_file"),
        (F.to_timestamp(day) + F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(21),
                                               F.floor(uniform(seed, "minute", "feed", "day_idx") * 180).cast("int"))
         ).alias("delivered_at"),
        F.col("line_no").cast("long").alias("line_no"),
        F.concat(F.lit("F"), F.lpad(F.col("feed").cast("string"), 4, "0"), F.lit("-"), ymd, F.lit("-"),
                 F.lpad(F.col("line_no").cast("string"), 6, "0")).alias("order_id"),
        F.date_format(F.date_sub(day, late), "yyyyMMdd").alias("order_date"),
        "geo_id", "product_id",
        (F.floor(uniform(seed, "qty", "id") * 8) + 1).cast("long").cast("string").alias("quantity"),
        F.format_string("%.1f", F.col("list_price_jpy")).alias("unit_price"),
        F.lit(None).cast("string").alias("note"),
    )


TEXT_COLUMNS = ("source_file", "order_id", "order_date", "geo_id", "product_id", "quantity", "unit_price")

# The four single defects, one per rule.
DEFECTS = {
    "neg_or_zero_qty": lambda u: {"quantity": F.concat(F.lit("-"), (F.floor(u * 4) + 1).cast("long").cast("string"))},
    "neg_or_zero_price": lambda u: {"unit_price": F.lit("0.0")},
    "missing_geo": lambda u: {"geo_id": F.lit("")},
    "bad_date": lambda u: {"order_date": F.concat(F.lit("2025"), (F.floor(u * 7) + 13).cast("int").cast("string"),
                                                  (F.floor(u * 8) + 32).cast("int").cast("string"))},
}


def inject_defects(lines: DataFrame, seed: int = 42, copy_rate: float = 0.02, defect_rate: float = 0.05) -> DataFrame:
    """Every input line once (kind original), exact copies of about ``copy_rate``
    of them (kind copy), and about ``defect_rate`` of originals plus copies again
    with exactly one rule-breaking defect (kind defect); lines come back in a
    seeded shuffled order per file.

    A defect breaks the one rule a line already breaks, if any; a line that
    already breaks two or more rules gets no defect line.  All output rows of a
    line come from two narrow ``explode`` steps over one pass of the input; the
    only shuffle is the final reordering.  A sort reads its input twice, first to
    find its ranges, so the rows are stored before it.
    """
    cells = [F.col(c) for c in TEXT_COLUMNS]
    with_copy = lines.select(*TEXT_COLUMNS, F.explode(F.array(
        F.struct(F.lit("original").alias("kind"), F.lit(True).alias("keep")),
        F.struct(F.lit("copy").alias("kind"), (uniform(seed, "copy", *cells) < F.lit(copy_rate)).alias("keep")),
    )).alias("_k")).filter(F.col("_k.keep")).select(*TEXT_COLUMNS, F.col("_k.kind").alias("kind"))
    normalised = F.struct(*[missing_to_null(F.col(c)).alias(c) for c in ("order_date", "geo_id", "quantity", "unit_price")])
    tagged = with_copy.withColumn("_n", normalised).withColumn("_reasons", reason_text(_rules_on("_n")))
    u = uniform(seed, "which", "kind", *cells)
    choice = F.when(F.col("_reasons") != "", F.col("_reasons")).otherwise(
        F.element_at(F.array(*[F.lit(r) for r in REASONS]), (F.floor(u * 4) + 1).cast("int")))
    picked = (uniform(seed, "defect", "kind", *cells) < F.lit(defect_rate)) & ~F.col("_reasons").contains(",")
    value = uniform(seed, "value", "kind", *cells)
    changed = {}
    for name, change in DEFECTS.items():
        for col, expr in change(value).items():
            changed[col] = F.when(F.col("_defect") == name, expr).otherwise(changed.get(col, F.col(col)))
    defect = F.struct(*[changed.get(c, F.col(c)).alias(c) for c in TEXT_COLUMNS], F.lit("defect").alias("kind"))
    same = F.struct(*[F.col(c) for c in TEXT_COLUMNS], F.col("kind"))
    rows = F.when(picked, F.array(same, defect)).otherwise(F.array(same))
    out = tagged.withColumn("_defect", choice).select(F.explode(rows).alias("r")).select("r.*")
    out = materialize(lines.sparkSession, out, "defect-lines")
    return out.orderBy("source_file", uniform(seed, "order", "kind", *[F.col(c) for c in TEXT_COLUMNS]))


def _rules_on(struct_col: str):
    """The line rules evaluated on a struct of normalised cells."""
    renamed = {c: F.col(f"{struct_col}.{c}") for c in ("order_date", "geo_id", "quantity", "unit_price")}
    return [
        ("bad_date", R.bad_date(renamed["order_date"])),
        ("missing_geo", R.missing_geo(renamed["geo_id"])),
        ("neg_or_zero_qty", R.not_positive_number(renamed["quantity"], fits_long)),
        ("neg_or_zero_price", R.not_positive_number(renamed["unit_price"], fits_double)),
    ]

