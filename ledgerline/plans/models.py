"""Sketch, sampling, model and forecast jobs over a folder of project tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import approx as AP
from ledgerline.operators import classify as CL
from ledgerline.operators.deliveries import unique_stored_lines
from ledgerline.operators.forecast import forecast_next_week
from ledgerline.plans.layers import clean_raw
from ledgerline.session import WorkTables, broadcast_if_small
from ledgerline.sources.tables import read_table


def _silver(spark, tables_dir):
    return clean_raw(read_table(spark, tables_dir, "raw_sales")).silver


def approx_distinct_orders_by_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = AP.approx_distinct(_silver(spark, tables_dir), "geo_id", "order_id")
    return out.select("geo_id", F.col("approx").cast("long").alias("approx_orders"))


def approx_revenue_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = broadcast_if_small(read_table(spark, tables_dir, "products").select("product_id", "category"))
    joined = _silver(spark, tables_dir).join(products, "product_id", "left")
    return AP.approx_percentiles(joined, "category", "revenue_jpy")


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AP.heavy_hitters(_silver(spark, tables_dir), "product_id")


def quarantine_review_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.02,
                             seed: int = 20250101) -> DataFrame:
    quarantine = clean_raw(read_table(spark, tables_dir, "raw_sales")).quarantine
    return AP.hash_sample(quarantine, fraction, seed, ["source_file", "line_no"])


def labelled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed raw lines with their latest usable verdict.

    The reviews are joined first (they cover a small share of the lines), so
    only matched lines are de-duplicated, never the whole raw table."""
    raw = read_table(spark, tables_dir, "raw_sales")
    verdicts = CL.latest_verdicts(read_table(spark, tables_dir, "line_reviews"))
    return unique_stored_lines(raw.join(verdicts, ["source_file", "delivered_at", "line_no"]))


def negative_quantity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    quarantine = clean_raw(read_table(spark, tables_dir, "raw_sales")).quarantine
    return quarantine.filter(F.col("quantity").startswith("-"))


def return_vs_error_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitting reads its lines several times, so the few reviewed ones are stored first."""
    work = WorkTables(spark, "reviewed")
    labelled = work.save(labelled_lines(spark, tables_dir).select(
        "source_file", "line_no", "quantity", "unit_price", "note", "verdict"), "lines")
    model = CL.fit(labelled.filter(~CL.holdout_fold(labelled)))
    work.drop(labelled)
    return CL.score(model, negative_quantity_lines(spark, tables_dir))


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_next_week(spark, _silver(spark, tables_dir))
