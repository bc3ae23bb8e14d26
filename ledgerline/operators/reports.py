"""Dashboard reports over gold, quarantine and returns.

Null group keys form their own group.  Ties are broken by the group key
ascending (nulls last) so that top-k results are deterministic; top-k runs as
Spark's TakeOrderedAndProject (a bounded heap per task), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import round_half_up
from ledgerline.operators.merge import GOLD_KEY


def gold_preview(gold: DataFrame, n: int = 5) -> DataFrame:
    return gold.orderBy(*[F.col(c).asc_nulls_last() for c in GOLD_KEY]).limit(n)


def top_geo_revenue(gold: DataFrame, n: int = 5) -> DataFrame:
    return (
        gold.groupBy("geo_id").agg(F.sum("revenue_jpy").alias("rev_jpy"))
        .orderBy(F.col("rev_jpy").desc_nulls_last(), F.col("geo_id").asc_nulls_last())
        .limit(n)
    )


def daily_revenue(gold: DataFrame, n: int = 10) -> DataFrame:
    """Revenue of the earliest ``n`` order dates, each as a midnight timestamp."""
    return (
        gold.filter(F.col("order_date").isNotNull())
        .groupBy("order_date").agg(F.sum("revenue_jpy").alias("rev_jpy"))
        .orderBy("order_date").limit(n)
        .select(F.col("order_date").cast("timestamp_ntz").alias("date"), "rev_jpy")
    )


def overall_metrics(gold_rows: DataFrame, quarantine_rows: DataFrame) -> DataFrame:
    """Gold and quarantine counts and the gold-basis pass rate (null when both are 0)."""
    g = gold_rows.agg(F.count(F.lit(1)).alias("total_gold_records"))
    q = quarantine_rows.agg(F.count(F.lit(1)).alias("quarantined_records"))
    total = F.col("total_gold_records") + F.col("quarantined_records")
    rate = F.when(total > 0, round_half_up(F.col("total_gold_records") * F.lit(100.0) / total, 2))
    return g.crossJoin(q).select("total_gold_records", "quarantined_records", rate.alias("pass_rate_pct"))


def top_products(gold: DataFrame, n: int = 5) -> DataFrame:
    return (
        gold.groupBy("product_id").agg(
            F.sum("revenue_jpy").alias("total_revenue"),
            F.count(F.lit(1)).alias("order_count"),
            round_half_up(F.avg("revenue_jpy"), 2).alias("avg_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last())
        .limit(n)
    )


def geo_performance(gold: DataFrame) -> DataFrame:
    return (
        gold.groupBy("geo_id").agg(
            F.count_distinct("order_date").alias("active_days"),
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("revenue_jpy").alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("geo_id").asc_nulls_last())
    )


def issues_by_product(quarantine: DataFrame) -> DataFrame:
    """Rejected lines per delivered product code with the distinct whole reason strings."""
    return quarantine.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("issue_count"),
        F.array_join(F.sort_array(F.collect_set("_bad_reason")), ", ").alias("issue_types"),
    )


def returns_of(quarantine: DataFrame) -> DataFrame:
    """Potential returns: quarantined lines with a quantity defect among their reasons."""
    return quarantine.filter(F.col("_bad_reason").contains("neg_or_zero_qty"))


def returns_count(returns: DataFrame) -> DataFrame:
    return returns.agg(F.count(F.lit(1)).alias("returns_rows"))


def top_returned_products(returns: DataFrame, n: int = 3) -> DataFrame:
    return (
        returns.filter(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("return_rows"))
        .orderBy(F.col("return_rows").desc(), F.col("product_id").asc())
        .limit(n)
    )
