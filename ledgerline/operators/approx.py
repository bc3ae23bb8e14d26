"""Approximate aggregates for dashboards at scale, and reproducible sampling.

All are mergeable one-pass summaries, so Spark computes them map-side and
only small sketches cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error; small
# groups stay in the sketch's exact list/set mode.
HLL_LG_K = 14


def approx_distinct(df: DataFrame, group: str, col: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null values of ``col`` per ``group`` (null group included)."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))
    return df.groupBy(group).agg(F.coalesce(estimate, F.lit(0)).alias("approx"))


def approx_percentiles(df: DataFrame, group: str, col: str, probs=(0.5, 0.9, 0.99),
                       accuracy: int = 10_000) -> DataFrame:
    """Rows and approximate percentiles per group; each value is a real value of
    the group whose rank is within lines/accuracy of the exact rank."""
    pct = F.percentile_approx(F.col(col), list(probs), accuracy)
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("lines"), pct.alias("_p"))
    return out.select(group, "lines", *[F.col("_p")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)])


def heavy_hitters(df: DataFrame, col: str, share: float = 0.005) -> DataFrame:
    """Items of ``col`` (null is an item) on more than ``share`` of all rows, with their counts.

    Counts are combined before the shuffle, so a very common item costs one row a task.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("est_lines"))
    rows = counts.agg(F.sum("est_lines").alias("all_lines"))
    return counts.crossJoin(F.broadcast(rows)).filter(F.col("est_lines") > share * F.col("all_lines")).select(col, "est_lines")


def hash_sample(df: DataFrame, fraction: float, seed: int, key_cols) -> DataFrame:
    """Each row kept independently with probability ``fraction``, decided by a
    seeded hash of its key, so the same seed gives the same rows whatever the
    partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    u = F.pmod(h, F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.filter(u < F.lit(fraction))
