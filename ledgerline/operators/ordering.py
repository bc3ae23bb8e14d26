"""Running totals over a globally sorted table, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import WorkTables


def running_totals(df: DataFrame, order: list[Column], totals: dict[str, str], work: WorkTables) -> DataFrame:
    """``df`` with one column for each entry of ``totals`` (new name: summed column):
    the exact sum over all rows sorted earlier.

    Rows are dealt into sorted ranges, each range sums its own rows, and the
    sums of the earlier ranges (one row for each range) are added.  Rows that
    are equal in ``order`` count one after the other.
    """
    ranges = work.save(df.repartitionByRange(*order).withColumn("sorted_range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("sorted_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("sorted_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0)
    starts = ranges.groupBy("sorted_range").agg(*[F.sum(value).alias(name) for name, value in totals.items()])
    starts = starts.select("sorted_range", *[F.coalesce(F.sum(name).over(earlier), none).alias(f"{name}_start")
                                             for name in totals])
    summed = ranges.select("*", *[F.coalesce(F.sum(value).over(inside), none).alias(name)
                                  for name, value in totals.items()])
    return summed.join(F.broadcast(starts), "sorted_range").select(
        *df.columns, *[(F.col(name) + F.col(f"{name}_start")).alias(name) for name in totals])
