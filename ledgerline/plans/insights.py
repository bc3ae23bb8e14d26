"""Analytics, delivery and monitoring jobs over a folder of project tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.cells import missing_to_null
from ledgerline.functions.dates import jst_date
from ledgerline.functions.files import feed_of, file_day
from ledgerline.operators import analytics as A
from ledgerline.operators import monitor as MON
from ledgerline.operators.clean import clean_lines, quarantine_from_tagged, silver_from_tagged, valid_lines
from ledgerline.operators.deliveries import current_lines, daily_file_lines, unique_stored_lines
from ledgerline.plans.cleaning import layer_line_counts, order_id_losers
from ledgerline.plans.layers import ReportLayers, clean_raw, report_over_layers
from ledgerline.session import broadcast_if_small, new_run_dir
from ledgerline.sources.sinks import path_exists
from ledgerline.sources.tables import read_table


def _silver(spark, tables_dir):
    return clean_raw(read_table(spark, tables_dir, "raw_sales")).silver


def silver_revenue_by_geo_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.revenue_by_geo_day(_silver(spark, tables_dir))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.late_rows(_silver(spark, tables_dir))


def reason_breakdown_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.reasons_by_day(clean_raw(read_table(spark, tables_dir, "raw_sales")).quarantine)


def rolling_7day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rolling_revenue(_silver(spark, tables_dir), 7)


def cumulative_revenue_by_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.month_to_date_revenue(_silver(spark, tables_dir))


def top_products_per_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_products_per_geo(_silver(spark, tables_dir))


def order_id_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.order_id_reuse(_silver(spark, tables_dir))


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.category_revenue(_silver(spark, tables_dir), read_table(spark, tables_dir, "products"))


def area_group_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.area_group_revenue(_silver(spark, tables_dir), read_table(spark, tables_dir, "geo_areas"))


def quarantine_rate_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_over_layers(spark, tables_dir, rates_by_feed)


def rates_by_feed(layers: ReportLayers) -> DataFrame:
    """Files, good and bad lines and the quarantine rate of each feed."""
    per_file = layer_line_counts(layers.silver, layers.quarantine)
    files = layers.lines.select("source_file").distinct()
    per_file = files.join(per_file, "source_file", "left").select(
        "source_file", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("bad", F.lit(0)).alias("bad"))
    per_feed = per_file.groupBy(feed_of(F.col("source_file")).alias("feed")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("good").cast("long").alias("good"), F.sum("bad").cast("long").alias("bad"))
    total = F.col("good") + F.col("bad")
    return per_feed.select("feed", "files", "good", "bad", F.when(total > 0, F.col("bad") / total).alias("rate"))


def duplicate_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    before = current_lines(read_table(spark, tables_dir, "raw_sales")).groupBy("source_file").agg(
        F.count_distinct("line_no").alias("lines"))
    return report_over_layers(spark, tables_dir, lambda layers: duplicate_shares(before, layers))


def duplicate_shares(before: DataFrame, layers: ReportLayers) -> DataFrame:
    """Per file, its exact copies and repeated order ids as a share of the delivered lines, counted in ``before``."""
    kept = layers.lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines_kept"))
    losers = order_id_losers(valid_lines(layers.lines), layers.work)
    repeats = losers.groupBy("source_file").agg(F.count(F.lit(1)).alias("id_repeats"))
    out = before.join(kept, "source_file").join(repeats, "source_file", "left")
    copies = F.col("lines") - F.col("lines_kept")
    reps = F.coalesce(F.col("id_repeats"), F.lit(0)).cast("long")
    return out.select("source_file", "lines", copies.alias("copies"), reps.alias("id_repeats"),
                      ((copies + reps) / F.col("lines")).alias("dup_share"))


def jst_delivery_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = daily_file_lines(read_table(spark, tables_dir, "raw_sales"))
    per_version = lines.groupBy("source_file", "delivered_at").agg(F.count_distinct("line_no").alias("lines"))
    fday = file_day(F.col("source_file"))
    jday = jst_date(F.col("delivered_at"))
    return per_version.select(
        "source_file", "delivered_at", fday.alias("file_day"), jday.alias("jst_day"),
        F.datediff(jday, fday).cast("int").alias("days_late"), "lines",
    )


def redelivered_versions(lines: DataFrame) -> DataFrame:
    """(source_file, delivered_at, version_rank) for files delivered two or more
    times; rank 1 is the latest.  One row per version, a small table."""
    versions = lines.select("source_file", "delivered_at").distinct()
    w = Window.partitionBy("source_file").orderBy(F.col("delivered_at").desc())
    ranked = versions.select("source_file", "delivered_at", F.row_number().over(w).alias("version_rank"),
                             F.count(F.lit(1)).over(Window.partitionBy("source_file")).alias("versions"))
    return ranked.filter(F.col("versions") >= 2)


def redelivery_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = daily_file_lines(read_table(spark, tables_dir, "raw_sales"))
    versions = broadcast_if_small(redelivered_versions(lines).filter(F.col("version_rank") <= 2))
    tagged = unique_stored_lines(lines).join(versions, ["source_file", "delivered_at"])
    cells = ["order_id", "order_date", "geo_id", "product_id", "quantity", "unit_price", "note"]
    content = F.struct(*[missing_to_null(F.col(c)).alias(c) for c in cells])
    per_line = tagged.groupBy("source_file", "line_no").agg(
        F.max(F.when(F.col("version_rank") == 1, F.struct(F.lit(1).alias("here"), content.alias("c")))).alias("last"),
        F.max(F.when(F.col("version_rank") == 2, F.struct(F.lit(1).alias("here"), content.alias("c")))).alias("prev"),
    )
    in_last, in_prev = F.col("last").isNotNull(), F.col("prev").isNotNull()
    return per_line.groupBy("source_file").agg(
        F.count_if(in_prev).alias("lines_prev"),
        F.count_if(in_last).alias("lines_last"),
        F.count_if(in_last & in_prev & ~F.col("last.c").eqNullSafe(F.col("prev.c"))).alias("changed"),
        F.count_if(in_last & ~in_prev).alias("added"),
        F.count_if(in_prev & ~in_last).alias("removed"),
    )


def layer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_over_layers(spark, tables_dir, lambda layers: MON.layer_metrics(
        layers.silver, layers.quarantine, layers.gold, layers.returns))


def default_run_date(raw: DataFrame) -> dt.date:
    """The night after the last delivered file day closes: the latest file day."""
    row = daily_file_lines(raw).agg(F.max(file_day(F.col("source_file"))).alias("d")).first()
    return row["d"] or dt.date.today()


def trend_snapshot(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    run_date = run_date or default_run_date(read_table(spark, tables_dir, "raw_sales"))
    return report_over_layers(spark, tables_dir, lambda layers: MON.trend_snapshot(layers.gold, layers.quarantine, run_date))


def trend_update(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None,
                 trend_path: str | None = None) -> DataFrame:
    """Append tonight's snapshot to the stored trend table, which starts as a copy of the
    history where ``trend_path`` holds none yet; returns the table."""
    trend_path = trend_path or f"{new_run_dir(spark, 'trend')}/trend_history"
    if not path_exists(spark, trend_path):
        read_table(spark, tables_dir, "trend_history").select(*MON.TREND_COLUMNS).write.parquet(trend_path)
    return MON.append_trend(spark, trend_snapshot(spark, tables_dir, run_date), trend_path)


def trend_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MON.trend_deltas(read_table(spark, tables_dir, "trend_history"))


def daily_quarantine_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_over_layers(spark, tables_dir, lambda layers: MON.daily_quarantine_rate(layers.silver, layers.quarantine))


def quarantine_rate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_over_layers(spark, tables_dir, lambda layers: MON.rate_anomalies(layers.silver, layers.quarantine))


def trend_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps = report_over_layers(spark, tables_dir, lambda layers: MON.backfilled_snapshots(
        layers.prior, layers.silver, layers.quarantine))
    return MON.append_if_absent(read_table(spark, tables_dir, "trend_history"), snaps)


def off_catalog_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.off_catalog_sales(_silver(spark, tables_dir), read_table(spark, tables_dir, "products"))


def price_vs_list_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.price_vs_list(_silver(spark, tables_dir), read_table(spark, tables_dir, "products"))


def area_before_opening(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.area_before_opening(_silver(spark, tables_dir), read_table(spark, tables_dir, "geo_areas"))
