"""Gold jobs over a folder of project tables: upsert, audit, keys and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import parse_date8
from ledgerline.operators import keys as K
from ledgerline.operators import merge as M
from ledgerline.operators import reports as R
from ledgerline.operators.ordering import running_totals
from ledgerline.plans.layers import Layers, build_layers, clean_raw, report_over_layers
from ledgerline.session import WorkTables
from ledgerline.sources.tables import read_table


def layers_of(spark: SparkSession, tables_dir: str, shared: bool = False) -> Layers:
    """The load's layers; ``shared`` writes the tagged lines once for jobs that
    read several layers."""
    return build_layers(read_table(spark, tables_dir, "raw_sales"), read_table(spark, tables_dir, "fact_sales_prior"),
                        spark if shared else None)


def gold_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers_of(spark, tables_dir).gold


def returns_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.returns_of(clean_raw(read_table(spark, tables_dir, "raw_sales")).quarantine)


def last_row_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.last_row_per_key(clean_raw(read_table(spark, tables_dir, "raw_sales")).silver)


def gold_merge_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = layers_of(spark, tables_dir)
    return M.merge_audit(layers.prior, layers.silver)


def touched_gold_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_over_layers(spark, tables_dir, lambda layers: M.touched_dates(layers.prior, layers.silver, layers.gold))


def composite_key_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    prior = read_table(spark, tables_dir, "fact_sales_prior")
    return prior.select(*M.GOLD_KEY, "order_id", K.composite_key_text(M.GOLD_KEY).alias("nk"))


def natural_key_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved natural key of each table a load reads (schema only, no scan)."""
    rows = []
    for name in ("fact_sales_prior", "store_sales_legacy", "raw_sales"):
        cols = read_table(spark, tables_dir, name).columns
        rows.append((name, K.resolve_natural_key(cols) or []))
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("key_columns", T.ArrayType(T.StringType(), False), False),
    ])
    return spark.createDataFrame(rows, schema)


def keep_last_per_key(df: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """The row with the greatest ``order_col`` per key (nulls equal), whole."""
    rest = [c for c in df.columns if c not in key and c != order_col]
    best = df.groupBy(*key).agg(F.max(F.struct(order_col, *rest)).alias("_w"))
    return best.select(*key, *[F.col(f"_w.{c}").alias(c) for c in rest], F.col(f"_w.{order_col}").alias(order_col))


def upsert_by_resolved_key(feed: DataFrame, order_col: str) -> DataFrame:
    """Resolve the key and revenue inputs by name, then keep the last line per key.
    Errors before anything is computed when either cannot be resolved."""
    key = K.require_natural_key(feed)
    with_rev = feed.withColumn("revenue_jpy", K.revenue_column(feed).cast("double"))
    return keep_last_per_key(with_rev, key, order_col)


def legacy_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "store_sales_legacy")
    out = upsert_by_resolved_key(feed, "line_id")
    return out.select("yyyymmdd", "store_id", "product_id", "units", "price", "revenue_jpy", "line_id")


# Date-like columns written as YYYYMMDD text when they are text.
EIGHT_DIGIT_COLUMNS = ("date_id", "updated_at", "processed_at", "yyyymmdd")


def date_sort_key(df: DataFrame, col: str):
    """A sortable timestamp for a date-like column, null when unparseable.

    Dates and timestamps sort as they are; numbers in a column named ``ts``
    are epoch milliseconds when the column's maximum exceeds 1e12, else epoch
    seconds; YYYYMMDD-style columns parse strictly; other text goes through
    strict YYYYMMDD first and then Spark's default timestamp parsing.
    """
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return c.cast("timestamp")
    if isinstance(dtype, T.NumericType):
        if col.lower() == "ts":
            top = df.agg(F.max(c)).first()[0]  # one number
            millis = top is not None and top > 1e12
            return F.timestamp_millis(c.cast("long")) if millis else F.timestamp_seconds(c.cast("long"))
        return parse_date8(c.cast("string")).cast("timestamp")
    strict = parse_date8(c.cast("string")).cast("timestamp")
    if col.lower() in EIGHT_DIGIT_COLUMNS:
        return strict
    return F.coalesce(strict, F.try_to_timestamp(c.cast("string")))


def sort_by_first_date(df: DataFrame, tie_columns: list[str]) -> DataFrame:
    """All rows in order of the first date-like column (unparseable last), then
    ``tie_columns``, numbered 1.. as ``position``.

    Rows are dealt into sorted ranges and numbered by the sizes of the ranges
    before theirs, so no step gathers the table in one task.
    """
    date_col = K.first_present(df.columns, K.SORT_DATE_CANDIDATES)
    order = []
    if date_col is not None:
        order.append(date_sort_key(df, date_col).asc_nulls_last())
    order += [F.col(c).asc_nulls_last() for c in tie_columns]
    numbered = running_totals(df.withColumn("_one", F.lit(1)), order, {"_before": "_one"}, WorkTables(df.sparkSession, "date-sort"))
    return numbered.select((F.col("_before") + 1).alias("position"), *df.columns).orderBy("position")


def gold_date_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "store_sales_legacy")
    key = K.require_natural_key(feed)
    out = sort_by_first_date(feed, [*key, "line_id"])
    return out.select("position", "line_id", "yyyymmdd", "store_id", "product_id", "units", "price")


def gold_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.gold_preview(layers_of(spark, tables_dir).gold)


def top_geo_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_geo_revenue(layers_of(spark, tables_dir).gold)


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_revenue(layers_of(spark, tables_dir).gold)


def overall_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_over_layers(spark, tables_dir, lambda layers: R.overall_metrics(layers.gold, layers.quarantine))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_products(layers_of(spark, tables_dir).gold)


def geo_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.geo_performance(layers_of(spark, tables_dir).gold)


def issues_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.issues_by_product(layers_of(spark, tables_dir).quarantine)


def returns_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.returns_count(returns_extract(spark, tables_dir))


def top_returned_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_returned_products(returns_extract(spark, tables_dir))
