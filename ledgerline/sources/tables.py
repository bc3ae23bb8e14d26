"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.sinks import path_exists

# Tables a sales load reads, each stored as <folder>/<name>.parquet.
TABLES = (
    "raw_sales", "fact_sales_prior", "store_sales_legacy", "line_reviews",
    "products", "geo_areas", "trend_history",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_union(spark: SparkSession, paths, fmt: str = "parquet") -> DataFrame:
    """Every existing table among ``paths`` stacked by column name (columns a
    table lacks are null); an error when none exists."""
    found = [p for p in paths if path_exists(spark, p)]
    if not found:
        raise FileNotFoundError(f"none of {list(paths)} exists")
    frames = [spark.read.format(fmt).option("header", True).load(p) for p in found]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_csv_typed(spark: SparkSession, path: str, empty_schema: str) -> DataFrame:
    """A CSV file or glob with a header and inferred column types; an empty
    table of ``empty_schema`` when nothing matches."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    matches = fs.globStatus(hpath)
    if not matches:
        return spark.createDataFrame([], empty_schema)
    return spark.read.option("header", True).option("inferSchema", True).csv(path)
