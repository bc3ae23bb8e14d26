"""Writing the layers: partitioned Parquet tables, staged publishes and CSV export.

Replacing data on plain Parquet is done with Spark's own overwrite modes:
a full load overwrites a whole table, an incremental load replaces only the
partitions it touched (dynamic partition overwrite) after first staging the
new rows in a separate folder, so a failure before the publish loses nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (staging only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Gather the rows of each partition in few tasks before a partitioned write, so
    that no task writes a small file into every partition; large ones are split."""
    return df.hint("rebalance", partition_col)


def overwrite_table(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Replace a whole table (used by full loads that recompute every partition)."""
    if partition_col:
        df = by_partition(df, partition_col)
    writer = df.write.mode("overwrite")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str, gathered: bool = False) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    ``gathered`` says that ``df`` is read from a table written by partition, whose
    files hold one partition each, so that its rows need no shuffle again."""
    rows = df if gathered else by_partition(df, partition_col)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def partition_folder(partition_col: str, value) -> str:
    """Folder name of one partition; rows without a value lie in Hive's default partition."""
    return f"{partition_col}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def partition_folders(spark: SparkSession, path: str) -> set:
    """Names of the partition folders of a table."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {name for name in (found.getPath().getName() for found in fs.listStatus(hpath)) if "=" in name}


def empty_partition(spark: SparkSession, schema, path: str, partition_col: str, value) -> None:
    """Make one partition empty: a processed day that now yields no rows must
    not keep rows from an earlier version."""
    cols = [f for f in schema.fields if f.name != partition_col]
    empty = spark.createDataFrame([], StructType(cols))
    empty.write.mode("overwrite").parquet(os.path.join(path, partition_folder(partition_col, value)))


def staged_replace(spark: SparkSession, df: DataFrame, path: str, partition_col: str, staging_root: str) -> set:
    """Write ``df`` to a fresh staging folder, then publish its partitions into
    ``path``.  The staging copy is removed only after the publish succeeded; if
    it does not, ``finish_publishes`` completes it from that copy.  Returns the
    folder names of the published partitions."""
    staging = os.path.join(staging_root, f"{os.path.basename(path)}-{uuid.uuid4().hex[:12]}")
    by_partition(df, partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(staging)
    published = partition_folders(spark, staging)
    if published:
        replace_partitions(spark.read.schema(df.schema).parquet(staging), path, partition_col, True)
    remove_own_folder(spark, staging)
    return published


def finish_publishes(spark: SparkSession, path: str, partition_col: str, staging_root: str) -> int:
    """Publish what an interrupted ``staged_replace`` into ``path`` left complete in staging.

    Call it before reading a table that is merged with its own rows: a publish
    that stopped half way may have removed partitions it had not yet replaced.
    A staging copy without its success marker changed nothing and is passed
    over.  Finished copies get a marker and stay for an operator to delete.
    Returns how many were published.
    """
    if not path_exists(spark, staging_root):
        return 0
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop(staging_root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [f.getPath().toString() for f in fs.listStatus(hadoop(staging_root))
             if f.getPath().getName().startswith(f"{os.path.basename(path)}-")]
    left = [f for f in found if fs.exists(hadoop(f, "_SUCCESS")) and not fs.exists(hadoop(f, "_PUBLISHED"))]
    for staging in left:
        if partition_folders(spark, staging):
            replace_partitions(read_table_dir(spark, staging), path, partition_col, True)
        fs.create(hadoop(staging, "_PUBLISHED")).close()
    return len(left)


def export_single_csv(df: DataFrame, path: str, staging: str) -> None:
    """One CSV file with a header row; ``df`` must already be in export order.

    Tasks write the sorted ranges side by side as parts under ``staging``, a new
    folder.  Only finished bytes are then copied in order into the one file, by
    the JVM and through a fixed buffer.
    """
    spark = df.sparkSession
    (df.write.mode("errorifexists").option("escape", '"').option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(staging))
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    source, target = jvm.org.apache.hadoop.fs.Path(staging), jvm.org.apache.hadoop.fs.Path(path)
    fs = source.getFileSystem(conf)
    parts = sorted(f.getPath().toString() for f in fs.listStatus(source) if f.getPath().getName().startswith("part-"))
    out = target.getFileSystem(conf).create(target, True)
    try:
        out.write(bytearray((",".join(df.columns) + "\n").encode()))
        for part in parts:
            jvm.org.apache.hadoop.io.IOUtils.copyBytes(fs.open(jvm.org.apache.hadoop.fs.Path(part)), out, conf, False)
    finally:
        out.close()
    remove_own_folder(spark, staging)


def read_table_dir(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", True).parquet(path)


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A partitioned layer; one that holds no partition yet is an empty table of ``schema``.
    Columns beyond ``schema`` are kept."""
    if not path_exists(spark, path) or not partition_folders(spark, path):
        return spark.createDataFrame([], schema)
    layer = read_table_dir(spark, path)
    known = {f.name: f.dataType for f in schema.fields}
    return layer.select(*[F.col(c).cast(known[c]).alias(c) if c in known else F.col(c) for c in layer.columns])


def date_partition_filter(col: str, values) -> F.Column:
    return F.col(col).isin(list(values))
