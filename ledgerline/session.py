"""Session-level helpers: the shared work folder, intermediate tables and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest size in bytes of a join side that is sent to every executor.  Larger
# sides are joined with a shuffle, whose skewed partitions AQE splits.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Rows that go to a Python worker at once while an intermediate table is
# written, so that a batch of long texts still fits in its memory.
ARROW_BATCH_ROWS = 1000


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop path object of ``path`` and its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def require_shared(master: str, scheme: str) -> None:
    """Refuse a work folder on one machine's disk unless the session runs on that machine alone."""
    if scheme == "file" and not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors reach")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    When the session names none, Hadoop's own temporary folder on the session's
    default file system is registered as the checkpoint folder.  On a cluster that
    must not be a disk of the driver's machine.
    """
    context = spark.sparkContext
    path = context.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not path:
            tmp = context._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
            hpath, fs = hadoop_path(spark, f"{tmp}/checkpoints")
            require_shared(context.master, fs.getUri().getScheme())
            context.setCheckpointDir(fs.makeQualified(hpath).toString())
        else:
            context.setCheckpointDir(path)
    return path or context.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job's outputs."""
    return f"{shared_dir(spark).rstrip('/')}/ledgerline/{label}-{uuid.uuid4().hex[:12]}"


class WorkTables:
    """Intermediate tables of one job, in a folder of its own under the shared folder.

    A saved table cuts the lineage: a lost executor rereads files instead of
    repeating the plan.  ``drop`` removes tables once nothing reads them; only
    folders that this object made are ever removed.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_run_dir(spark, label)
        self.paths: dict[int, tuple[DataFrame, str]] = {}

    def save(self, df: DataFrame, name: str, batch_rows: int = ARROW_BATCH_ROWS) -> DataFrame:
        """Write ``df`` as a new table and read it back; Python workers get ``batch_rows`` rows at once."""
        path = f"{self.root}/{name}-{len(self.paths)}-{uuid.uuid4().hex[:6]}"
        key = "spark.sql.execution.arrow.maxRecordsPerBatch"
        before = self.spark.conf.get(key)
        self.spark.conf.set(key, str(batch_rows))
        try:
            df.write.mode("errorifexists").parquet(path)
        finally:
            self.spark.conf.set(key, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = (table, path)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``save`` returned; nothing may read them afterwards."""
        for table in tables:
            _, path = self.paths.pop(id(table))
            hpath, fs = hadoop_path(self.spark, path)
            fs.delete(hpath, True)

    def finish(self, result: DataFrame, name: str = "result") -> DataFrame:
        """Save ``result`` and remove every other table of the job."""
        kept = self.save(result, name)
        self.drop(*[table for table, _ in self.paths.values() if table is not kept])
        return kept


def materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh table in the shared folder and read it back.

    Used where several branches of one job consume the same intermediate
    result: they then read the written table instead of each recomputing it,
    and the lineage is cut, so a lost executor does not replay the whole plan.
    """
    return WorkTables(spark, label).save(df, "table")


def table_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads."""
    uri = df.sparkSession.sparkContext._jvm.java.net.URI  # Spark names the files by their encoded addresses
    return sum(fs.getFileStatus(hpath).getLen() for hpath, fs in
               (hadoop_path(df.sparkSession, uri(path)) for path in df.inputFiles()))


def dealt_by(df: DataFrame, keys: Sequence[str], task_bytes: int) -> DataFrame:
    """``df`` shuffled so that rows with equal ``keys`` meet, and a task gets about ``task_bytes`` of the stored input.

    ``spark.sql.shuffle.partitions`` is the most partitions there are.  Left to itself,
    Spark joins them until each holds 64 MB of packed rows, which is much more
    in memory; only inputs too small for that are left to it.
    """
    spark = df.sparkSession
    parts = min(-(-table_bytes(df) // task_bytes), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, *keys) if parts >= spark.sparkContext.defaultParallelism else df.repartition(*keys)


def broadcast_saved(table: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """A saved table, marked for broadcast if its files are small enough."""
    return F.broadcast(table) if table_bytes(table) <= max_bytes else table


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its written size in bytes.

    The side is written once to the shared folder, so the check and the join
    read the same rows and nothing stays cached; beyond the bound the caller's
    join shuffles instead.
    """
    small = materialize(df.sparkSession, df, "join-side")
    return F.broadcast(small) if table_bytes(small) <= max_bytes else small
