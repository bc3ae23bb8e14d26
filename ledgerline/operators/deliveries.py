"""Delivered file versions: which lines make up the current content of a file.

raw_sales holds every line of every delivered file version.  A file is a
``source_file`` whose base name is ``sales_YYYYMMDD.csv``; a later
``delivered_at`` is a corrected re-delivery of the whole file, and the same
stored line (file, delivery, line number) may appear twice after a replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.files import file_day, is_daily_file
from ledgerline.session import broadcast_if_small

LINE_KEY = ("source_file", "delivered_at", "line_no")


def daily_file_lines(raw: DataFrame) -> DataFrame:
    """Lines of accepted daily files only (other landed names are skipped)."""
    return raw.filter(is_daily_file(F.col("source_file")))


def file_versions(lines: DataFrame) -> DataFrame:
    """One row per file: number of distinct deliveries and the latest one.

    A partial aggregate, so only one row per file and map task crosses the network.
    """
    return lines.groupBy("source_file").agg(
        F.count_distinct("delivered_at").alias("versions"),
        F.max("delivered_at").alias("latest_at"),
    )


def latest_version_lines(lines: DataFrame) -> DataFrame:
    """The lines of each file's latest delivery.

    The per-file table is small (one row per file) and is broadcast once its
    row count is checked, so the line table itself is never shuffled here.
    """
    latest = broadcast_if_small(
        lines.groupBy("source_file").agg(F.max("delivered_at").alias("delivered_at"))
    )
    return lines.join(latest, ["source_file", "delivered_at"], "left_semi")


def unique_stored_lines(lines: DataFrame) -> DataFrame:
    """Each stored line once: replays of a (file, delivery, line) are copies."""
    return lines.dropDuplicates(list(LINE_KEY))


def current_lines(raw: DataFrame) -> DataFrame:
    """Accepted files, latest delivery each; replays not yet removed."""
    return latest_version_lines(daily_file_lines(raw))


def with_file_day(df: DataFrame, name: str = "file_day") -> DataFrame:
    return df.withColumn(name, file_day(F.col("source_file")))
