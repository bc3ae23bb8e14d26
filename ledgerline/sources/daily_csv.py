"""Reading a landing folder of daily sales CSV files into raw-line form.

Each file is matched to columns by its own header (files may reorder columns
or carry extras), every cell stays text, and each record gets its 1-based
position in the file.  The result has the raw_sales shape: source_file,
delivered_at (the file's modification time), line_no and the text cells.

A file is read whole by one task, since a quoted cell may hold line breaks and
only the text before a line tells whether it starts a record.  Files are read
side by side; one of them must fit in a task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.cells import EXPECTED_COLUMNS, FURTHER_CELLS
from ledgerline.functions.files import DAILY_FILE_PATTERN
from ledgerline.sources.csv_text import cell_of, csv_records, sales_lines


def landed_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """The files under ``folder``: file_path, landed_at and content, their whole text."""
    text = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).text(folder, wholetext=True)
    return text.select(F.regexp_replace(F.col("_metadata.file_path"), r"^file:(//)?", "").alias("file_path"),
                       F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("content"))


def read_daily_csv(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Accepted daily files (``sales_YYYYMMDD.csv``) under ``folder`` as raw lines.

    A cell missing from a short record is null and blank lines are skipped.
    Further columns are kept beside the expected ones, by name; of names that
    differ only in case the first in text order is kept.  ``absent_columns``
    names the expected columns that a line's file lacks.
    """
    records = csv_records(landed_files(spark, folder, glob).filter(F.col("file_path").rlike(DAILY_FILE_PATTERN)))
    names = [r[0] for r in records.filter("line_no = 0").select(F.explode("header")).distinct().collect() if r[0]]  # bounded by header widths
    further = {name.lower(): name for name in sorted(names, reverse=True) if name.lower() not in EXPECTED_COLUMNS}
    return sales_lines(records, [cell_of(name).alias(name) for name in sorted(further.values())]).drop(FURTHER_CELLS)
