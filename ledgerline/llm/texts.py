"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import ledgerline.llm

# Functions of this package travel to the Python workers with each task, so the
# executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(ledgerline.llm)

# A word is a run of characters other than the six ASCII white-space ones.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, under fixed names; null texts are empty."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; null texts are empty."""
    return pc.fill_null(column, "").cast(pa.binary()).to_pylist()


def map_batches(df: DataFrame, rows: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``rows`` to every Arrow batch; it returns the output columns by name."""
    empty = df.sparkSession.createDataFrame([], schema)
    target = pa.schema([(f.name, _arrow(f.dataType)) for f in empty.schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = rows(batch)
                yield pa.RecordBatch.from_arrays(
                    [_array(out[f.name], f.type) for f in target], schema=target)

    return df.mapInArrow(run, empty.schema)


def _arrow(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def _array(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
