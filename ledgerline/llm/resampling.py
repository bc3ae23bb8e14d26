"""Drawing the documents that look most like a target text collection.

A document's features are its runs of consecutive words, each counted in the
bucket of its CRC-32.  Buckets that are more frequent in the target than in the
corpus gain, a document's weight is the mean gain of its features, and Gumbel
noise turns the ranking by weight into a draw without replacement.

No feature is ever put together as text.  Each document is scanned once for the
CRCs of all its prefixes that start or end a word.  The CRC of a run of words is
then that of the prefix up to its end, cancelled by that of the prefix before
it, moved on by as many bytes as the run has (a product over GF(2)).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.ordering import running_totals
from ledgerline.llm.texts import id_and_text, map_batches, read_corpus, utf8
from ledgerline.session import WorkTables

# Words in the shortest and in the longest feature.
FEATURE_WORDS = (1, 1)
BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
# Bytes of a text that are scanned at once, so that a very long one needs no more memory.
BLOCK = 1 << 20

# ASCII letters in lower case, digits and the bytes of all other characters stay; the rest become spaces.
NORMALISED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def moved(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """CRCs after the zero bytes that ``tables`` (four of 256 entries) stand for."""
    return (tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255]
            ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24])


def zero_byte_tables(powers: int = BLOCK.bit_length() + 12) -> list[np.ndarray]:
    """Tables that move a CRC on by 1, 2, 4, ... zero bytes."""
    one = [[zlib.crc32(b"\0", b << shift) ^ zlib.crc32(b"\0") for b in range(256)] for shift in (0, 8, 16, 24)]
    return list(accumulate(range(powers - 1), lambda half, _: moved(half, half), initial=np.array(one, np.uint32)))


def cancelled(until: np.ndarray, before: np.ndarray, lengths: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """CRCs of the last ``lengths`` bytes of texts with CRCs ``until``; ``before`` are those of the rest."""
    before = before.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        due = np.flatnonzero(lengths >> power & 1)
        before[due] = moved(tables[power], before[due])
    return until ^ before


def feature_crcs(text: bytes, tables: list[np.ndarray], words: tuple[int, int] = FEATURE_WORDS) -> Iterator[np.ndarray]:
    """The CRC-32 of every run of ``words`` (least, most) consecutive words, joined by a space, block by block."""
    text, start, carried = text.translate(NORMALISED), 0, []
    while start < len(text):
        end = text.find(b" ", start + BLOCK)
        end = len(text) if end < 0 else end
        found = carried + text[start:end].split()
        pieces = [piece for word in found for piece in (word, b" ")]
        crcs = np.fromiter(accumulate(pieces, lambda crc, piece: zlib.crc32(piece, crc), initial=0), np.uint32)
        places = np.cumsum([0, *map(len, pieces)])
        for n in range(words[0], words[1] + 1):
            # Runs that end within the carried words were counted in the block before.
            first = 2 * np.arange(max(0, len(carried) - n + 1), max(0, len(found) - n + 1))
            last = first + 2 * n - 1
            yield cancelled(crcs[last], crcs[first], places[last] - places[first], tables)
        carried, start = found[max(0, len(found) - words[1] + 1):], end


def bucket_counts(docs: DataFrame, text_col: str = "text", words: tuple[int, int] = FEATURE_WORDS,
                  buckets: int = BUCKETS) -> DataFrame:
    """(bucket, features) over all texts; a task sends one row for each bucket it met."""
    tables = zero_byte_tables()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                for crcs in feature_crcs(text, tables, words):
                    total += np.bincount(crcs % buckets, minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(total[met])], ["bucket", "features"])

    counted = docs.select(docs[text_col].alias("text")).mapInArrow(count, "bucket long, features long")
    return counted.groupBy("bucket").agg(F.sum("features").alias("features"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Gain of each bucket in thousandths: the log of its share in the target over that in the
    corpus, each count raised by one.  Only one number for each bucket comes to the driver."""
    here, there = (dict(counts.collect()) for counts in (corpus, target))
    all_here, all_there = sum(here.values()), sum(there.values())
    return np.array([math.floor(1000 * math.log((there.get(b, 0) + 1) * (all_here + buckets)
                                                / ((here.get(b, 0) + 1) * (all_there + buckets))))
                     for b in range(buckets)], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                     words: tuple[int, int] = FEATURE_WORDS) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for every row; a text without features weighs 0."""
    tables = zero_byte_tables()

    def weigh(text: bytes) -> tuple[int, int, int]:
        features = total = 0
        for crcs in feature_crcs(text, tables, words):
            features += len(crcs)
            total += int(gains[crcs % len(gains)].sum())
        return len(text.translate(NORMALISED).split()) if words != (1, 1) else features, features, total // max(1, features)

    def rows(batch: pa.RecordBatch) -> dict:
        found = [weigh(text) for text in utf8(batch.column(1))]
        return {"doc_id": batch.column(0)} | dict(zip(("n_words", "n_features", "weight"), zip(*found)))

    docs = id_and_text(docs, id_col, text_col)
    return map_batches(docs, rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                   "n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Noise in thousandths that depends only on the seed and the id; a null id counts as empty text."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def importance_ranking(docs: DataFrame, target: DataFrame, work: WorkTables, id_col: str = "doc_id",
                       text_col: str = "text", words: tuple[int, int] = FEATURE_WORDS, buckets: int = BUCKETS,
                       least_words: int = LEAST_WORDS, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred
    (rounded down) with the highest scores are drawn and ranked from 1, ties to
    the smaller id; the others have no rank.  Null texts are empty, an empty
    target gives every feature a low gain, repeated rows each count and are
    ranked one after the other, a null id comes last among ties.  Other columns
    are ignored, whatever their names.
    """
    gains = bucket_gains(*[work.save(bucket_counts(texts, text_col, words, buckets), "buckets")
                           for texts in (docs, target)], buckets)
    weights = document_weights(docs, gains, id_col, text_col, words)
    scored = work.save(weights.select(
        "doc_id", "n_features", "weight", (F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score"),
        (F.col("n_words") >= least_words).cast("long").alias("eligible")), "scored")
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id"), F.col("weight")]
    placed = running_totals(scored, order, {"better": "eligible"}, work)
    drawn = scored.agg(F.expr(f"coalesce(sum(eligible), 0) * {int(percent)} div 100").alias("drawn"))
    rank = F.when((F.col("eligible") == 1) & (F.col("better") < F.col("drawn")), F.col("better") + 1)
    return placed.crossJoin(F.broadcast(drawn)).select("doc_id", "n_features", "weight", "score",
                                                       rank.cast("long").alias("rank"))


def resampled_documents(docs: DataFrame, target: DataFrame, work: WorkTables, **settings) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; rows that share a drawn id stay together."""
    drawn = importance_ranking(docs, target, work, **settings).filter("rank is not null").select("doc_id").distinct()
    return docs.join(work.save(drawn, "drawn"), "doc_id", "left_semi").select(*docs.columns)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all documents by likeness to the benchmark texts and draw a tenth of those long enough."""
    work = WorkTables(spark, "resampling")
    return work.finish(importance_ranking(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"), work))
