"""Removing passages that an earlier document already has.

A window is a run of ``WINDOW`` words.  Every word covered by a window that also
stands in a document with a smaller id is removed.

1. Each document publishes few of its phrases: of every 32 neighbouring phrases
   of 19 words the one with the smallest hash.  Equal windows choose equal
   phrases, so a repeated window always has a phrase that recurs.
2. Phrases that several documents publish are confirmed as recurring.
3. The documents that hold them are streamed through Aho-Corasick automata over
   word codes, one compiled for each shard of documents from its own recurring
   phrases, which locate every occurrence.
4. The windows around the occurrences are compared by 64-bit hashes across all
   documents; the first document of each window keeps it.

Documents that repeat a whole earlier document are settled by the digest of their
words and take no part in steps 2 to 4.
"""

from __future__ import annotations

import hashlib
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.texts import map_batches, read_corpus, utf8
from ledgerline.session import WorkTables

WINDOW = 50
# Neighbouring phrases of which one is published: a power of two, for the sliding minimum.
NEIGHBOURS = 32
PHRASE = WINDOW - NEIGHBOURS + 1
FACTOR = 0x9E3779B97F4A7C15
WORD_AND_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` neighbouring words, from one running sum.

    The sum weighs word t by FACTOR to the power t; a run's share is brought to
    the same weight wherever it stands by the inverse power.
    """
    n = len(hashes)
    if n < length:
        return np.zeros(0, np.uint64)
    powers = np.full(n + 1, FACTOR, np.uint64)
    inverse = np.full(n + 1, pow(FACTOR, -1, 2 ** 64), np.uint64)
    powers[0] = inverse[0] = 1
    powers, inverse = np.cumprod(powers, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:n], dtype=np.uint64)])
    run = (sums[length:] - sums[:-length]) * inverse[:n - length + 1]
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (29, 0xC4CEB9FE1A85EC53)):
        run = (run ^ (run >> np.uint64(shift))) * np.uint64(factor)
    return run ^ (run >> np.uint64(32))


def window_phrases(phrases: np.ndarray) -> np.ndarray:
    """For every window the smallest hash among its phrases: a sliding minimum by doubling."""
    width = 1
    while width < NEIGHBOURS:
        phrases = np.minimum(phrases[:-width], phrases[width:])
        width *= 2
    return phrases


def _outline_rows(batch: pa.RecordBatch) -> dict:
    out = {"doc_id": batch.column(0), "text_key": batch.column(1), "n_words": [], "words_sha256": [], "phrases": []}
    for text in utf8(batch.column(2)):
        words = text.split()
        out["n_words"].append(len(words))
        out["words_sha256"].append(hashlib.sha256(b" ".join(words)).hexdigest())
        phrases = run_hashes(word_hashes(words), PHRASE) if len(words) >= WINDOW else np.zeros(0, np.uint64)
        out["phrases"].append(np.unique(window_phrases(phrases)).view(np.int64) if len(phrases) else phrases.view(np.int64))
    return out


def _located(codes: list[str], phrases: list[list[str]]) -> list[np.ndarray]:
    """Where any phrase of the shard starts, for each of its documents."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in {p for own in phrases for p in own}:
        automaton.add_word(phrase)
    if not len(automaton):
        return [np.zeros(0, np.int64) for _ in codes]
    automaton.make_automaton()
    return [np.fromiter((end - PHRASE + 1 for end, _ in automaton.iter(text)), np.int64) for text in codes]


def _window_rows(batch: pa.RecordBatch) -> dict:
    """Hashes and starts of the windows around recurring phrases, for one shard of documents."""
    known = batch.column(3)
    hashes = [word_hashes(t.split()) for t in utf8(batch.column(2))]
    runs = [run_hashes(h, PHRASE) for h in hashes]
    codes, phrases = [], []
    for i, (own, run) in enumerate(zip(hashes, runs)):
        code = (own % np.uint64(0x100000) + np.uint64(0x10000)).astype("<u4").tobytes().decode("utf-32-le")
        recurring = np.asarray(known[i].values).view(np.uint64)
        codes.append(code)
        phrases.append([code[p:p + PHRASE] for p in np.flatnonzero(np.isin(run, recurring))])
    starts, windows = [], []
    for own, run, found in zip(hashes, runs, _located(codes, phrases)):
        start = np.flatnonzero(np.isin(window_phrases(run), run[found]))
        starts.append(start.astype(np.int32))
        windows.append(run_hashes(own, WINDOW)[start].view(np.int64))
    return {"doc_id": batch.column(0), "text_key": batch.column(1), "text": batch.column(2),
            "starts": starts, "windows": windows}


def _kept_rows(batch: pa.RecordBatch) -> dict:
    out = {"doc_id": batch.column(0), "text_key": batch.column(1), "n_removed": [], "kept_sha256": [], "kept_text": []}
    starts = batch.column(3)
    for i, text in enumerate(utf8(batch.column(2))):
        pieces = WORD_AND_SPACE.findall(text)
        edge = np.zeros(len(pieces) + 1, np.int64)
        first = np.unique(np.asarray(starts[i].values))
        edge[first] += 1
        edge[first + WINDOW] -= 1
        kept = [pieces[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
        out["n_removed"].append(len(pieces) - len(kept))
        out["kept_sha256"].append(hashlib.sha256(b" ".join(b"".join(kept).split())).hexdigest())
        out["kept_text"].append(b"".join(kept).decode())
    return out


def repeated_passages(docs: DataFrame, work: WorkTables, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """What each document has, and what is left of those that lose words.

    Returns (outlines, cut).  ``outlines``: doc_id, text_key, n_words,
    words_sha256 for every distinct (id, text).  ``cut``: doc_id, text_key,
    n_removed, kept_sha256, kept_text for those that lose at least one word.
    ``text_key`` is the XXH64 of the text.  Null texts have no words.  Rows with
    a null id are compared with nothing and keep their words; rows that share an
    id do not count as earlier than each other.
    """
    docs = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long"
    outlines = map_batches(docs, _outline_rows, f"{key}, n_words long, words_sha256 string, phrases array<long>")
    outlines = work.save(outlines.dropDuplicates(["doc_id", "text_key"]), "outlines")

    compared = outlines.filter(f"doc_id is not null and n_words >= {WINDOW}")
    first = compared.groupBy("words_sha256").agg(F.min("doc_id").alias("first_id"))
    copies = compared.select("doc_id", "text_key", "n_words", "words_sha256").join(first, "words_sha256").filter("doc_id > first_id")
    copies = work.save(copies.select("doc_id", "text_key", F.col("n_words").alias("n_removed")), "copies")

    originals = compared.join(copies, ["doc_id", "text_key"], "left_anti")
    published = originals.select("doc_id", "text_key", F.explode("phrases").alias("phrase"))
    recurring = published.groupBy("phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    held = (published.join(recurring.filter("low < high").select("phrase"), "phrase")
            .groupBy("doc_id", "text_key").agg(F.collect_list("phrase").alias("phrases")))
    streamed = docs.join(held, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "phrases")
    windows = work.save(map_batches(streamed, _window_rows, f"{key}, text string, starts array<int>, windows array<long>"), "windows")

    each = windows.select("doc_id", "text_key", F.explode(F.arrays_zip("starts", "windows")).alias("w")).select(
        "doc_id", "text_key", F.col("w.starts").alias("start"), F.col("w.windows").alias("window"))
    keeper = each.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    lost = (each.join(keeper.select("window", "low"), "window").filter("doc_id > low")
            .groupBy("doc_id", "text_key").agg(F.collect_list("start").alias("lost")))
    losing = windows.select("doc_id", "text_key", "text").join(lost, ["doc_id", "text_key"])
    cut = map_batches(losing, _kept_rows, f"{key}, n_removed long, kept_sha256 string, kept_text string")
    whole = copies.select("*", F.lit(EMPTY_DIGEST).alias("kept_sha256"), F.lit("").alias("kept_text"))
    return outlines.drop("phrases"), cut.dropDuplicates(["doc_id", "text_key"]).unionByName(whole)


def without_repeated_passages(docs: DataFrame, work: WorkTables) -> DataFrame:
    """``docs`` with the repeated passages cut out of their texts."""
    _, cut = repeated_passages(docs, work)
    cut = work.finish(cut.select("doc_id", "text_key", "kept_text"), "cut")
    # The documents' own columns stay in a struct, so none can clash with those of the cut texts.
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("whole"))
    doc, kept = F.col("whole"), F.col("kept_text")
    same = (doc["doc_id"] == cut["doc_id"]) & (F.xxhash64(F.coalesce(doc["text"], F.lit(""))) == cut["text_key"])
    replaced = {"text": F.when(kept.isNull(), doc["text"]).otherwise(kept)}
    if "n_chars" in docs.columns:
        replaced["n_chars"] = F.when(kept.isNull(), doc["n_chars"]).otherwise(F.char_length(kept).cast(docs.schema["n_chars"].dataType))
    return whole.join(cut, same, "left").select(*[replaced.get(c, doc[c]).alias(c) for c in docs.columns])


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from all documents: doc_id, n_words, n_removed, kept_sha256."""
    work = WorkTables(spark, "passages")
    outlines, cut = repeated_passages(read_corpus(spark, tables_dir), work)
    result = outlines.join(cut.drop("kept_text"), ["doc_id", "text_key"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("kept_sha256", "words_sha256").alias("kept_sha256"))
    return work.finish(result)
