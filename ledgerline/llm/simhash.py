"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has a bit for each majority among the hashes of a text's word
shingles.  Fingerprints that differ in at most two bits are linked.  Seven bit
masks are built so that any two differing bits are both hidden by one of them:
every such pair agrees in some masked table, none is missed.  Fingerprints that
meet no other in any table are settled there.  The others are verified through
the fingerprints one bit away: two of them are linked exactly if they share such
a neighbour, so a large group costs a row for each neighbour, not for each pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.texts import id_and_text, map_batches, read_corpus, utf8
from ledgerline.session import WorkTables

SHINGLE_WORDS = 3
MOST_BITS = 2
BITS = 64
HASH_SEED = 42
# Shingles hashed at once, so that a very long text needs no more memory than a short one.
BLOCK = 50_000


def covering_masks(bits: int = BITS, radius: int = MOST_BITS) -> list[int]:
    """Masks such that any ``radius`` positions are all zero in at least one.

    Each position gets a non-zero vector of ``radius + 1`` bits; mask v shows the
    positions whose vector has an odd product with v.  The vectors of ``radius``
    positions cannot span the space, so some v has an even product with them all.
    """
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(bits) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint as a signed number; a text without words has 0.

    ``bytes.lower`` and ``bytes.split`` know only ASCII letters and white space.
    """
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, last, BLOCK):
        part = words[start:min(start + BLOCK, last) + shingle_words - 1]
        shingles = map(b" ".join, zip(*[part[i:] for i in range(shingle_words)])) if len(words) > shingle_words else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > last).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, simhash) for every row; null texts count as empty."""
    def rows(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column(0), "simhash": [simhash(t, shingle_words) for t in utf8(batch.column(1))]}

    docs = id_and_text(docs, id_col, text_col)
    return map_batches(docs, rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, simhash long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links_within_two_bits(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect distinct ``simhash`` values exactly as all pairs within two bits would."""
    masks = F.array(*[F.struct(F.lit(i).alias("table"), F.lit(_signed(m)).alias("mask"))
                      for i, m in enumerate(covering_masks())])
    shown = prints.select("simhash", F.explode(masks).alias("m")).select(
        "simhash", F.col("m.table").alias("table"), F.col("simhash").bitwiseAND(F.col("m.mask")).alias("shown"))
    meeting = shown.groupBy("table", "shown").agg(F.min("simhash").alias("low"), F.max("simhash").alias("high"))
    meeting = meeting.filter("low <> high").select("table", "shown")
    candidates = shown.join(meeting, ["table", "shown"], "left_semi").select("simhash").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(BITS)])
    near = candidates.select("simhash", F.explode(flips).alias("flip")).select(
        "simhash", F.col("simhash").bitwiseXOR(F.col("flip")).alias("neighbour"))
    # At most 65 fingerprints lie within one bit of a neighbour, so these lists are short.
    shared = near.groupBy("neighbour").agg(F.collect_list("simhash").alias("found")).filter("size(found) > 1")
    return shared.select(F.array_min("found").alias("a"), F.explode("found").alias("b")).filter("a <> b").distinct()


def near_duplicate_groups(docs: DataFrame, work: WorkTables, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, simhash, component_id) for every row.

    ``component_id`` is the smallest id reachable over links, the document's own
    included.  Texts without words share the fingerprint 0 and are linked like
    others.  Repeated rows share a group; a group that has only null ids has a
    null component.
    """
    prints = work.save(fingerprints(docs, id_col, text_col), "fingerprints")
    distinct = work.save(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "distinct")
    groups = connected_components(links_within_two_bits(distinct), work)
    members = distinct.join(groups, distinct.simhash == groups.node, "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("root"))
    members = work.save(members, "members")
    firsts = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(members.join(firsts, "root").select("simhash", "component_id"), "simhash").select(
        "doc_id", "simhash", "component_id")


def without_near_duplicates(docs: DataFrame, work: WorkTables) -> DataFrame:
    """One document of each group, the one with the smallest id; rows without an id stay.

    Rows are told apart by id and text, so a text is not lost because its id also
    occurs on a near copy.  Equal rows stay or go together.
    """
    key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    groups = near_duplicate_groups(docs.select(F.struct(docs["doc_id"].alias("id"), key.alias("key")).alias("doc_id"), docs["text"]), work)
    copies = work.finish(groups.filter("doc_id <> component_id").select("doc_id.*").distinct(), "copies")
    return docs.join(copies, (docs["doc_id"] == copies["id"]) & (key == copies["key"]), "left_anti")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by SimHash: doc_id, fingerprint (16 hex digits), component_id."""
    work = WorkTables(spark, "simhash")
    groups = near_duplicate_groups(read_corpus(spark, tables_dir), work)
    return work.finish(groups.select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"))
