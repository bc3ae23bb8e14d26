"""Content-addressed WARC archive.

Payload bytes are stored once for each SHA-256 digest; the exact header bytes of
every record are a table beside them.  Joining the two gives back the original
records and pages.  A payload is checked against its digests when it is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.texts import read_corpus
from ledgerline.session import WorkTables

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_ID = "urn:ledgerline:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


@dataclass(frozen=True)
class Archive:
    """``records``: page_id, url, digest, header.  ``payloads``: digest, payload."""

    records: DataFrame
    payloads: DataFrame


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as WARC writes it: every 5 hex digits of the digest are 4 base-32 digits."""
    digits = []
    for part in range(8):
        bits = F.conv(F.substring(F.sha1(payload), 5 * part + 1, 5), 16, 10).cast("int")
        digits += [F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + F.lit(1), F.lit(1))
                   for shift in (15, 10, 5, 0)]
    return F.concat(*digits)


def _header(record_type: Column, refers_to: Column) -> Column:
    """The record's header lines, up to and including the HTTP head of its block."""
    revisit = record_type == "revisit"
    length = F.lit(len(HTTP_HEAD)) + F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), record_type),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), refers_to.cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")))
    return F.concat(lines, F.lit("\r\n\r\n" + HTTP_HEAD))


def write_archive(pages: DataFrame, work: WorkTables, revisit_from_bytes: int = 0) -> Archive:
    """Archive ``pages(page_id, url, html)``, one record for each row.

    Null html is an empty payload.  Among equal payloads of at least
    ``revisit_from_bytes`` bytes the largest page_id is the response and the
    others revisit it; smaller payloads are all responses.  Rows that repeat the
    largest page_id are responses, too.
    """
    payload = F.encode(F.coalesce(pages["html"], F.lit("")), "UTF-8")
    pages = pages.select(pages["page_id"].alias("page_id"), pages["url"].alias("url"), payload.alias("payload"))
    found = work.save(pages.select("page_id", "url", F.sha2("payload", 256).alias("digest"),
                                   base32_sha1(F.col("payload")).alias("sha1"), F.octet_length("payload").alias("bytes")), "found")
    keepers = found.groupBy("digest").agg(F.max("page_id").alias("keeper"))
    repeats = (F.col("bytes") >= revisit_from_bytes) & F.col("keeper").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("keeper"))
    kind = F.when(repeats, F.lit("revisit")).otherwise(F.lit("response"))
    records = found.join(keepers, "digest").select("page_id", "url", "digest", _header(kind, F.col("keeper")).alias("header"))
    # All payloads of a digest are equal, so the first of them stands for all.
    payloads = pages.groupBy(F.sha2("payload", 256).alias("digest")).agg(F.first("payload").alias("payload"))
    return Archive(work.save(records, "records"), work.save(payloads, "payloads"))


def header_field(name: str, pattern: str = r"([^\r]*)") -> Column:
    """Value of a header line, null where the record has none."""
    value = F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
    return F.when(value != "", value)


def verified_payloads(archive: Archive) -> DataFrame:
    """The payload table, failing on any payload that does not have its digest."""
    same = F.sha2("payload", 256) == F.col("digest")
    return archive.payloads.select("digest", F.when(same, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")).alias("payload"))


def restore_records(archive: Archive) -> DataFrame:
    """(page_id, record): the bytes of every WARC record as a file would hold them."""
    joined = archive.records.join(verified_payloads(archive), "digest")
    body = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.encode(F.lit(""), "UTF-8"))
    return joined.select("page_id", F.concat(F.encode("header", "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))


def restore_pages(archive: Archive) -> DataFrame:
    """(page_id, url, html): every page with its full payload, revisits included."""
    return archive.records.join(verified_payloads(archive), "digest").select(
        "page_id", "url", F.decode("payload", "UTF-8").alias("html"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and report from the archive read back: page_id, payload_bytes,
    payload_digest, record_type, refers_to."""
    work = WorkTables(spark, "warc")
    archive = write_archive(read_corpus(spark, tables_dir, "pages"), work)
    facts = verified_payloads(archive).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("sha1"))
    told = header_field("WARC-Payload-Digest", r"sha1:(\w+)")
    return work.finish(archive.records.join(facts, "digest").select(
        "page_id", "payload_bytes",
        F.when(told == F.col("sha1"), told).otherwise(F.raise_error(F.lit("header and payload differ")).cast("string")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Refers-To", rf"<{RECORD_ID}(-?\d+)>").cast("long").alias("refers_to")))
