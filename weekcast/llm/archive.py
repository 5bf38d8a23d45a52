"""Content-addressed web archive.

Web pages are kept as WARC records split in two: the record headers, exact to
the byte, in text files, and each distinct payload once, in Parquet under its
SHA-256 digest.  ``restore`` joins the two into the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from .common import read_table

#: Blank lines that end a record's headers; no header block holds two in a row.
RECORD_GAP = "\r\n\r\n\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8"
#: Digits of conv() to base 32 and the RFC 4648 letters that stand for them.
BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in base 32, as WARC headers state it."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), *BASE32)


def _field(name: str, value: Column) -> Column:
    """A header line; line breaks in the value are percent-encoded and a null value leaves the line out."""
    one_line = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), one_line), F.lit(""))


def write_archive(pages: DataFrame, folder: str, captured_at: str = "2024-01-01T00:00:00Z",
                  min_revisit_bytes: int = 0) -> None:
    """Write pages (page_id, url, html) as records under ``folder``.

    Among records with equal payloads the smallest page_id is the response and
    the others are revisits of it; payloads under ``min_revisit_bytes`` are
    always responses.  A null html is an empty payload.  A page without a
    page_id is a revisit if another page has its payload.  A page delivered
    twice gives two equal records; its payload is still kept once.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("key"))
    first = keyed.groupBy("key").agg(F.min("page_id").alias("first_id"))

    keyed.groupBy("key").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")

    narrow = keyed.select("page_id", "url", "key", base32_sha1(F.col("payload")).alias("sha1"),
                          F.octet_length("payload").alias("bytes"))
    revisit = ~F.col("page_id").eqNullSafe(F.col("first_id")) & (F.col("bytes") >= min_revisit_bytes)
    page = F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))
    origin = F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">"))
    http_bytes = len(HTTP_HEAD) + 4
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        _field("WARC-Record-ID", page), _field("WARC-Target-URI", F.col("url")),
        F.lit(f"\r\nWARC-Date: {captured_at}"),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Block-Key", F.concat(F.lit("sha256:"), F.col("key"))),
        _field("WARC-Refers-To", F.when(revisit, origin)),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.col("bytes") + http_bytes).cast("string"), F.lit(f"\r\n\r\n{HTTP_HEAD}"))
    (narrow.join(first, "key").select(header.alias("value"))
     .write.option("lineSep", RECORD_GAP).option("compression", "gzip").text(f"{folder}/headers"))


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The exact header block of each record with the fields that identify it."""
    lines = spark.read.option("lineSep", RECORD_GAP).text(f"{folder}/headers").withColumnRenamed("value", "header")

    def field(pattern: str) -> Column:
        found = F.regexp_extract("header", rf"\r\n{pattern}\r\n", 1)
        return F.when(found != "", found)

    return lines.select(
        "header", field(r"WARC-Record-ID: <urn:page:(-?\d+)>").cast("long").alias("page_id"),
        F.regexp_extract("header", r"\r\nWARC-Target-URI: ([^\r]*)", 1).alias("url"),
        F.regexp_extract("header", r"^WARC/1\.1\r\nWARC-Type: (\w+)", 1).alias("record_type"),
        field(r"WARC-Refers-To: <urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        field(r"WARC-Payload-Digest: sha1:(\w+)").alias("stated_digest"),
        field(r"Content-Length: (\d+)").cast("long").alias("stated_length"),
        field(r"WARC-Block-Key: sha256:(\w+)").alias("key"))


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct payloads; reading one whose bytes no longer match its digest fails."""
    stored = spark.read.parquet(f"{folder}/payloads")
    intact = F.sha2("payload", 256) == F.col("key")
    return stored.select(
        F.when(intact, F.col("key")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "key"))).alias("key"),
        "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))


def restore(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive with its full bytes: headers, payload and the closing blank line.

    Reading a record fails where its headers state another digest or length than its content has.
    """
    gap = F.encode(F.lit("\r\n\r\n"), "UTF-8")
    record = F.concat(F.encode("header", "UTF-8"), gap, F.col("payload"), gap)
    # The content stands between the blank line after the record's own headers and the closing one.
    own_headers = F.octet_length(F.substring_index("header", "\r\n\r\n", 1))
    true_header = (F.col("stated_digest").eqNullSafe(F.col("payload_digest"))
                   & F.col("stated_length").eqNullSafe(F.octet_length(record) - own_headers - 8))
    wrong = F.raise_error(F.concat(F.lit("headers do not fit the payload: "), "header"))
    return read_headers(spark, folder).join(read_payloads(spark, folder), "key").withColumn(
        "record", F.when(true_header, record).otherwise(wrong))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages table, read the archive back and describe each record, with the SHA-256 of its full bytes."""
    target = run_folder(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), target)
    return restore(spark, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url",
                                         F.sha2("record", 256).alias("record_digest"))
