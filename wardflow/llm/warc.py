"""Web archives in which each payload is stored once.

Archives are written by Spark's text writer: a record is one value, and the
blank lines that end a WARC record are the line separator.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.text import broadcast_if_small
from wardflow.session import run_dir
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import read_table

FILE_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
          "payload_bytes long, payload binary")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base 32, five hexadecimal digits (20 bits) at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(spark: SparkSession, pages: DataFrame, path: str, min_bytes: int = 0) -> str:
    """Write one record per page of ``pages(page_id, url, html)`` to gzipped archives under ``path``.

    Of the pages with equal payloads of ``min_bytes`` or more, the one with
    the smallest ``page_id`` is a response and the others are revisits that
    refer to it.  Only digests and ids are shuffled to find it.  A null
    payload is empty.  Rows that repeat the response's id, and rows without
    an id, are responses too.  Line breaks in a URL are left out.
    """
    payload = F.coalesce("html", F.lit(""))
    heads = materialize(spark, pages.select("page_id", base32_sha1(payload.cast("binary")).alias("digest"),
                                            F.octet_length(payload).alias("size")), "payload_heads")
    first = materialize(spark, heads.where(F.col("size") >= min_bytes).groupBy("digest")
                        .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1"), "originals")
    mean = heads.agg(F.avg("size")).first()[0] or 0

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("original").isNotNull() & (F.col("page_id") != F.col("original"))
    block = F.concat("http", F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
                   F.lit("\r\nWARC-Record-ID: <urn:page:none>")),
        F.date_format(F.current_timestamp(), "'\r\nWARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", "")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: <urn:page:"),
                                 F.col("original").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)
    rows = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload.cast("binary")).alias("digest"))
    (rows.join(broadcast_if_small(first.select("digest", "original")), "digest", "left").withColumn("http", http)
     .select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, int(FILE_BYTES / (mean + 400)))).text(path))
    return path


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of one archive file, by their stated lengths."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        stop = end + 4 + int(head["Content-Length"])
        http_end = data.index(b"\r\n\r\n", end + 4) + 4
        http = dict(line.split(": ", 1) for line in data[end + 4:http_end - 4].decode().split("\r\n")[1:])
        full = head["WARC-Type"] == "response"
        yield (_page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"],
               _page(head.get("WARC-Refers-To")), head["WARC-Payload-Digest"].removeprefix("sha1:"),
               int(http["Content-Length"]), data[http_end:stop] if full else None)
        at = stop + 4


def _page(urn: str | None) -> int | None:
    return None if urn is None or urn == "<urn:page:none>" else int(urn.removeprefix("<urn:page:").rstrip(">"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``; revisits have no payload of their own."""
    names = [field.split()[0] for field in RECORD.split(", ")]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                found = pd.DataFrame(parse_archive(gzip.decompress(content)), columns=names)
                yield found.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(scan, RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit the payload of the response it refers to, joined by payload digest."""
    originals = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload").alias("original")).dropDuplicates(
        ["refers_to", "payload_digest"])
    return records.join(originals, ["refers_to", "payload_digest"], "left").withColumn(
        "payload", F.coalesce("payload", "original")).select(*records.columns)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and state from the archives how each was stored."""
    path = write_archives(spark, read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), run_dir(spark, "warc"))
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
