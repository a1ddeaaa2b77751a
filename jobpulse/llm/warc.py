"""A content-addressed WARC archive of web pages.

Pages repeat, so the archive stores every distinct payload once, under its SHA-256, and the exact
header of every record separately.  Joining the two by digest gives the original records back.
Both parts are WARC files that Spark's text writer makes in parallel, one record per row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, the usual form of WARC payload digests."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, at, n), 16, 32), n * 4 // 5, "0")
             for at, n in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def warc_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """(page_id, url, sha256, payload_digest, payload_bytes, record_type, refers_to) per page.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest page_id is the response and the others revisit it.  Null html is an empty payload.
    Rows that repeat the smallest page_id are responses too; a record without page_id revisits a
    record that has one.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", F.sha2(payload, 256).alias("sha256"),
                           base32_sha1(payload).alias("payload_digest"),
                           F.octet_length(payload).cast("long").alias("payload_bytes"))
    first = (records.filter(F.col("payload_bytes") >= min_revisit_bytes)
             .groupBy("sha256").agg(F.min("page_id").alias("first_page")))
    revisit = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    return (records.join(first, "sha256", "left")
            .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisit, F.col("first_page")))
            .drop("first_page"))


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks in values are percent-encoded."""
    value = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _write(df: DataFrame, text: Column, path: str) -> None:
    df.select(text.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> str:
    """Writes the pages as WARC files below ``folder``, which must not hold an archive yet, and
    returns the name of the record set, which reading needs.

    Every record starts with the version line and a ``Record-Set`` line that holds a new unique
    name.  No payload can contain that name, so readers can split files at it safely.
    """
    record_set = uuid.uuid4().hex
    opening = f"WARC/1.1\r\nRecord-Set: {record_set}"
    day = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    records = warc_records(pages, min_revisit_bytes)
    _write(records, F.concat(
        F.lit(opening), _line("WARC-Type", F.col("record_type")),
        _line("WARC-Record-ID", _urn(F.col("page_id"))), _line("WARC-Date", day),
        _line("WARC-Target-URI", F.col("url")), _line("WARC-Refers-To", _urn(F.col("refers_to"))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _line("Payload-Address", F.concat(F.lit("sha256:"), "sha256")),
        _line("Payload-Length", F.col("payload_bytes").cast("string")),
        F.lit("\r\nContent-Length: 0" + END)), f"{folder}/headers")

    html = F.coalesce("html", F.lit(""))
    payloads = (pages.select(F.sha2(F.encode(html, "UTF-8"), 256).alias("sha256"), html.alias("html"))
                .dropDuplicates(["sha256"]))
    address = F.concat(F.lit("sha256:"), "sha256")
    _write(payloads, F.concat(
        F.lit(opening), _line("WARC-Type", F.lit("resource")),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:"), address, F.lit(">"))),
        _line("WARC-Date", day), _line("WARC-Block-Digest", address),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.octet_length("html").cast("string")), F.lit(END), F.col("html")),
        f"{folder}/payloads")
    return record_set


def _header(name: str) -> Column:
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(found != "", found)


def read_warc(spark: SparkSession, path: str, record_set: str) -> DataFrame:
    """(header, block) of every record of the WARC files in ``path``."""
    cut = F.instr("value", END)
    size = F.char_length("value") - cut + 1 - 2 * len(END)  # the record's own line ends come last
    return (spark.read.option("lineSep", f"WARC/1.1\r\nRecord-Set: {record_set}").text(path)
            .filter("value <> ''")  # before the first record
            .select(F.substr("value", F.lit(1), cut - 1).alias("header"),
                    F.substr("value", cut + len(END), size).alias("block")))


def read_archive(spark: SparkSession, folder: str, record_set: str) -> DataFrame:
    """The original records: (page_id, url, record_type, refers_to, header, html, payload_digest,
    payload_bytes, intact).

    Digest and length are computed from the payload that was read; ``intact`` tells whether they
    are those of the record's header.
    """
    page = lambda name: F.regexp_extract(_header(name), r"<urn:page:(-?\d+)>", 1)
    number = lambda text: F.when(text != "", text).cast("long")
    headers = read_warc(spark, f"{folder}/headers", record_set).select(
        "header", number(page("WARC-Record-ID")).alias("page_id"),
        _header("WARC-Target-URI").alias("url"), _header("WARC-Type").alias("record_type"),
        number(page("WARC-Refers-To")).alias("refers_to"),
        _header("Payload-Address").alias("address"))
    payload = F.encode("block", "UTF-8")
    payloads = read_warc(spark, f"{folder}/payloads", record_set).select(
        F.concat(F.lit("sha256:"), F.sha2(payload, 256)).alias("address"),
        F.col("block").alias("html"), base32_sha1(payload).alias("payload_digest"),
        F.octet_length("block").cast("long").alias("payload_bytes"))
    claimed = F.concat_ws(" ", _header("WARC-Payload-Digest"), _header("Payload-Length"))
    return (headers.join(payloads, "address", "left").drop("address")
            .withColumn("intact", claimed.eqNullSafe(F.concat(
                F.lit("sha1:"), "payload_digest", F.lit(" "), F.col("payload_bytes").cast("string")))))
