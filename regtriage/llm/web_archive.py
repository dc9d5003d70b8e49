"""A web archive that stores each payload once.

``write_archive`` keeps two tables under a folder: ``payloads``, with every
distinct payload under its SHA-256 digest, and ``headers``, with the exact WARC
header of every record and the digest of its payload.  ``read_archive`` joins
them back into the original records and checks payloads against both digests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE = "\r\n"
# What a revisit record leaves out: a payload with the digest of an earlier one.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as WARC headers give it."""
    digits = F.sha1(payload)
    # Five hexadecimal digits hold 20 bits, as do four digits of base 32.
    parts = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_LINE))


def _value(header: Column, name: str) -> Column:
    found = F.regexp_extract(header, rf"\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def write_archive(pages: DataFrame, path: str, smallest_revisit: int = 0, date: datetime | None = None) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) below ``path``, which must be new.

    Of records with equal payloads of at least ``smallest_revisit`` bytes, the one
    with the smallest page_id is the response and the others are revisits that
    refer to it; those with smaller payloads are all responses.  A null html is
    an empty payload; line breaks in a url are replaced by spaces.  ``date``, by default
    the present, is when the pages were captured.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    records.groupBy("sha256").agg(F.any_value("payload").alias("payload")).write.parquet(f"{path}/payloads")

    slim = records.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ").alias("url"), "sha256",
        F.octet_length("payload").alias("length"), base32_sha1(F.col("payload")).alias("sha1"),
    )
    shared = slim.where(F.col("length") >= smallest_revisit).groupBy("sha256").agg(
        F.min("page_id").alias("response"), F.count("*").alias("records")
    ).where("records > 1").drop("records")
    revisit = F.coalesce(F.col("page_id") != F.col("response"), F.lit(False))
    date = (date or datetime.now(timezone.utc)).astimezone(timezone.utc)
    header = F.concat(
        F.lit(f"WARC/1.1{_LINE}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Date", F.lit(date.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, _header("WARC-Profile", F.lit(_SAME_PAYLOAD))).otherwise(_header("Content-Type", F.lit("text/html"))),
        F.when(revisit, _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("response"), F.lit(">")))).otherwise(""),
        _header("Content-Length", F.when(revisit, 0).otherwise(F.col("length"))),
        F.lit(_LINE),
    )
    slim.join(shared, "sha256", "left").select("page_id", header.alias("header"), "sha256").write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records: page_id, header, payload (in full for revisits too), intact.

    ``intact`` is false where a stored payload no longer has its digest, and null
    where it is missing.
    """
    payloads = spark.read.parquet(f"{path}/payloads").withColumn("intact", F.sha2("payload", 256) == F.col("sha256"))
    return spark.read.parquet(f"{path}/headers").join(payloads, "sha256", "left").select("page_id", "header", "payload", "intact")


def warc_bytes(header: Column, payload: Column) -> Column:
    """The record as a WARC file holds it: a revisit's block is empty."""
    block = F.when(_value(header, "WARC-Type") == "revisit", F.lit(b"")).otherwise(payload)
    return F.concat(F.encode(header, "UTF-8"), block, F.lit(b"\r\n\r\n"))


def archive_report(records: DataFrame) -> DataFrame:
    """What the records say: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Length and digest are taken from the restored payload, type and reference
    from the header.  A damaged or missing payload raises an error.
    """
    header = F.col("header")
    digest = base32_sha1(F.col("payload"))
    whole = F.coalesce(F.col("intact"), F.lit(False)) & (_value(header, "WARC-Payload-Digest") == F.concat(F.lit("sha1:"), digest))
    return records.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(whole, digest).otherwise(F.raise_error(F.lit("payload does not match its digest"))).alias("payload_digest"),
        _value(header, "WARC-Type").alias("record_type"),
        F.regexp_extract(_value(header, "WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1).cast("long").alias("refers_to"),
    )
