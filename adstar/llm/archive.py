"""Content-addressed web archive.

An archive is two tables under one folder.  ``payloads`` keeps each distinct
payload once, under its SHA-256.  ``headers`` keeps the exact WARC/1.1 header
block of every record and the address of its payload.  Joining the two gives
back the original records; a payload that no longer matches its address stops
the read.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
#: Characters that some reader takes for the end of a line or field.
LINE_MARKS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x85\u2028\u2029"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column as 32 base32 letters, as WARC digests have it.

    Five hex digits hold the same 20 bits as four base32 digits.
    """
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), CONV_DIGITS, BASE32_DIGITS)


def record_uri(record: Column) -> Column:
    """``urn:uuid`` whose last 16 hex digits are the record's number."""
    digits = F.lpad(F.hex(record), 32, "0")
    parts = [F.substring(digits, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def record_number(uri: Column) -> Column:
    """The number that ``record_uri`` was given; null for an empty text."""
    digits = F.substring(F.regexp_replace(uri, "[^0-9a-fA-F]", ""), -16, 16)
    return F.when(uri != "", F.conv(digits, 16, -10).cast("long"))


def header_field(header: Column, name: str) -> Column:
    """Value of a field; only a line feed starts a line."""
    return F.regexp_extract(header, rf"(?md)^{name}: ([^\r\n]*)", 1)


def write_archive(pages: DataFrame, path: str, record_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive one record per row of ``pages`` in a new folder ``path``.

    Of the records with equal payloads, the one with the largest number is the
    response and the others revisit it.  A null payload is an empty one.  Rows
    repeated in full give repeated headers over one payload; a record without a
    number is a response only where no equal payload has one.  Tabs and line
    separators in a URL are percent-encoded.  Other columns are ignored.
    """
    spark = pages.sparkSession
    content = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    records = pages.select(F.col(record_col).cast("long").alias("record"), F.col(url_col).alias("url"),
                           content.alias("payload")).withColumn("address", F.sha2("payload", 256))
    # One payload per address; equal payloads of one task merge before the shuffle.
    records.select("address", "payload").dropDuplicates(["address"]).write.parquet(f"{path}/payloads")

    described = records.select("record", "url", "address", F.octet_length("payload").alias("size"),
                               base32_sha1(F.col("payload")).alias("digest"))
    originals = described.groupBy("address").agg(F.max("record").alias("original"))
    joined = described.join(originals, "address")
    is_response = F.col("record").eqNullSafe(F.col("original"))
    url = F.coalesce(F.col("url"), F.lit(""))
    for mark in LINE_MARKS:
        url = F.replace(url, F.lit(mark), F.lit(quote(mark)))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(is_response, "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), record_uri(F.coalesce("record", F.lit(0)))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        # concat_ws leaves out the fields that are null
        F.when(~is_response, F.concat(F.lit("WARC-Refers-To: "), record_uri(F.col("original")))),
        F.when(~is_response, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(is_response, F.col("size")).otherwise(0)),
    ]
    header = F.concat(F.concat_ws(CRLF, *fields), F.lit(CRLF + CRLF))
    joined.select("record", "address", header.alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived record: record, header, payload, payload_bytes.

    Revisits carry the payload of the record they refer to.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload does not match its address "), F.col("address"))))
    payloads = (payloads.select("address", intact.alias("payload"))
                .withColumn("payload_bytes", F.octet_length("payload").cast("long")))
    return (spark.read.parquet(f"{path}/headers").join(payloads, "address")
            .select("record", "header", "payload", "payload_bytes"))
