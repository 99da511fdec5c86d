"""Build, parse, read and write WARC 1.1 records (ISO 28500) stored in a binary column.

A record consists of a *header*, a *payload* and two trailing CRLFs. Here, the header means the WARC
header plus, for HTTP records, the HTTP header that follows it.
"""

import gzip
import io
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    least,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from storefront.llm.batches import (
    Batches,
    rows_to_column_batches,
    batches_to_rows,
    iter_chunks,
    map_batches,
)
from storefront.llm.corpus import text_bytes
from storefront.llm.steps import store
from storefront.operators.skew import skew_aware_join

BLANK_LINE = "\r\n\r\n"

_PAGE_URN = "urn:storefront:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

# The base-32 alphabets used by Spark's ``conv`` and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Return the Base32 SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""

    def hex_to_base32(digest: Column) -> Column:
        # Every 10 hex digits (40 bits) encode to 8 Base32 digits.
        parts = (
            lpad(conv(digest.substr(pos, 10), 16, 32), 8, "0")
            for pos in range(1, 40, 10)
        )
        return translate(concat(*parts), _SPARK_DIGITS, _BASE32_DIGITS)

    return transform(array(sha1(payload)), hex_to_base32)[0]


def extract_header_field(record: Column, name: str) -> Column:
    """Return the value of a WARC header field, or an empty string if it is missing."""
    header = substring_index(record.cast("string"), BLANK_LINE, 1)
    return regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)


def split_record(record: Column) -> tuple[Column, Column]:
    """Split a record into header and payload by byte offset, regardless of encoding."""
    text = record.cast("string")
    payload_end = length(record) - len(BLANK_LINE)
    is_http = lower(extract_header_field(record, "Content-Type")).startswith(
        "application/http"
    )
    headers = when(is_http, substring_index(text, BLANK_LINE, 2))
    headers = headers.otherwise(substring_index(text, BLANK_LINE, 1))
    offset = least(octet_length(headers) + len(BLANK_LINE), payload_end)
    return substring(record, 1, offset), substring(
        record, offset + 1, payload_end - offset
    )


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    fetched_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Build a WARC ``record`` from each row's ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response and the others become revisits. Smaller payloads are always responses.

    Null HTML is treated as empty, and long HTML is not truncated. A null URL is written as
    ``about:blank``, and line breaks in URLs are percent-encoded. Null ids sort lowest, and rows
    tied for the largest id all become responses. Extra columns are ignored.
    """
    html = col("html")
    df = pages.select("page_id", "url", text_bytes("html"))
    df = df.withColumn("address", unhex(sha2(html, 256)))
    by_hash = df.filter(length(html) >= min_revisit_bytes).groupBy("address")
    hash_stats = by_hash.agg(
        F.max("page_id").alias("original"), count("*").alias("pages")
    )
    originals = store(hash_stats.filter("pages > 1").drop("pages"))

    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    http_header = concat(lit(_HTTP_HEADER), length(html), lit(BLANK_LINE))
    payload = when(is_revisit, lit(b"")).otherwise(html)
    url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _format_record_id("page_id"),
        "WARC-Date": lit(fetched_at),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32_sha1(html)),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _format_record_id("original")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(payload),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header)
    record = concat(header.cast("binary"), payload, lit(BLANK_LINE.encode()))
    return skew_aware_join(df, originals, ["address"], "left").select(
        record.alias("record")
    )


def _format_record_id(id_column: str) -> Column:
    return concat_ws("", lit(f"<{_PAGE_URN}"), col(id_column).cast("string"), lit(">"))


def _parse_page_id(record_id: Column) -> Column:
    return regexp_extract(record_id, rf"^<{_PAGE_URN}(.*)>$", 1).try_cast("long")


def parse_page_records(records: DataFrame) -> DataFrame:
    """Parse the output of ``build_page_records``.

    Returns ``page_id``, ``url``, ``record_type`` and ``refers_to`` (the referenced page id), plus
    ``payload_bytes`` and ``payload_digest`` computed from the actual payload. Revisits take the
    last two from the referenced response, or get nulls if that response is not in ``records``.
    """
    record = col("record")
    payload = col("payload")
    header_digest = substring_index(
        extract_header_field(record, "WARC-Payload-Digest"), ":", -1
    )
    parsed = store(
        records.select(record, split_record(record)[1].alias("payload")).select(
            _parse_page_id(extract_header_field(record, "WARC-Record-ID")).alias(
                "page_id"
            ),
            extract_header_field(record, "WARC-Target-URI").alias("url"),
            extract_header_field(record, "WARC-Type").alias("record_type"),
            _parse_page_id(extract_header_field(record, "WARC-Refers-To")).alias(
                "refers_to"
            ),
            header_digest.alias("claimed"),
            length(payload).cast("long").alias("payload_bytes"),
            base32_sha1(payload).alias("payload_digest"),
        )
    )
    responses, revisits = (
        parsed.filter(f"record_type = '{t}'") for t in ("response", "revisit")
    )
    metrics = ["payload_bytes", "payload_digest"]
    originals = responses.selectExpr(
        "page_id AS refers_to", "payload_digest AS claimed", *metrics
    )
    join_keys = ["refers_to", "claimed"]
    resolved = skew_aware_join(
        revisits.drop(*metrics), originals.distinct(), join_keys, "left"
    )
    return responses.unionByName(resolved).drop("claimed")


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new directory, one WARC file per partition."""
    # The text writer passes bytes through unchanged and appends the record terminator itself.
    body = substring("record", 1, length("record") - len(BLANK_LINE)).cast("string")
    records.select(body).dropna().write.text(
        path, compression=compression, lineSep=BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``file``, ``record_number`` and ``record`` columns.

    Each file (at most 1 GB by convention) is read whole by one task. Corrupt files raise an error.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return map_batches(
        files.select("path", "content"),
        lambda batches: rows_to_column_batches(_parse_warc_files(batches)),
        "file string, record_number long, record binary",
    )


def _parse_warc_files(batches: Batches) -> Iterator[tuple]:
    for path, content in batches_to_rows(iter_chunks(batches, "content")):
        stream = io.BytesIO(content)
        if content.startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream)
        record_number = 0
        while header := stream.readline():
            while not header.endswith(BLANK_LINE.encode()) and (
                line := stream.readline()
            ):
                header += line
            record_number += 1
            length_match = re.search(
                rb"(?is)^WARC/.*?\r\nContent-Length:[ \t]*(\d+)", header
            )
            block = stream.read(int(length_match[1])) if length_match else b""
            if not length_match or stream.read(len(BLANK_LINE)) != BLANK_LINE.encode():
                raise ValueError(f"Record {record_number} of {path} is damaged")
            yield path, record_number, header + block + BLANK_LINE.encode()
