"""Byte-exact round-trip tests for WARC records and the archive."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storefront.llm import queries
from storefront.llm.archive import Archive
from storefront.llm.warc import (
    parse_page_records,
    build_page_records,
    read_warc_files,
    write_warc_files,
)
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.llm.helpers import (
    assert_matches_sql_spec,
    generate_text,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
BINARY_PAYLOAD = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n\xf0"


def make_warc_record(content_type, block):
    """Build a synthetic WARC record with header formatting that another crawler might use."""
    header = (
        b"WARC/1.0\r\nX-Note: caf\xe9\r\ncontent-type:%s\r\ncontent-length:  %d\r\n\r\n"
    )
    return header % (content_type, len(block)) + block + b"\r\n\r\n"


RECORDS = [
    make_warc_record(
        b"application/http", b"HTTP/1.1 200 OK\r\nServer: one\r\n\r\n" + BINARY_PAYLOAD
    ),
    make_warc_record(
        b"Application/HTTP; msgtype=response",
        b"HTTP/1.0 404 \xff\r\n\r\n" + BINARY_PAYLOAD,
    ),
    make_warc_record(b"image/png", BINARY_PAYLOAD),
    make_warc_record(b"application/http", b"GET / HTTP/1.1\r\n\r\n"),
    make_warc_record(b"application/http", b"HTTP/1.1 cut off\r\n"),
    make_warc_record(b"text/plain", b""),
]


def test_third_party_files_round_trip_with_deduplicated_payloads(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    (tmp_path / "in" / "b.warc").write_bytes(b"".join(RECORDS))
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.write(read_warc_files(spark, str(tmp_path / "in")))
    assert collect_rows(archive.payloads()) == [
        (hashlib.sha256(BINARY_PAYLOAD).digest(), BINARY_PAYLOAD)
    ]

    write_warc_files(
        archive.records().orderBy("file", "record_number"), str(tmp_path / "out")
    )
    output_bytes = b"".join(
        path.read_bytes() for path in sorted((tmp_path / "out").glob("part-*"))
    )
    assert gzip.decompress(output_bytes) == b"".join(RECORDS) * 2


def test_preserves_extra_columns_and_null_records(spark, tmp_path, any_size):
    rows = [(record,) for record in [*RECORDS * 3, None]]
    records_df = with_clashing_columns(make_df(spark, "record binary", rows))
    archive = Archive(spark, str(tmp_path)).write(records_df)
    assert_same_rows(collect_rows(archive.records()), collect_rows(records_df))
    with pytest.raises(FileExistsError):
        archive.write(records_df)


def test_raises_on_corrupt_payload_or_truncated_record(spark, tmp_path):
    records_df = make_df(spark, "record binary", [(RECORDS[0],)])
    Archive(spark, str(tmp_path / "sound")).write(records_df)
    # Simulate corruption: keep the headers, but store different bytes under the payload's hash.
    corrupt_dir = tmp_path / "damaged"
    spark.read.parquet(str(tmp_path / "sound" / "headers")).write.parquet(
        str(corrupt_dir / "headers")
    )
    payloads = pa.table(
        {"address": [hashlib.sha256(BINARY_PAYLOAD).digest()], "payload": [b"other"]}
    )
    pq.write_table(payloads, corrupt_dir / "payloads")
    with pytest.raises(Exception, match="missing or damaged"):
        Archive(spark, str(corrupt_dir)).records().collect()
    (tmp_path / "cut.warc").write_bytes(RECORDS[0][:-9])
    with pytest.raises(Exception, match="is damaged"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


@pytest.mark.parametrize("min_bytes", [0, 3])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    # The third URL simulates a header injection attempt.
    html = "<p>\u00e9\r\n\r\nWARC-Type: revisit\r\n\r\n"
    rows = [
        (1, None, html),
        (None, "", html),
        (9, "x\r\nWARC-Refers-To: <y>\r\n\r\n", html),
    ]
    rows += [
        (9, "again", html),
        (2, "a", None),
        (3, "b", ""),
        (-4, "long", generate_text(250_000, 0)),
    ]
    records_df = build_page_records(
        with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows)), min_bytes
    )
    restored_df = Archive(spark, str(tmp_path / "archive")).write(records_df).records()
    write_warc_files(restored_df, str(tmp_path / "files"))
    pages_df = parse_page_records(read_warc_files(spark, str(tmp_path / "files")))

    revisits = {1: 9, None: 9} | ({} if min_bytes else {2: 3})
    expected = []
    for page_id, _, text in rows:
        payload = (text or "").encode()
        record_type = "revisit" if page_id in revisits else "response"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (page_id, record_type, revisits.get(page_id), len(payload), digest)
        )
    assert_same_rows(collect_rows(pages_df.drop("url")), expected)


def test_handles_empty_input(spark, tmp_path):
    archive = Archive(spark, str(tmp_path)).write(
        build_page_records(make_df(spark, PAGES_SCHEMA, []))
    )
    assert parse_page_records(archive.records()).collect() == []


def test_query_matches_sql_spec(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql_spec(
        queries.archived_pages(spark, data_dir), "archived_pages", data_dir
    )
