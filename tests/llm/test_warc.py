import gzip
import io
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from porchlight.llm import plans, plans_sql, staging
from porchlight.llm.warc import (
    ArchiveLayout,
    extract_html_pages,
    find_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from porchlight.llm.warc_format import (
    CorruptRecordError,
    decode_records,
    encode_record,
    extract_http_payload,
    build_http_response,
)
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, with_clashing_columns

PAGES = "page_id long, url string, html string"
ROWS = [(page_id, "https://a.example/", html) for page_id, html in EDGE_CASE_ROWS]
# Synthetic pages whose HTML or URL mimics WARC and HTTP framing.
ROWS += [
    (20, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n0\r\n\r\n"),
    (21, "x\r\nWARC-Type: no", "one"),
]


@settings(deadline=None, max_examples=100)
@given(st.binary(max_size=100), st.none() | st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert extract_http_payload(build_http_response(payload, chunk_bytes)) == payload


def test_chunked_decoding_strips_extensions_and_trailers_and_rejects_malformed_chunks():
    headers = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\nServer: x\r\n\r\n"
    assert (
        extract_http_payload(
            headers + b"A;note=1\r\n0123456789\r\n0\r\nExpires: 0\r\n\r\n"
        )
        == b"0123456789"
    )
    for malformed_body in (b"5\r\nabc", b"2\r\nabc\r\n0\r\n\r\n", b"2\r\nab\r\n"):
        with pytest.raises(CorruptRecordError):
            extract_http_payload(headers + malformed_body)


def test_truncated_archive_raises():
    record = gzip.decompress(encode_record({"WARC-Type": "resource"}, b"0123456789", 1))
    with pytest.raises(CorruptRecordError):
        list(decode_records(io.BytesIO(record[:-8])))


def test_plan_matches_sql(spark, data_dir, duck):
    assert_matches_sql(
        plans.archived_pages(spark, data_dir), duck, plans_sql.ARCHIVED_RECORDS
    )


@pytest.mark.parametrize(
    ("min_revisit_bytes", "broadcast_bytes", "revisits"),
    [(0, 10**6, [(2, 1), (None, 1), (21, 4)]), (3, 0, [(21, 4)])],
)
def test_edge_case_rows_round_trip_when_segmented_across_files(
    spark, tmp_path, monkeypatch, min_revisit_bytes, broadcast_bytes, revisits
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pages = with_clashing_columns(spark.createDataFrame(ROWS, PAGES).coalesce(1))
    layout = ArchiveLayout(file_bytes=200_000, segment_bytes=110, chunk_bytes=16)
    files = write_archives(
        pages,
        f"{tmp_path}/with space",
        min_revisit_bytes=min_revisit_bytes,
        layout=layout,
    )
    records = resolve_revisits(read_archives(files)).collect()
    assert files.count() > 2
    assert_same_rows(
        [(row.page_id, row.payload.decode()) for row in records],
        [(row[0], row[2] or "") for row in ROWS],
    )
    assert_same_rows(
        [
            (row.page_id, row.refers_to)
            for row in records
            if row.record_type == "revisit"
        ],
        revisits,
    )


def test_duplicate_segmented_rows_are_reassembled_separately(spark, tmp_path):
    rows = [(1, "https://a.example/", "page " * 100)] * 40 + [
        (2, "https://b.example/", "page " * 100)
    ]
    pages = spark.createDataFrame(rows, PAGES).coalesce(1)
    files = write_archives(
        pages, str(tmp_path), layout=ArchiveLayout(segment_bytes=200)
    )
    records = resolve_revisits(read_archives(files)).collect()
    assert len({row.record_id for row in records}) == len(rows)
    assert_same_rows(
        [(row.page_id, row.url, row.payload.decode()) for row in records], rows
    )


def test_corrupt_records_report_error_reason(spark, tmp_path):
    def make_segment(origin_id, number, block, total_length=None, **extra_headers):
        id_header = "WARC-Record-ID" if number == 1 else "WARC-Segment-Origin-ID"
        headers = {
            id_header: origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": total_length,
            **extra_headers,
        }
        return encode_record(headers, block, 1)

    # Synthetic records, most of them deliberately corrupt.
    later = [
        make_segment("good", 3, b"ef", 6),
        make_segment("gap", 3, b"ef", 6),
        make_segment("short", 2, b"c", 4),
    ]
    later += [
        make_segment("headless", 2, b"cd", 4),
        make_segment("torn", 2, b"cd", 4),
        make_segment("torn", 2, b"xy", 4),
    ]
    earlier = [make_segment("good", 2, b"cd")]
    earlier += [
        make_segment(record_id, 1, b"ab")
        for record_id in ("good", "gap", "short", "torn", "open")
    ]
    earlier.append(
        encode_record(
            {"WARC-Record-ID": "altered", "WARC-Payload-Digest": "sha1:" + "A" * 32},
            b"x",
            1,
        )
    )
    earlier.append(
        encode_record(
            {"WARC-Record-ID": "orphan", "WARC-Type": "revisit", "WARC-Refers-To": "x"},
            b"",
            1,
        )
    )
    (tmp_path / "a.warc").write_bytes(gzip.decompress(b"".join(later)))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(earlier))
    records = resolve_revisits(
        read_archives(find_archives(spark, str(tmp_path)))
    ).collect()
    assert {row.record_id: row.problem or row.payload for row in records} == {
        "good": b"abcdef",
        "gap": "missing segment",
        "headless": "missing segment",
        "open": "missing segment",
        "short": "wrong total length",
        "torn": "conflicting segments",
        "altered": "wrong payload digest",
        "orphan": "original missing",
    }


def test_third_party_crawl_pages_are_decompressed_and_decoded(spark, tmp_path):
    html = "<p>Café</p>"
    meta_charset_html = "<meta charset='latin-1'>Café"
    # Synthetic responses by URL: (content type plus any extra headers, body, expected HTML).
    responses = {
        "gzip": (
            "text/html\r\nContent-Encoding: GZIP",
            gzip.compress(html.encode()),
            html,
        ),
        "deflate": (
            "text/html\r\ncontent-encoding: deflate",
            zlib.compress(html.encode()),
            html,
        ),
        "twice": (
            "text/html\r\nContent-Encoding: br, gzip",
            gzip.compress(pa.compress(html.encode(), "brotli")),
            html,
        ),
        "header": ('Text/HTML; charset="windows-1252"', html.encode("cp1252"), html),
        "meta": (
            "text/html; charset=no-such",
            meta_charset_html.encode("latin-1"),
            meta_charset_html,
        ),
        "unfit": ("text/html", html.encode("cp1252"), "<p>Caf\ufffd</p>"),
        "surrogate": ("text/html; charset=utf-7", b"+2AA-", "+2AA-"),
        "torn": ("text/html\r\nContent-Encoding: gzip", b"no gzip", None),
        "unknown": ("text/html\r\nContent-Encoding: no-such", b"x", None),
    }

    def make_record(url, content_type, body):
        headers = {
            "WARC-Record-ID": url,
            "WARC-Target-URI": url,
            "Content-Type": "application/http",
        }
        return encode_record(
            headers,
            f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\n\r\n".encode() + body,
            1,
        )

    records = [
        make_record(url, content_type, body)
        for url, (content_type, body, _) in responses.items()
    ]
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": "again",
        "WARC-Target-URI": "again",
        "WARC-Refers-To": "gzip",
    }
    records += [
        make_record("picture", "image/png", b"x"),
        encode_record(revisit_headers, b"", 1),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    pages = extract_html_pages(
        resolve_revisits(read_archives(find_archives(spark, str(tmp_path))))
    ).collect()
    assert {page.url: page.html for page in pages} == {
        url: row[2] for url, row in responses.items()
    } | {"again": html}
    assert len({page.page_id for page in pages}) == len(pages)


def test_empty_input_yields_no_records(spark, tmp_path):
    files = write_archives(spark.createDataFrame([], PAGES), str(tmp_path))
    assert resolve_revisits(read_archives(files)).collect() == []
