"""Read and write WARC files, with support for segmented records, chunked encoding and revisit records.

Tasks stream files directly to and from a folder shared by all executors. A record's segments may span multiple
files, so segments are shuffled by origin record id; unsegmented records need no shuffle.
"""

import base64
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from porchlight.functions.ids import stable_uuid
from porchlight.llm.staging import shuffle_cleanup, stored, join_lookup
from porchlight.llm.texts import iter_chunks, null_to_empty
from porchlight.llm.warc_format import (
    CorruptRecordError,
    parse_content_headers,
    decode_records,
    encode_record,
    extract_http_payload,
    build_http_response,
    decode_page_text,
    payload_digest,
)
from porchlight.operators.keyed import first_per_key
from porchlight.sources.buckets import open_store, split_location
from porchlight.sources.files import qualify_location

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "content_type": pa.string(),
        "content_encoding": pa.string(),
        "problem": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)
_CONTENT_COLUMNS = ("payload", "payload_digest", "content_type", "content_encoding")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_SHA1_DIGEST = re.compile(r"sha1:([A-Z2-7]{32})")
_MAX_BATCH_BYTES = 4 << 20
_MAX_BATCH_ROWS = 2000


class ArchiveLayout(NamedTuple):
    """File size, record framing and compression settings. They do not affect the data that is read back."""

    file_bytes: int = 128 << 20
    segment_bytes: int = 16 << 10
    chunk_bytes: int | None = 4 << 10
    gzip_level: int = 1


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``, and return the file manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id (nulls last,
    ties broken by URL) is written as a response and the rest as revisits. Null HTML becomes an empty payload, a null
    URL becomes ``about:blank``, and duplicate rows produce duplicate records. Empty input produces no archives.

    The manifest has ``path``, ``records`` and ``segments`` columns and is also saved to ``<folder>/manifest``. It
    includes only files from successful tasks, so readers should use it instead of listing the folder.
    """
    spark = pages.sparkSession
    folder = qualify_location(spark, folder)
    payload = null_to_empty("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    ).withColumn("record", stable_uuid(F.to_json(F.struct("page_id", "url", "sha1"))))
    first_capture = F.min(
        F.struct(F.col("page_id").isNull(), "page_id", "url", "record")
    )
    originals = (
        captures.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(first_capture["record"].alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    manifest = join_lookup(captures, stored(originals), ["sha1"]).mapInArrow(
        partial(_write_files, folder, date, layout),
        "path string, records long, segments long",
    )
    with shuffle_cleanup(spark):
        manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file in a folder written by another tool."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(folder).select("path")


def read_archives(files: DataFrame) -> DataFrame:
    """Read WARC files into one row per record, reassembling segments and stripping HTTP framing from payloads.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``, ``payload``,
    ``payload_digest``, ``content_type``, ``content_encoding`` and ``problem``. A record with missing or conflicting
    segments, an incorrect total length, malformed chunks or a digest mismatch has a null payload, with the reason in
    ``problem``. Revisit records have no payload of their own. A truncated or non-WARC file fails the job.
    """
    unsegmented = _read_files(files, _parse_unsegmented_records, _RECORD_SCHEMA)
    segment_files = (
        files.where(F.col("segments") > 0) if "segments" in files.columns else files
    )
    segments = _read_files(segment_files, _parse_segments, _SEGMENT_SCHEMA).repartition(
        "origin"
    )
    sorted_segments = segments.sortWithinPartitions("origin", "number")
    return unsegmented.unionByName(
        sorted_segments.mapInArrow(
            lambda batches: _to_record_batches(
                _reassemble_segments(batches), _RECORD_SCHEMA
            ),
            unsegmented.schema,
        )
    )


def resolve_revisits(
    records: DataFrame, inherited_columns: Sequence[str] = _CONTENT_COLUMNS
) -> DataFrame:
    """Copy ``inherited_columns`` to each revisit from its original record, and add that page's id as ``refers_to``.

    If the original is not in ``records``, the revisit's ``problem`` is set to ``original missing``.
    """
    records = stored(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).select(
        F.struct("*").alias("row"), F.col("refers_to_record").alias("target")
    )
    target_counts = revisits.groupBy("target").agg(F.count("*").alias("copies"))
    candidates = records.where(~is_revisit).select(
        F.col("record_id").alias("target"),
        F.struct("page_id", "problem", *inherited_columns).alias("original"),
    )
    originals = first_per_key(
        candidates, ["target"], ["original.problem"], 1, "place"
    ).drop("place")
    joined = join_lookup(
        revisits, stored(target_counts.join(originals, "target", "left")), ["target"]
    )
    columns = {
        name: F.col("original" if name in inherited_columns else "row")[name]
        for name in records.columns
    }
    columns["problem"] = F.when(
        F.col("original").isNull(), "original missing"
    ).otherwise(F.col("original.problem"))
    columns["refers_to"] = F.col("original.page_id")
    resolved = joined.select(*(column.alias(name) for name, column in columns.items()))
    return (
        records.where(~is_revisit)
        .withColumn("refers_to", F.lit(None).cast("long"))
        .union(resolved)
    )


def extract_html_pages(records: DataFrame) -> DataFrame:
    """Decompress and decode the records with an HTML payload, returning ``page_id``, ``url`` and ``html``.

    A missing page id falls back to a hash of the record id. ``html`` is null if the payload cannot be decompressed.
    Corrupt records and unresolved revisits have no payload and are dropped.
    """

    @F.arrow_udf("string")
    def decode_html(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            map(pa.RecordBatch.from_struct_array, batches), "payload"
        ):
            yield pa.array(
                [decode_page_text(**row) for row in chunk.to_pylist()], pa.string()
            )

    is_html = F.col("payload").isNotNull() & F.col("content_type").rlike(
        r"(?i)^(text/html|application/xhtml\+xml)"
    )
    html = decode_html(F.struct("payload", "content_type", "content_encoding")).alias(
        "html"
    )
    return records.where(is_html).select(
        F.coalesce("page_id", F.xxhash64("record_id")).alias("page_id"), "url", html
    )


def _write_files(
    folder: str, date: str, layout: ArchiveLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store = open_store(folder)
    captures = (
        row for chunk in iter_chunks(batches, "payload") for row in chunk.to_pylist()
    )
    records = (
        record
        for capture in _mark_revisits_and_duplicates(captures)
        for record in _build_capture_records(capture, date, layout)
    )
    for first_record in records:
        file_name = f"files/{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        segment_count = 0
        bytes_written = 0
        with store.write(file_name, None) as stream:
            for headers, block in chain([first_record], records):
                bytes_written += stream.write(
                    encode_record(headers, block, layout.gzip_level)
                )
                record_count += 1
                segment_count += "WARC-Segment-Number" in headers
                if bytes_written >= layout.file_bytes:
                    break
        yield pa.record_batch(
            {
                "path": [f"{folder}/{file_name}"],
                "records": [record_count],
                "segments": [segment_count],
            }
        )


def _mark_revisits_and_duplicates(
    captures: Iterable[dict[str, Any]],
) -> Iterator[dict[str, Any]]:
    """Flag revisits and assign new record ids to duplicate rows, so their segments don't all go to one reader task."""
    seen_ids = set()
    for capture in captures:
        record_id = capture["record"]
        is_revisit = capture["original"] not in (None, record_id)
        yield {
            **capture,
            "record": str(uuid.uuid4()) if record_id in seen_ids else record_id,
            "is_revisit": is_revisit,
        }
        seen_ids.add(record_id)


def _build_capture_records(
    capture: dict[str, Any], date: str, layout: ArchiveLayout
) -> Iterator[tuple[dict[str, Any], bytes]]:
    record_id = f"<urn:uuid:{capture['record']}>"
    url = _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), capture["url"] or "about:blank"
    )
    common_headers = {"WARC-Date": date, "WARC-Target-URI": url}
    headers = {
        "WARC-Record-ID": record_id,
        **common_headers,
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(capture['sha1'])).decode()}",
    }
    if capture["is_revisit"]:
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:uuid:{capture['original']}>",
        }
        yield {"WARC-Type": "revisit", **headers, **revisit_headers}, b""
        return
    block = build_http_response(capture["payload"], layout.chunk_bytes)
    first, *rest = (
        block[start : start + layout.segment_bytes]
        for start in range(0, len(block), layout.segment_bytes)
    )
    segment_headers = {"WARC-Segment-Number": 1} if rest else {}
    yield {
        "WARC-Type": "response",
        **headers,
        "Content-Type": "application/http;msgtype=response",
        **segment_headers,
    }, first
    for segment_number, segment in enumerate(rest, 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.UUID(capture['record']), str(segment_number)).urn}>",
            **common_headers,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number > len(rest) else None
            ),
        }
        yield continuation_headers, segment


def _read_files(
    files: DataFrame,
    parse_records: Callable[..., Iterator[dict[str, Any]]],
    schema: pa.Schema,
) -> DataFrame:
    """Convert each file's records to rows with ``parse_records``, using one task per file."""

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            root, key = split_location(path)
            with pa.input_stream(
                open_store(root).read(key), "gzip" if path.endswith(".gz") else None
            ) as stream:
                try:
                    yield from _to_record_batches(
                        parse_records(
                            decode_records(io.BufferedReader(stream, 1 << 20))
                        ),
                        schema,
                    )
                except (CorruptRecordError, OSError) as error:
                    raise OSError(f"cannot read {path}: {error}") from error

    paths = files.select("path")
    return paths.repartitionByRange(max(1, paths.count()), "path").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _parse_unsegmented_records(
    records: Iterable[tuple[dict[str, str], bytes]],
) -> Iterator[dict[str, Any]]:
    return (
        _parse_record(headers, block)
        for headers, block in records
        if "warc-segment-number" not in headers
    )


def _parse_segments(
    records: Iterable[tuple[dict[str, str], bytes]],
) -> Iterator[dict[str, Any]]:
    for headers, block in records:
        if "warc-segment-number" in headers:
            origin_id = headers.get("warc-segment-origin-id") or headers.get(
                "warc-record-id"
            )
            segment_number = _parse_int_header(headers, "warc-segment-number")
            yield {
                "origin": origin_id,
                "number": segment_number,
                "headers": headers,
                "block": block,
            }


def _reassemble_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Reassemble records from segments sorted by origin and number. Duplicate records are emitted once per copy."""
    rows = (row for chunk in iter_chunks(batches, "block") for row in chunk.to_pylist())
    for origin_id, segments in groupby(rows, itemgetter("origin")):
        headers, blocks, copy_count, total_length, problem = (
            {"warc-record-id": origin_id},
            {},
            0,
            None,
            None,
        )
        for segment in segments:
            if segment["number"] == 1:
                headers, copy_count = dict(segment["headers"]), copy_count + 1
            if (
                blocks.setdefault(segment["number"], segment["block"])
                != segment["block"]
            ):
                problem = "conflicting segments"
            total_length = _parse_int_header(
                dict(segment["headers"]), "warc-segment-total-length"
            )
        if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
            problem = "missing segment"
        elif total_length != sum(map(len, blocks.values())):
            problem = "wrong total length"
        record = _parse_record(headers, b"".join(blocks.values()), problem)
        yield from (record for _ in range(max(copy_count, 1)))


def _parse_record(
    headers: dict[str, str], block: bytes, problem: str | None = None
) -> dict[str, Any]:
    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": _parse_int_header(headers, "warc-page-id"),
        "url": headers.get("warc-target-uri"),
        "refers_to_record": headers.get("warc-refers-to"),
        "problem": problem,
    }
    if problem or record["record_type"] == "revisit":
        return record
    is_http = headers.get("content-type", "").startswith("application/http")
    record |= (
        parse_content_headers(block)
        if is_http
        else {"content_type": headers.get("content-type")}
    )
    try:
        payload = extract_http_payload(block) if is_http else block
    except CorruptRecordError as error:
        return {**record, "problem": str(error)}
    digest = payload_digest(payload)
    declared_digest = _SHA1_DIGEST.fullmatch(headers.get("warc-payload-digest", ""))
    if declared_digest and declared_digest[1] != digest:
        return {**record, "problem": "wrong payload digest"}
    return {**record, "payload": payload, "payload_digest": digest}


def _parse_int_header(headers: dict[str, str], name: str) -> int | None:
    value = headers.get(name, "")
    return (
        int(value)
        if value.removeprefix("-").isdecimal() and -(2**63) <= int(value) < 2**63
        else None
    )


def _to_record_batches(
    rows: Iterable[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or row.get("block") or b"")
        if buffered_bytes >= _MAX_BATCH_BYTES or len(buffer) >= _MAX_BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
