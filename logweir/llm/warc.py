"""Write pages to WARC archives and read archives with segmented and chunked records.

All I/O uses Spark's built-in readers and writers, so any Spark-supported file system works and task retries do not
produce duplicate output. Each task holds one compressed archive in memory at a time.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logweir.llm import warc_format
from logweir.llm.lookups import join_lookup
from logweir.llm.text import let
from logweir.sources.filesystem import ManagedFolder
from logweir.sources.scratch import materialize

PAGE_ID_FIELD = "Logweir-Page-ID"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 512

_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_SEGMENT_SCHEMA = pa.schema({"fields": _FIELDS_TYPE, "block": pa.binary()})
_RECORD_SCHEMA = pa.schema(
    {
        "fields": _FIELDS_TYPE,
        "segments": pa.int32(),
        "fault": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    location: str,
    date: str,
    segment_bytes: int = 8192,
    chunk_bytes: int = 4096,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) to a new folder, as one ``.warc.gz`` file per task.

    `date` is the capture timestamp, e.g. ``2024-01-31T12:00:00Z``. Among pages with identical HTML, the one with the
    smallest ID is written as a response and the rest as revisits of it. Responses use chunked transfer encoding and
    are split into continuation records beyond `segment_bytes`, so record size is bounded regardless of page size.

    Null HTML is treated as empty, a null URL becomes ``about:blank``, and null IDs sort last. Duplicate rows are each
    written with the same record ID. Other columns are ignored. Empty input produces an archive with no records.
    """
    if min(segment_bytes, chunk_bytes) < 1:
        raise ValueError("segments and chunks need at least one byte")
    folder = ManagedFolder(pages.sparkSession, location)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    uri = F.regexp_replace(
        F.make_valid_utf8(F.coalesce("url", F.lit("about:blank"))),
        r"[\x00-\x20]",
        "%20",
    )
    page_hash = F.md5(F.to_json(F.struct("page_id", "url", F.xxhash64(payload))))
    record_id = F.regexp_replace(
        page_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
    )
    pages = pages.select(
        record_id.alias("record_id"),
        "page_id",
        uri.alias("uri"),
        payload.alias("payload"),
    )
    serialized = (
        join_lookup(pages, _find_revisits(pages), "record_id", "left")
        .withColumn("digest", base32_sha1(F.col("payload")))
        .mapInArrow(
            partial(_serialize_pages, date, segment_bytes, chunk_bytes),
            "members binary",
        )
    )
    # Spark's only raw writer appends a separator to each row, so rows omit their final zero byte and lineSep adds it.
    serialized.select(F.col("members").cast("string")).write.mode("append").text(
        location, "none", lineSep="\0"
    )
    folder.change_suffix(".txt", ".warc.gz")


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read the plain or gzipped archives at `location` into one row per logical record, reassembling segments.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``, all ``fields`` keyed by lowercase name, the number
    of ``segments``, ``http_head`` and the de-chunked ``payload``. A non-HTTP block is returned as the payload.
    Segments may be in any file, out of order or duplicated. Only segments are shuffled, with one group per record.

    Corrupt records do not fail the read. They have a null payload and one of the ``fault`` values
    ``unreadable record``, ``missing segment``, ``conflicting segments``, ``wrong total length`` or ``broken chunks``.
    """
    archives = spark.read.format("binaryFile").load(location).select("content")
    unsegmented = archives.mapInArrow(
        _read_unsegmented_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    segments = archives.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    return unsegmented.union(
        _reassemble_segments(segments).mapInArrow(
            _decode_blocks, from_arrow_schema(_RECORD_SCHEMA)
        )
    ).selectExpr(
        "fields['warc-record-id'] AS record_id",
        "fields['warc-type'] AS record_type",
        "fields['warc-target-uri'] AS url",
        "fields['warc-refers-to'] AS refers_to",
        "*",
    )


def payload_index(records: DataFrame) -> DataFrame:
    """Return the full payload length and digest of each distinct response and revisit, computed from the bytes read.

    A revisit inherits both from its response and has that page's ID as ``refers_to``. They are null if the response
    is missing.
    """
    payload_stats = materialize(
        records.where(F.col("record_type").isin("response", "revisit"))
        .select(
            F.col("fields")[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            F.coalesce("refers_to", "record_id").alias("response_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            base32_sha1(F.col("payload")).alias("payload_digest"),
            *("record_id", "record_type", "segments", "fault"),
        )
        .distinct()
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    responses = payload_stats.where("record_type = 'response'").selectExpr(
        "response_id", "page_id AS original", *payload_columns
    )
    resolved = join_lookup(
        payload_stats.drop(*payload_columns),
        responses,
        "response_id",
        "left",
        spread_by="record_id",
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id", *payload_columns, "record_type", refers_to, "segments", "fault"
    )


def base32_sha1(payload: Column) -> Column:
    def encode(digest: Column) -> Column:
        digits = F.concat(
            *(
                F.lpad(F.conv(F.substring(digest, pos, 10), 16, 32), 8, "0")
                for pos in range(1, 41, 10)
            )
        )
        return F.translate(
            digits,
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return let(F.sha1(payload), encode)


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Find records that duplicate an earlier page's payload, with that ``original``. Only digests are shuffled."""
    page = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "record_id", "uri")
    digests = materialize(
        pages.select(
            F.unhex(F.sha2("payload", 256)).alias("content"), page.alias("page")
        )
    )
    digest_groups = digests.groupBy("content").agg(
        F.min("page").alias("original"), F.count("*").alias("pages")
    )
    return (
        join_lookup(
            digests, digest_groups.where("pages > 1"), "content", spread_by="page"
        )
        .where("page != original")
        .selectExpr(
            "page.record_id",
            "original.record_id AS original_id",
            "original.uri AS original_uri",
        )
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin ID, sort them by segment number, and validate their count and total length."""
    parts = segments.selectExpr(
        "coalesce(fields['warc-segment-origin-id'], fields['warc-record-id'], sha1(block)) AS origin",
        """named_struct('number', try_cast(fields['warc-segment-number'] AS int), 'block', string(block),
                        'total', try_cast(fields['warc-segment-total-length'] AS long)) AS part""",
        "fields",
    )
    grouped = parts.groupBy("origin").agg(
        F.sort_array(F.collect_set("part")).alias("parts"),
        F.min_by("fields", "part.number").alias("fields"),
    )
    return grouped.withColumn(
        "block", F.expr("binary(concat_ws('', parts.block))")
    ).selectExpr(
        "fields",
        "size(parts) AS segments",
        """CASE WHEN size(array_distinct(parts.number)) < size(parts) THEN 'conflicting segments'
                WHEN parts.number != sequence(1, size(parts)) OR element_at(parts, -1).total IS NULL
                    THEN 'missing segment'
                WHEN element_at(parts, -1).total != octet_length(block) THEN 'wrong total length' END AS fault""",
        "block",
    )


def _serialize_pages(
    date: str, segment_bytes: int, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def serialize_page(page: dict) -> tuple[bytes]:
        compressed = b"".join(
            warc_format.encode_gzip_record(*record)
            for record in _page_to_records(page, date, segment_bytes, chunk_bytes)
        )
        # Gzip members end with their little-endian size. At 16 MB or more, add an empty member to end on a zero byte.
        return (
            (
                compressed + zlib.compress(b"", wbits=31)
                if compressed[-1]
                else compressed
            )[:-1],
        )

    return _batch_rows(
        map(serialize_page, _iter_rows(batches)), pa.schema({"members": pa.binary()})
    )


def _page_to_records(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    """Yield the header fields and content block of each WARC record for a page."""
    common_fields = {"WARC-Date": date, "WARC-Target-URI": page["uri"]}
    fields = {
        "WARC-Type": "revisit" if page["original_id"] else "response",
        "WARC-Record-ID": page["record_id"],
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Refers-To": page["original_id"],
        "WARC-Refers-To-Target-URI": page["original_uri"],
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    if page["original_id"]:
        yield {**fields, "WARC-Profile": _REVISIT_PROFILE}, _HTTP_HEADER
        return
    block = _HTTP_HEADER + warc_format.encode_chunked(page["payload"], chunk_bytes)
    yield {
        **fields,
        "WARC-Segment-Number": 1 if len(block) > segment_bytes else None,
    }, block[:segment_bytes]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{page['record_id'][:-1]}#{segment_number}>",
            **common_fields,
            "WARC-Segment-Origin-ID": page["record_id"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield continuation, block[start : start + segment_bytes]


def _iter_stored_records(
    batches: Iterator[pa.RecordBatch], segmented: bool
) -> Iterator[tuple[dict, bytes | None]]:
    for archive in (archive for batch in batches for archive in batch["content"]):
        for fields, block in warc_format.records(archive.as_py()):
            if segmented == ("warc-segment-number" in fields and block is not None):
                yield fields, block


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batch_rows(_iter_stored_records(batches, segmented=True), _SEGMENT_SCHEMA)


def _read_unsegmented_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = _iter_stored_records(batches, segmented=False)
    decoded = (
        _decode_record(fields, 1, "unreadable record" if block is None else None, block)
        for fields, block in records
    )
    return _batch_rows(decoded, _RECORD_SCHEMA)


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoded = (
        _decode_record(dict(row.pop("fields") or ()), **row)
        for row in _iter_rows(batches)
    )
    return _batch_rows(decoded, _RECORD_SCHEMA)


def _decode_record(
    fields: dict, segments: int, fault: str | None, block: bytes | None
) -> tuple:
    if fault or not fields.get("content-type", "").lower().startswith(
        "application/http"
    ):
        return fields, segments, fault, None, None if fault else block
    header, payload = warc_format.split_http(block)
    return (
        fields,
        segments,
        "broken chunks" if payload is None else None,
        header.decode("latin-1"),
        payload,
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _batch_rows(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded Arrow batches, assuming the last value dominates each row's size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[-1] or b"") + _BYTES_PER_ROW
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
