"""Write pages to WARC archives and read them back, with support for segmented records.

An oversized record is stored as a first segment plus ``continuation`` records, which may be in
any file. The reader decodes unsegmented records map-side. Only segments are shuffled: they are
grouped by origin id, sorted, validated against the declared total length, and then stripped of
their chunked transfer encoding like any other record.
"""

import gzip
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.llm.corpus import sanitize_text
from orderlake.llm.warc_format import (
    WarcFormatError,
    encode_chunked,
    format_record,
    extract_http_payload,
    parse_int64,
    parse_records,
    sha1_base32,
)
from orderlake.operators.skew import lookup_join
from orderlake.sources.parquet import get_write_options
from orderlake.sources.scratch import materialize
from orderlake.sources.storage import Folder, parallel_for_each

_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
# The standard WARC profile for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters that need no percent-encoding in a URI.
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to_record": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_FIELDS = {
    "page_id": "page-id",
    "segment_no": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("archive", *_TEXT_FIELDS, "fault"), pa.string()),
        **dict.fromkeys((*_NUMBER_FIELDS, "payload_bytes"), pa.int64()),
        **dict.fromkeys(("block", "payload"), pa.binary()),
    }
)
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class FramingConfig:
    """Maximum sizes of an HTTP chunk (``chunk_bytes``) and a WARC segment (``segment_bytes``)."""

    chunk_bytes: int = 4096
    segment_bytes: int = 8192


def write_warc(
    pages: DataFrame,
    location: str,
    *,
    min_revisit_bytes: int = 0,
    framing: FramingConfig = FramingConfig(),
    pages_per_archive: int = 5000,
    captured_at: datetime | None = None,
) -> None:
    """Append ``.warc.gz`` files to a folder, with one individually gzipped record per row.

    ``pages`` has an integer ``page_id``, a ``url`` and ``html`` (null is treated as empty).
    Payloads of at least ``min_revisit_bytes`` are deduplicated by grouping only their digests: the
    page with the lowest id becomes a ``response`` and the rest ``revisit`` records. Files are read
    whole, so each is capped at ``pages_per_archive`` pages regardless of partition size.

    A null URL becomes ``about:blank``, and invalid URI characters are percent-encoded. A page with
    a null id is never a revisit target. Duplicate rows are all written, with the same record id.
    """
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    duplicates = pages.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = duplicates.agg(
        F.min("page_id").alias("first_id"), count("*").alias("pages")
    )
    duplicates = materialize(
        duplicates.where(col("pages") > 1).drop("pages"), "repeats"
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    @arrow_udf("binary")
    def encode_pages(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns, strict=True))
        return pa.array(
            [_gzip_line(_build_page_records(*row, date, framing)) for row in rows],
            pa.binary(),
        )

    # Spark's text writer accepts raw bytes, supports any file system and commits each task once.
    lines = pages.join(duplicates, "digest", "left").select(
        encode_pages("page_id", "url", "payload", "first_id").cast("string")
    )
    folder = Folder(pages.sparkSession, location)

    def publish(part_file: str) -> None:
        folder.publish_file(
            part_file, f"{part_file.split('/')[1].removesuffix('.txt')}.warc.gz"
        )

    with folder.draft() as staging_dir:
        writer = lines.write.options(**get_write_options(folder.location))
        writer = writer.option("maxRecordsPerFile", pages_per_archive)
        writer.text(folder / staging_dir, compression="none", lineSep="\0")
        parallel_for_each(publish, folder.find(f"{staging_dir}/part-*"))


def read_warc(
    spark: SparkSession, location: str, *, payloads: bool = True
) -> DataFrame:
    """Read the plain or gzipped archives at ``location`` into one row per reassembled record.

    The columns are ``archive``, ``record_id``, ``record_type``, ``url``, ``date``,
    ``content_type``, ``page_id``, ``refers_to_record``, ``payload_bytes``, ``payload_digest``
    (base32 SHA-1) and, if ``payloads`` is true, ``payload``. Of the payload columns, a revisit has
    only the digest. Each archive must fit in a task's memory. The records are materialized, so
    reading, reassembly and decoding run only once even if the result is reused.

    Corrupt data never fails the job. A record with missing segments or an invalid length, framing
    or digest has a ``fault`` and no payload. Parsing of an archive stops at the first unreadable
    section and emits a fault-only row. Continuations are deduplicated, and a location with no
    archives returns no rows.
    """
    schema = from_arrow_schema(_RECORD_SCHEMA)
    files = spark.read.format("binaryFile").load(location).select("path", "content")
    records = files.mapInArrow(
        lambda batches: _to_record_batches(_parse_archives(batches), payloads), schema
    )
    records = materialize(records, "records")
    is_segment = col("origin_id").isNotNull()
    reassembled = _join_segments(records.where(is_segment)).mapInArrow(
        partial(_decode_joined, payloads=payloads), schema
    )
    reassembled = materialize(reassembled, "joined-records")
    drop_cols = [
        "origin_id",
        "segment_no",
        "total_length",
        "block",
        *["payload"] * (not payloads),
    ]
    return records.where(~is_segment).union(reassembled).drop(*drop_cols)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Copy each response's payload columns to its revisits, and its page id as ``refers_to``.

    ``records`` come from :func:`read_warc`. Revisits of a missing or corrupt response get a fault.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where(
        (col("record_type") == "response") & col("fault").isNull()
    )
    responses = responses.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min(struct("page_id", *payload_cols)).alias("response")
    )
    revisits = lookup_join(
        records.where(is_revisit), responses, ["refers_to_record"], "left"
    )
    revisits = revisits.withColumns(
        {
            **{name: col("response")[name] for name in payload_cols},
            "refers_to": col("response.page_id"),
            "fault": when(col("response").isNull(), "response missing"),
        }
    )
    return records.where(~is_revisit).unionByName(revisits.drop("response"), True)


def _build_page_records(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    first_id: int | None,
    date: str,
    framing: FramingConfig,
) -> Iterator[bytes]:
    """Yield the serialized records for one page: a revisit, a response or response segments."""
    digest = sha1_base32(payload)
    origin_id = _record_id(page_id, digest, 1)
    capture_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARS),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        **capture_fields,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if first_id not in (None, page_id):
        fields |= {"WARC-Type": "revisit", "WARC-Profile": _REVISIT_PROFILE}
        fields["WARC-Refers-To"] = _record_id(first_id, digest, 1)
        yield format_record(fields, _HTTP_HEADER)
        return

    block = _HTTP_HEADER + encode_chunked(payload, framing.chunk_bytes)
    offsets = range(0, len(block), framing.segment_bytes)
    for segment_no, offset in enumerate(offsets, 1):
        if segment_no > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(page_id, digest, segment_no),
                **capture_fields,
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_no == len(offsets) else None
                ),
            }
        fields["WARC-Segment-Number"] = segment_no if len(offsets) > 1 else None
        yield format_record(fields, block[offset : offset + framing.segment_bytes])


def _record_id(page_id: int | None, digest: str, segment_no: int) -> str:
    """Return a deterministic record id, so task retries and revisits can recompute it."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page_id}/{digest}/{segment_no}')}>"


def _gzip_line(records: Iterator[bytes]) -> bytes:
    """Gzip each record and drop the final zero byte, which the text writer adds as ``lineSep``.

    A gzip member ends with its little-endian uncompressed size, so the last byte is nonzero for
    records of 16 MB or more. In that case an empty member is appended.
    """
    members = b"".join(gzip.compress(record, 4, mtime=0) for record in records)
    return (members + gzip.compress(b"", mtime=0) if members[-1] else members)[:-1]


def _parse_archives(files: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each file's records, with ``origin_id`` set on every segment including the first."""
    for batch in files:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            try:
                for fields, block in parse_records(content.as_py()):
                    record = {
                        column: fields.get(name)
                        for column, name in _TEXT_FIELDS.items()
                    }
                    for column, name in _NUMBER_FIELDS.items():
                        record[column] = parse_int64(fields.get(name))
                    if record["segment_no"] == 1:
                        record["origin_id"] = record["record_id"]
                    yield record | {"archive": path, "block": block}
            except WarcFormatError as error:
                yield {"archive": path, "fault": str(error)}


def _join_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segments into one record per origin, setting ``fault`` if validation fails."""
    is_first = col("segment_no") == 1
    header = struct("archive", "page_id", *_TEXT_FIELDS).dropFields(
        "origin_id", "record_id"
    )
    grouped = segments.groupBy("origin_id").agg(
        sort_array(collect_set(struct("segment_no", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
        F.min(when(is_first, header)).alias("head"),
        count_if(is_first).alias("copies"),
    )
    parts = col("parts")
    length = aggregate(
        parts, lit(0).cast("long"), lambda acc, x: acc + F.length(x["block"])
    )
    is_complete = parts["segment_no"] == sequence(lit(1), size(parts).cast("long"))
    fault = when(
        ~is_complete | col("total_length").isNull(), "segments missing or in conflict"
    )
    fault = fault.when(length != col("total_length"), "wrong total length")
    return grouped.select(
        "head.*",
        col("origin_id").alias("record_id"),
        fault.alias("fault"),
        # array_join only accepts strings, but the casts preserve the raw bytes.
        array_join(parts["block"].cast("array<string>"), "")
        .cast("binary")
        .alias("block"),
        greatest("copies", lit(1)).alias("copies"),
    )


def _decode_joined(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    records = (
        row
        for batch in batches
        for row in batch.to_pylist()
        for _ in range(row["copies"])
    )
    return _to_record_batches(records, payloads)


def _to_record_batches(
    records: Iterator[dict], payloads: bool
) -> Iterator[pa.RecordBatch]:
    """Yield batches of a few megabytes, decoding whole records and passing segments through."""
    rows, batch_bytes = [], 0
    for record in records:
        rows.append(
            record
            if record.get("origin_id") is not None
            else _decode_record(record, payloads)
        )
        batch_bytes += 1024 + len(record.get("block", b""))
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _decode_record(record: dict, keep_payload: bool) -> dict:
    """Replace a complete record's block with its payload, verifying the digest."""
    algorithm, _, expected = (record.get("payload_digest") or "").upper().partition(":")
    expected = expected if algorithm == "SHA1" and len(expected) == 32 else None
    block = record.get("block")
    record = record | {"block": None, "payload_digest": expected}
    if record.get("fault") or record["record_type"] == "revisit":
        return record
    is_http = (record["content_type"] or "").lower().startswith("application/http")
    try:
        payload = extract_http_payload(block) if is_http else block
    except WarcFormatError as error:
        return record | {"fault": str(error)}
    digest = sha1_base32(payload)
    if expected not in (None, digest):
        return record | {"fault": "wrong digest"}
    output_payload = payload if keep_payload else None
    return record | {
        "payload": output_payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }
