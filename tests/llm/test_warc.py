import gzip
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm import plans, plans_sql
from orderlake.llm.warc import FramingConfig, read_warc, resolve_revisits, write_warc
from orderlake.llm.warc_format import (
    WarcFormatError,
    encode_chunked,
    format_record,
    extract_http_payload,
    parse_records,
)
from tests.llm.support import generate_text, sql, with_colliding_columns
from tests.support import assert_rows_equal, make_df, collect_rows

CHUNKED_HEAD = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\nServer: x\r\n\r\n"


def make_pages_df(spark, rows):
    return with_colliding_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def make_segmented_response(
    name: str, block: bytes, total_length: int | None = None, **extra_headers
) -> list[bytes]:
    """Build a synthetic three-segment WARC response, as a third-party crawler might write it."""
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    continuation_headers = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": name}
    last_headers = continuation_headers | {
        "WARC-Segment-Total-Length": total_length or len(block)
    }
    segments = [
        (first_headers | extra_headers, block[:20]),
        (continuation_headers, block[20:63]),
        (last_headers, block[63:]),
    ]
    return [
        format_record(headers | {"WARC-Segment-Number": n}, body)
        for n, (headers, body) in enumerate(segments, 1)
    ]


def test_sample_corpus_round_trip_matches_sql_reference(spark, corpus):
    expected = sql(corpus, plans_sql.WARC_ROUND_TRIP, "pages")
    assert_rows_equal(plans.warc_round_trip(spark, corpus), collect_rows(expected))


def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large):
    adversarial_text = "é😀\0\r\n\r\nWARC/1.1\r\n0\r\n\r\n" * 40
    long_text = generate_text(1, 200_000)
    rows = [
        (3, "http://a/é b\r\nX: y", adversarial_text),
        (1, None, adversarial_text),
        (1, None, adversarial_text),
    ]
    rows += [
        (5, "u", None),
        (4, "u", ""),
        (None, "u", ""),
        (None, "u", "alone"),
        (6, "u", long_text),
    ]
    write_warc(
        make_pages_df(spark, rows), str(tmp_path), framing=FramingConfig(70, 500)
    )
    expected = [
        (3, "http://a/%C3%A9%20b%0D%0AX:%20y", adversarial_text, "revisit", 1),
        *[(1, "about:blank", adversarial_text, "response", None)] * 2,
        (5, "u", "", "revisit", 4),
        (4, "u", "", "response", None),
        (None, "u", "", "revisit", 4),
        (None, "u", "alone", "response", None),
        (6, "u", long_text, "response", None),
    ]
    assert_rows_equal(
        resolve_revisits(read_warc(spark, str(tmp_path))),
        [
            (page_id, url, text.encode(), *rest, None)
            for page_id, url, text, *rest in expected
        ],
        *("page_id", "url", "payload", "record_type", "refers_to", "fault"),
    )


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "x" * 600), (4, "u", "x" * 600)]
    write_warc(
        make_pages_df(spark, rows),
        str(tmp_path),
        min_revisit_bytes=3,
        framing=FramingConfig(99, 300),
    )
    record_types = []
    for path in tmp_path.iterdir():
        assert path.name.endswith(".warc.gz")
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            [(fields, _)] = parse_records(decompressor.decompress(remaining))
            assert decompressor.eof
            record_types.append(fields["warc-type"])
            remaining = decompressor.unused_data
    assert sorted(record_types) == ["continuation"] * 2 + ["response"] * 3 + ["revisit"]


def test_single_partition_writes_multiple_complete_archives(spark, tmp_path):
    rows = [(n, "u", generate_text(n, 100)) for n in range(10)]
    pages = make_pages_df(spark, rows).coalesce(1)
    write_warc(
        pages, str(tmp_path), framing=FramingConfig(99, 300), pages_per_archive=3
    )
    page_counts = [
        gzip.decompress(path.read_bytes()).count(b"Page-ID")
        for path in tmp_path.iterdir()
    ]
    assert max(page_counts) <= 3
    expected = [(n, text.encode(), None) for n, _, text in rows]
    assert_rows_equal(
        read_warc(spark, str(tmp_path)), expected, "page_id", "payload", "fault"
    )


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    # The archives are deliberately corrupted.
    block = (
        CHUNKED_HEAD
        + b"5;name=x\r\nhello\r\nA\r\n wide web!\r\n0\r\nTrailer: y\r\n\r\n"
    )
    valid, missing_middle, missing_first, missing_last = (
        make_segmented_response(n, block) for n in ("good", "gap", "head", "end")
    )
    records_a = [
        valid[2],
        valid[1],
        missing_middle[0],
        missing_middle[2],
        *missing_first[1:],
        *missing_last[:2],
    ]
    records_b = [
        valid[1],
        valid[0],
        *make_segmented_response("long", block, 999),
        *make_segmented_response("cut", block[:-20]),
    ]
    records_b += make_segmented_response(
        "digest", block, **{"WARC-Payload-Digest": f"sha1:{'A' * 32}"}
    )
    records_b += [
        format_record({"WARC-Type": "warcinfo", "WARC-Record-ID": "info"}, b"by: hand")
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a) + valid[0][:-9])
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records_b)))
    (tmp_path / "c.warc.gz").write_bytes(b"\x1f\x8bnot gzip at all")
    expected = [
        ("good", b"hello wide web!", None),
        ("info", b"by: hand", None),
        *[
            (record_id, None, "segments missing or in conflict")
            for record_id in ("gap", "head", "end")
        ],
        ("long", None, "wrong total length"),
        ("cut", None, "bad chunk"),
        ("digest", None, "wrong digest"),
        (None, None, "archive cut off"),
        (None, None, "bad compression"),
    ]
    assert_rows_equal(
        read_warc(spark, str(tmp_path)), expected, "record_id", "payload", "fault"
    )


def test_unresolved_revisit_reports_missing_response(spark, tmp_path):
    record = format_record({"WARC-Type": "revisit", "WARC-Refers-To": "gone"}, b"")
    (tmp_path / "a.warc").write_bytes(record)
    assert_rows_equal(
        resolve_revisits(read_warc(spark, str(tmp_path))),
        [("response missing",)],
        "fault",
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(make_pages_df(spark, []), str(tmp_path))
    assert resolve_revisits(read_warc(spark, str(tmp_path))).collect() == []


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trip(payload, chunk_size):
    assert (
        extract_http_payload(CHUNKED_HEAD + encode_chunked(payload, chunk_size))
        == payload
    )
    assert extract_http_payload(b"HTTP/1.0 200 OK\n\n" + payload) == payload


@pytest.mark.parametrize(
    "body", [b"", b"zz\r\n", b"2\r\nabc\r\n0\r\n\r\n", b"f" * 40 + b"\r\na"]
)
def test_malformed_chunks_raise_format_error(body):
    with pytest.raises(WarcFormatError):
        extract_http_payload(CHUNKED_HEAD + body)
