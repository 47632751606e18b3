import base64
import gzip
import hashlib
import io
import random
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stagelake.llm import warc, warc_format
from stagelake.llm.warc import assemble_captures, read_records, write_archives
from tests.llm.corpora import generate_random_text

PAGES_SCHEMA = "page_id long, url string, html string"
# A synthetic page that resembles a WARC record, to verify that blocks are delimited only by Content-Length.
EMBEDDED_WARC_RECORD = (
    "a\r\r\n\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r"
)


def record(kind, record_id, *headers, block=b""):
    """Build a raw WARC record, as a third-party crawler might write it."""
    lines = [
        "WARC/1.0",
        f"warc-type: {kind}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def page_id(metadata):
    return int(value) if (value := metadata[0].headers.get("page-id")) else None


@pytest.fixture(scope="module")
def pages():
    return [
        (7, "https://example.org/a?b=1", "<p>é 😀</p>"),
        (3, "https://example.org/first", "<p>é 😀</p>"),
        (4, None, None),
        (5, "https://example.org/a b\r\nX: ü", ""),
        (6, "", EMBEDDED_WARC_RECORD),
        (6, "", EMBEDDED_WARC_RECORD),
        (None, "https://example.org/no-id", "﻿\x00"),
        (
            8,
            "https://example.org/long",
            generate_random_text(random.Random(14), 300_000),
        ),
        *((100 + n, f"https://example.org/{n}", "<p>not found</p>") for n in range(90)),
    ]


@pytest.fixture(scope="module")
def archives(spark, pages, tmp_path_factory):
    location = tmp_path_factory.mktemp("warc") / "the crawl"
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).withColumns(
        {"page": lit(1), "payload": lit(2)}
    )
    write_archives(pages_df, str(location))
    return location


def test_pages_round_trip_as_captures(spark, pages, archives):
    captures = assemble_captures(read_records(spark, str(archives))).collect()
    payloads = {source_id: (html or "").encode() for source_id, _, html in pages}
    assert len(captures) == len(payloads)
    for capture in captures:
        source_id = page_id(capture.metadata)
        original_id = min(
            other_id
            for other_id in payloads
            if payloads[other_id] == payloads[source_id]
        )
        original = capture.original or capture
        assert capture.response.record_type == (
            "response" if original_id == source_id else "revisit"
        )
        assert (page_id(original.metadata), original.response.payload) == (
            original_id,
            payloads[source_id],
        )
        assert (
            capture.response.payload_digest
            == base64.b32encode(hashlib.sha1(payloads[source_id]).digest()).decode()
        )
        assert [request.url for request in capture.requests] == [capture.response.url]
    captures_by_id = {page_id(capture.metadata): capture for capture in captures}
    assert (
        captures_by_id[5].response.url == "https://example.org/a%20b%0D%0AX:%20%C3%BC"
    )
    assert captures_by_id[7].requests[0].start_line == "GET /a?b=1 HTTP/1.1"


def test_each_record_is_a_separate_gzip_member(archives):
    record_types = []
    for file in archives.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            content, remaining = (
                io.BytesIO(decompressor.decompress(remaining)),
                decompressor.unused_data,
            )
            assert decompressor.eof and content.readline() == b"WARC/1.1\r\n"
            headers = dict(
                line.decode()[:-2].split(": ", 1)
                for line in iter(content.readline, b"\r\n")
            )
            assert content.read()[int(headers["Content-Length"]) :] == b"\r\n\r\n"
            record_types.append(headers["WARC-Type"])
    assert [
        record_types.count(kind)
        for kind in ("response", "revisit", "request", "metadata")
    ] == [6, 91, 97, 97]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, str(tmp_path / "crawl"), min_revisit_bytes=4)
    records = read_records(
        spark, str(tmp_path / "crawl"), with_payloads=False
    ).collect()
    assert sorted(
        row.payload_bytes for row in records if row.record_type == "response"
    ) == [3, 3, 4]


def test_third_party_records_are_joined_across_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "COMPANIONS_PER_ROW", 20)
    response = record(
        "response",
        "a",
        "WARC-Concurrent-To: <gone>",
        "WARC-Concurrent-To:\r\n <ask>",
        block=b"body",
    )
    other_records = record("request", "ask") + record(
        "metadata", "note", "WARC-Concurrent-To: <ask>"
    )
    other_records += record("request", "alone", "WARC-Concurrent-To: <gone>")
    other_records += record("revisit", "b", "WARC-Refers-To: <gone>")
    other_records += b"".join(
        record("metadata", f"m{n}", "WARC-Concurrent-To: <b>") for n in range(70)
    )
    # The leading garbage bytes and the truncated record simulate file corruption.
    truncated = record("response", "cut", block=b"x" * 99)[:-50]
    (tmp_path / "one.warc").write_bytes(
        b"stray bytes" + response + response + truncated
    )
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(other_records))

    records_df = read_records(spark, str(tmp_path))
    assert records_df.filter("record_type = 'unreadable'").count() == 2
    captures = assemble_captures(records_df).collect()
    [complete], [orphan], chunks = (
        [c for c in captures if c.capture_id == capture_id]
        for capture_id in ("<a>", "<alone>", "<b>")
    )
    assert [related.record_id for related in complete.requests + complete.metadata] == [
        "<ask>",
        "<note>",
    ]
    assert (complete.response.payload, orphan.response, len(orphan.requests)) == (
        b"body",
        None,
        1,
    )
    assert len(chunks) == 4 and sum(len(row.metadata) for row in chunks) == 70
    assert all(row.original is None for row in chunks)


def test_duplicate_rows_are_removed_even_below_min_revisit_bytes(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")] * 2,
        PAGES_SCHEMA,
    )
    write_archives(pages_df, str(tmp_path / "crawl"), min_revisit_bytes=4)
    record_types = [
        row.record_type
        for row in read_records(spark, str(tmp_path / "crawl")).collect()
    ]
    assert [
        record_types.count(kind) for kind in ("response", "revisit", "request")
    ] == [3, 1, 4]


def test_revisit_keeps_both_own_and_original_payloads(spark, tmp_path):
    content = record("response", "a", block=b"body") + record(
        "revisit", "b", "WARC-Refers-To: <a>", block=b"own"
    )
    content += record("revisit", "c", "WARC-Refers-To: <b>") + record(
        "revisit", "d", "WARC-Refers-To: <gone>"
    )
    (tmp_path / "one.warc").write_bytes(content * 2)
    captures = assemble_captures(read_records(spark, str(tmp_path))).collect()
    assert sorted(
        (c.capture_id, c.response.payload, c.original and c.original.response.payload)
        for c in captures
    ) == [
        ("<a>", b"body", None),
        ("<b>", b"own", b"body"),
        ("<c>", b"", b"own"),
        ("<d>", b"", None),
    ]


@given(
    st.lists(
        st.binary(max_size=40) | st.just(EMBEDDED_WARC_RECORD.encode()), max_size=5
    ),
    st.integers(1, 60),
)
def test_parsing_is_independent_of_chunk_boundaries(blocks, chunk_size):
    content = gzip.decompress(
        b"".join(
            warc_format.format_record({"WARC-Type": "resource"}, b) for b in blocks
        )
    )
    chunks = [
        content[start : start + chunk_size]
        for start in range(0, len(content), chunk_size)
    ]
    assert [parsed.block for parsed in warc_format.parse_records(chunks)] == blocks


def test_large_compressed_record_ends_with_zero_byte():
    compressed = warc_format.format_record({}, b"x" * (17 << 20))
    assert compressed[-1] == 0 and gzip.decompress(compressed).count(b"x") == 17 << 20


def test_empty_input_produces_no_captures(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "crawl"))
    assert (
        assemble_captures(read_records(spark, str(tmp_path / "crawl"))).collect() == []
    )
