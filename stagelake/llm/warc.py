"""Write web pages as WARC archives, read archives, and assemble their records into captures.

File I/O uses Spark's built-in writer and readers, so it works on any storage that Spark supports, and
a retried task produces only one file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    desc,
    explode,
    first,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from stagelake.llm import tasks
from stagelake.llm.documents import let
from stagelake.llm.warc_format import (
    BLANK_LINE,
    Record,
    format_record,
    parse_fields,
    parse_records,
    sha1_base32,
)
from stagelake.operators.execution import setting, spread
from stagelake.operators.skew import HOT_KEYS, salted_join_groups
from stagelake.sources.scratch import SHUFFLE_CLEANUP_SETTING, Workspace
from stagelake.sources.storage import Folder, literal_glob

RESPONSE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
COMPANIONS_PER_ROW = 1000
UNKNOWN_URL = "about:blank"
URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = {
    "record_id": "string",
    "record_type": "string",
    "url": "string",
    "date": "string",
    "concurrent_to": "array<string>",
    "refers_to": "string",
    "start_line": "string",
    "headers": "map<string, string>",
    "payload": "binary",
    "payload_bytes": "bigint",
    "payload_digest": "string",
}


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a new directory.

    Each page produces a response record plus concurrent request and metadata records; the metadata holds
    its ``page-id``. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the smallest id gets the response, and the others get a revisit record that refers to it.

    A null html becomes an empty payload, a null url becomes ``UNKNOWN_URL``, and a null id sorts first
    and is omitted from the metadata. Invalid URL characters are percent-encoded. Duplicate rows are
    written once, empty input produces no archive, and other columns are ignored.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    url = coalesce("url", lit(UNKNOWN_URL))
    page_key = struct(
        col("page_id").cast("bigint").alias("id"),
        url.alias("url"),
        xxhash64(payload).alias("tag"),
    )
    pages = pages.select(page_key.alias("page"), payload.alias("payload"))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with Workspace(spark) as workspace:
        duplicates = _find_duplicate_pages(workspace, pages, min_revisit_bytes)
        pages = (
            spread(pages)
            if duplicates.filter("rows > 1").isEmpty()
            else pages.dropDuplicates(["page"])
        )
        captures = pages.join(duplicates.drop("rows"), "page", "left")
        gzip_members = tasks.map_stream(
            captures,
            partial(_format_archive, date=date, crawl=uuid.uuid4()),
            "value binary",
        )
        with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
            # The text writer leaves bytes unchanged, and the line separator restores each value's trailing NUL.
            gzip_members.select(col("value").cast("string")).write.text(
                location, compression="none", lineSep="\0"
            )

    folder = Folder(spark, location)
    part_files = [name for name in folder.names() if name.endswith(".txt")]
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda name: folder.rename(
                    name, name.removesuffix(".txt") + ".warc.gz"
                ),
                part_files,
            )
        )


def read_records(
    spark: SparkSession, location: str, with_payloads: bool = True
) -> DataFrame:
    """Recursively read ``.warc.gz`` and ``.warc`` files into one row of ``RECORD_COLUMNS`` per record.

    For an HTTP message, ``start_line`` and ``headers`` come from its head and ``payload`` is its raw body;
    a ``warc-fields`` block is parsed entirely into ``headers``. ``payload_digest`` is the Base32 SHA-1 of
    the bytes read, or the declared digest for a revisit. Corrupt byte ranges get the type ``unreadable``.

    Each file is read by a single task. Compressed files are streamed; uncompressed files are loaded whole.
    """
    path = literal_glob(location)
    archive = col("_metadata.file_path").alias("archive")
    compressed = spark.read.text(
        path,
        lineSep=BLANK_LINE.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    uncompressed = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    chunks = compressed.select(
        archive, concat(col("value").cast("binary"), lit(BLANK_LINE)).alias("piece")
    )
    return tasks.map_stream(
        chunks.union(uncompressed.select(archive, "content")),
        partial(_parse_archives, with_payloads=with_payloads),
        ", ".join(f"{name} {data_type}" for name, data_type in RECORD_COLUMNS.items()),
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per capture: ``capture_id``, ``response``, ``requests``, ``metadata``, ``original``.

    A capture is a response, revisit or resource record plus the request and metadata records linked to it
    by concurrent-to ids, directly or through one such record. Links may point either way and span files.
    An unlinked request or metadata record becomes a capture with a null ``response``. For a revisit,
    ``original`` holds the referenced ``response`` and ``metadata``, or null if they are missing.

    Records are deduplicated by id, and other record types are dropped. If a capture has more than
    ``COMPANIONS_PER_ROW`` request and metadata records, they are split across several rows.

    The input is scanned once, eagerly. Response payloads are materialized once, and shuffled once when
    the result is read; links are resolved without them.
    """
    spark = records.sparkSession
    with Workspace(spark) as workspace, setting(
        spark, "spark.sql.parquet.compression.codec", "zstd"
    ):
        is_response = col("record_type").isin(*RESPONSE_TYPES)
        record = struct(*RECORD_COLUMNS)
        # Responses without refers_to carry a full payload, so put them in a column that only the final join reads.
        is_full_response = is_response & isnull("refers_to")
        records = records.filter(
            col("record_type").isin(*RESPONSE_TYPES, *COMPANION_TYPES)
        ).select(
            "record_id",
            "record_type",
            "concurrent_to",
            when(~is_full_response, record).alias("record"),
            when(is_full_response, record).alias("bulky"),
            when(is_full_response, monotonically_increasing_id()).alias("bulky_no"),
        )
        records = workspace.keep(records, "records")

        def collect_by_type(record_type: str) -> Column:
            return collect_list(
                when(col("record.record_type") == record_type, col("record"))
            )

        companions = _group_companion_records(workspace, records, is_response).agg(
            collect_by_type("request").alias("requests"),
            collect_by_type("metadata").alias("metadata"),
        )
        responses = records.filter(is_response).selectExpr(
            "record_id AS capture_id", "record AS response", "bulky_no"
        )
        partial_captures = (
            responses.dropDuplicates(["capture_id"])
            .join(companions, "capture_id", "full")
            .drop("row")
        )
        partial_captures = partial_captures.withColumns(
            {name: coalesce(name, F.array()) for name in ("requests", "metadata")}
        )
        return _assemble_captures(
            workspace, workspace.keep(partial_captures, "outlines"), records
        )


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 of a payload, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        # Ten hex digits map to eight Base32 digits. conv() uses a different alphabet, so translate its output.
        groups = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        )
        return translate(
            concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return let(sha1(payload), hex_to_base32)


def _find_duplicate_pages(
    workspace: Workspace, pages: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Return each ``page`` that has duplicate ``rows`` or is a revisit of an ``original``."""
    is_large = (length("payload") >= min_revisit_bytes).alias("is_large")
    digests = workspace.store(
        pages.select("page", sha2("payload", 256).alias("digest"), is_large), "digests"
    )
    originals = digests.groupBy("digest").agg(
        F.min("page").alias("original"), count("*").alias("pages")
    )
    originals = workspace.store(originals.filter("pages > 1"), "originals")
    duplicates = (
        salted_join_groups(digests, originals, ["digest"], "pages", ["page"])
        .selectExpr(
            "page", "if(is_large AND page != original, original, NULL) AS original"
        )
        .groupBy("page", "original")
        .agg(count("*").alias("rows"))
    )
    return workspace.store(
        duplicates.filter("rows > 1 OR original IS NOT NULL"), "copies"
    )


def _group_companion_records(
    workspace: Workspace, records: DataFrame, is_response: Column
) -> GroupedData:
    """Group request and metadata records by ``capture_id``, plus a ``row`` bucket if any capture is oversized."""
    declared_links = records.select(
        "record_id", explode("concurrent_to").alias("other")
    )
    links = declared_links.union(declared_links.select("other", "record_id"))

    def assign_capture_ids(assigned: DataFrame, unassigned: DataFrame) -> DataFrame:
        candidates = links.join(assigned.toDF("other", "capture_id"), "other").drop(
            "other"
        )
        combined = unassigned.select("record_id", "record").unionByName(
            candidates, allowMissingColumns=True
        )
        assignments = combined.groupBy("record_id").agg(
            first("record", ignorenulls=True).alias("record"),
            F.min("capture_id").alias("capture_id"),
        )
        return workspace.store(
            assignments.dropna(subset=["record_id", "record"]), "ties"
        )

    assignments = assign_capture_ids(
        records.filter(is_response).select("record_id", "record_id"),
        records.filter(~is_response),
    )
    direct = assignments.filter(isnotnull("capture_id"))
    unassigned = assignments.filter(isnull("capture_id"))
    if not unassigned.isEmpty():
        indirect = assign_capture_ids(
            direct.select("record_id", "capture_id"), unassigned
        )
        assignments = direct.union(
            indirect.withColumn("capture_id", coalesce("capture_id", "record_id"))
        )
    counts = assignments.groupBy("capture_id").agg(count("*").alias("companions"))
    if counts.filter(col("companions") > COMPANIONS_PER_ROW).isEmpty():
        return assignments.groupBy("capture_id")
    bucket = pmod(xxhash64("record_id"), ceil(col("companions") / COMPANIONS_PER_ROW))
    with_counts = salted_join_groups(
        assignments,
        workspace.store(counts, "sizes"),
        ["capture_id"],
        "companions",
        ["record_id"],
    )
    return with_counts.groupBy("capture_id", bucket.alias("row"))


def _assemble_captures(
    workspace: Workspace, partial_captures: DataFrame, records: DataFrame
) -> DataFrame:
    """Attach full responses. A capture needs at most one, its own or its original's, so a single join suffices."""
    is_revisit = isnotnull("response.refers_to")
    full_response_id = col("bulky_no")
    revisits = (
        partial_captures.filter(is_revisit)
        .withColumn("target", col("response.refers_to"))
        .drop("bulky_no")
    )
    candidates = partial_captures.selectExpr(
        "capture_id AS target", "struct(response, metadata) AS original", "bulky_no"
    )
    targets = revisits.groupBy("target").agg(count("*").alias("revisits"))
    originals = workspace.keep(
        targets.join(candidates, "target", "left").dropDuplicates(["target"]),
        "originals",
    )
    resolved = salted_join_groups(
        revisits, originals, ["target"], "revisits", ["capture_id"]
    ).drop("target", "revisits")
    partial_captures = partial_captures.filter(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )

    hot_keys = (
        originals.select("bulky_no", "revisits")
        .orderBy(desc("revisits"), full_response_id)
        .limit(HOT_KEYS)
    )
    full_responses = (
        records.filter(full_response_id.isNotNull())
        .join(broadcast(hot_keys), "bulky_no", "left")
        .selectExpr("bulky_no", "bulky", "coalesce(revisits, 0) + 1 AS captures")
    )
    joined = salted_join_groups(
        partial_captures.filter(full_response_id.isNotNull()),
        full_responses,
        ["bulky_no"],
        "captures",
        ["capture_id"],
    )
    original = col("original").withField(
        "response", coalesce("original.response", "bulky")
    )
    return joined.unionByName(
        partial_captures.filter(full_response_id.isNull()), allowMissingColumns=True
    ).select(
        "capture_id",
        coalesce("response", "bulky").alias("response"),
        "requests",
        "metadata",
        original.alias("original"),
    )


def _format_archive(
    batches: Iterator[pa.RecordBatch], date: str, crawl: uuid.UUID
) -> Iterator[tasks.Columns]:
    """Yield the contents of one archive file as binary values, each without its trailing NUL byte."""
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
    }
    pending = [
        format_record(
            warcinfo | {"Content-Type": "application/warc-fields"},
            b"software: stagelake\r\n",
        )
    ]
    for batch in batches:
        for row_slice in tasks.slice_by_bytes(batch["payload"]):
            chunk = batch[row_slice]
            rows = zip(
                chunk["page"].to_pylist(),
                _values(chunk["payload"]),
                chunk["original"].to_pylist(),
            )
            pending += [_format_capture(*row, date, crawl) for row in rows]
            yield {"value": [value[:-1] for value in pending]}
            pending = []


def _format_capture(
    page: dict, payload: bytes, original: dict | None, date: str, crawl: uuid.UUID
) -> bytes:
    def make_record_id(page_key: dict, role: str) -> str:
        return f"<{uuid.uuid5(crawl, f'{role} {page_key}').urn}>"

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        fields: dict[str, str],
        block: bytes,
    ) -> bytes:
        common = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": url,
        }
        return format_record(common | fields | {"Content-Type": content_type}, block)

    url = quote(page["url"], URL_PUNCTUATION)
    response_id = make_record_id(page, "response")
    host, _, path = url.partition("#")[0].partition("://")[2].partition("/")
    request_block = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    metadata_block = (
        b"" if page["id"] is None else f"page-id: {page['id']}\r\n".encode()
    )

    record_type, response_block = "response", http_head.encode() + payload
    fields = {"WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}"}
    if original:
        record_type, response_block = "revisit", http_head.encode()
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original, "response"),
            "WARC-Refers-To-Target-URI": quote(original["url"], URL_PUNCTUATION),
            "WARC-Refers-To-Date": date,
        }
    concurrent_to = {"WARC-Concurrent-To": response_id}
    return (
        build_record(
            record_type,
            response_id,
            "application/http; msgtype=response",
            fields,
            response_block,
        )
        + build_record(
            "request",
            make_record_id(page, "request"),
            "application/http; msgtype=request",
            concurrent_to,
            request_block,
        )
        + build_record(
            "metadata",
            make_record_id(page, "metadata"),
            "application/warc-fields",
            concurrent_to,
            metadata_block,
        )
    )


def _parse_archives(
    batches: Iterator[pa.RecordBatch], with_payloads: bool
) -> Iterator[tasks.Columns]:
    """Parse chunks into records. Relies on the scan returning each file's chunks contiguously and in order."""
    chunks = (
        row
        for batch in batches
        for row in zip(_values(batch["archive"]), _values(batch["piece"]))
    )
    rows, buffered_bytes = [], 0
    for archive, archive_chunks in groupby(chunks, key=lambda row: row[0]):
        for index, record in enumerate(
            parse_records(chunk for _, chunk in archive_chunks)
        ):
            rows.append(_record_to_row(record, f"{archive}#{index}", with_payloads))
            buffered_bytes += len(record.block) + sum(map(len, record.fields.values()))
            if buffered_bytes > tasks.SLICE_BYTES:
                yield dict(zip(RECORD_COLUMNS, zip(*rows)))
                rows, buffered_bytes = [], 0
    if rows:
        yield dict(zip(RECORD_COLUMNS, zip(*rows)))


def _values(array: pa.Array) -> list:
    """Convert a string or binary array to a list, avoiding the per-element Arrow scalars of ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def _record_to_row(record: Record, place: str, with_payloads: bool) -> tuple[Any, ...]:
    """Convert a record to a ``RECORD_COLUMNS`` tuple, using its location ``place`` as the fallback id."""
    fields = record.fields
    payload = record.block
    start_line = None
    headers = b""
    record_type = fields.get("warc-type", "unreadable")
    content_type = fields.get("content-type", "")
    if content_type.startswith("application/http"):
        http_head, _, payload = payload.partition(BLANK_LINE)
        first_line, _, headers = http_head.partition(b"\r\n")
        start_line = first_line.decode(errors="replace")
    elif content_type.startswith("application/warc-fields"):
        headers = payload
    declared_digest = (
        fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    )
    return (
        fields.get("warc-record-id", place),
        record_type,
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-concurrent-to", "").split(),
        fields.get("warc-refers-to"),
        start_line,
        parse_fields(headers),
        payload if with_payloads else None,
        len(payload),
        declared_digest if record_type == "revisit" else sha1_base32(payload),
    )
