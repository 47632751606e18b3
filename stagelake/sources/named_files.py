"""Read and write arbitrarily named text files from Spark tasks using Arrow filesystems.

Spark's writers generate their own file names, and its readers skip or misinterpret some names.
"""

from __future__ import annotations

import gzip
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from stagelake.sources.shipping import ship_package
from stagelake.sources.storage import INTERNAL_PREFIX, Folder

GZIP_SUFFIX = ".gz"
GZIP_LEVEL = 4
READ_BUFFER_BYTES = 4 << 20


def read_lines(
    spark: SparkSession, folder: Folder, file_paths: Sequence[str], line_end: str
) -> DataFrame:
    """Read files into rows of ``file_path`` and ``line_text``, streaming each file in a single task."""
    ship_package(spark)
    paths_df = spark.createDataFrame(pa.table({"file_path": file_paths}))
    partitioned_df = paths_df.repartition(
        min(len(file_paths), spark.sparkContext.defaultParallelism)
    )
    lines_df = partitioned_df.mapInArrow(
        partial(_read, uri=folder.uri(), end=line_end.encode()),
        "file_path string, line binary",
    )
    return lines_df.select("file_path", col("line").cast("string").alias("line_text"))


def write_lines(lines_df: DataFrame, folder: Folder) -> None:
    """Write rows of ``file_path``, ``line_no`` and ``line_text`` as files, compressing ``.gz`` paths.

    Each file is streamed from a sort that can spill to disk, and is moved to its final path only when
    complete. Task retries are idempotent because they rewrite the same files.
    """
    spark = lines_df.sparkSession
    ship_package(spark)
    folder.make_folder(f"{INTERNAL_PREFIX}_drafts")
    (
        lines_df.repartition(spark.sparkContext.defaultParallelism, "file_path")
        .sortWithinPartitions("file_path", "line_no")
        .select(
            "file_path", concat("line_text", lit("\n")).cast("binary").alias("line")
        )
        .mapInArrow(partial(_write_batches, uri=folder.uri()), "files bigint")
        .write.format("noop")
        .save(mode="append")
    )


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _read(
    batches: Iterator[pa.RecordBatch], uri: str, end: bytes
) -> Iterator[pa.RecordBatch]:
    fs, root = _open_folder(uri)
    for file_path in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        with fs.open_input_stream(
            f"{root}/{file_path}", "gzip" if file_path.endswith(GZIP_SUFFIX) else None
        ) as stream:
            remainder = b""
            # Append a delimiter if the last line is unterminated.
            while block := stream.read(READ_BUFFER_BYTES) or (
                end if remainder else b""
            ):
                *lines, remainder = (remainder + block).split(end)
                if lines:
                    yield pa.record_batch(
                        {"file_path": [file_path] * len(lines), "line": lines}
                    )


def _write_batches(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, root = _open_folder(uri)
    for file_path, blocks in groupby(
        _iter_file_blocks(batches), key=lambda block: block[0]
    ):
        if any(part in ("", ".", "..") for part in file_path.split("/")):
            raise ValueError(f"not a path below the stage: {file_path!r}")
        temp_path = f"{root}/{INTERNAL_PREFIX}_drafts/{uuid.uuid4().hex}"
        final_path = f"{root}/{file_path}"
        with fs.open_output_stream(temp_path, compression=None) as raw_stream:
            is_gzip = file_path.endswith(GZIP_SUFFIX)
            with (
                gzip.GzipFile("", "wb", GZIP_LEVEL, raw_stream, mtime=0)
                if is_gzip
                else nullcontext(raw_stream)
            ) as stream:
                for _, content in blocks:
                    stream.write(content)
        fs.create_dir(posixpath.dirname(final_path))
        fs.move(temp_path, final_path)
        yield pa.record_batch({"files": [1]})


def _iter_file_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield the path and concatenated lines of each file in each batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_path"])
        lines = batch["line"].to_pylist()
        run_ends = runs.run_ends.to_pylist()
        for file_path, start, stop in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield file_path, b"".join(lines[start:stop])
