"""Stages: folders of plain or gzipped text files to be queried or loaded."""

from __future__ import annotations

import re
from collections.abc import Sequence
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    octet_length,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from stagelake.operators.numbering import with_positions
from stagelake.schemas import BIGINT, STRING, columns
from stagelake.sources.formats import FileFormat, parse_valid_rows
from stagelake.sources.layout import RecordLayout, json_values, blank_header_lines
from stagelake.sources.named_files import GZIP_SUFFIX, read_lines
from stagelake.sources.storage import (
    INTERNAL_PREFIX,
    Folder,
    create_empty_df,
    literal_glob,
)

# Special paths: those that Spark's readers skip, cannot open, or wrongly treat as compressed.
OTHER_CODECS = ("bz2", "deflate", "gzip", "lz4", "snappy", "zst", "zstd")
SPECIAL_PATH_PATTERN = rf"(?i)(^|/)[._]|:|\.({'|'.join(OTHER_CODECS)})$"
# Metadata files left by writers, and files that are still being written.
METADATA_PATH_PATTERN = re.compile(
    rf"(^|/)(_temporary/|_spark_metadata/|\.spark-staging-|{INTERNAL_PREFIX}_|_SUCCESS$|\.[^/]*\.crc$)|\._COPYING_$"
)
# Gzip is not splittable, so one task decompresses each file. Above this size, lines are repartitioned for parsing.
LARGE_GZIP_BYTES = 8 * 1024 * 1024
LINES_PER_RUN = 16_384

FILES_SCHEMA = columns(file_path=STRING, stored_bytes=BIGINT)
LINES_SCHEMA = columns(
    file_path=STRING, split_start=BIGINT, line_text=STRING, position=BIGINT
)

FILE_STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    # By default a stream ignores files that are more than a week older than the newest one.
    "maxFileAge": "36500d",
    # Process a large backlog in several micro-batches, so that an interruption loses little work.
    "maxFilesPerTrigger": "10000",
}


class Stage:
    """The files in a folder and all its subfolders, identified by their relative ``file_path``.

    A ``prefix`` filters on that path: ``2019/`` matches one folder, ``2019`` also matches
    ``2019_resent/``, and a file's own path matches that file. Non-matching files are never opened.

    All files are included except those matching ``METADATA_PATH_PATTERN``; only ``.gz`` files are treated as
    compressed. Spark's readers handle regular paths, and tasks open those matching ``SPECIAL_PATH_PATTERN`` directly.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)
        if not self._folder.exists():
            raise FileNotFoundError(f"no stage at {location}")

    @property
    def location(self) -> str:
        """The fully qualified path of the stage's folder."""
        return self._folder.location

    def files(self, prefix: str = "") -> DataFrame:
        """List ``file_path`` and ``stored_bytes`` of the non-empty files, without opening them."""
        files_df = self._usual_files(prefix)
        if special_files := self._unusual_files(prefix):
            sizes = pa.table(
                {
                    "file_path": list(special_files),
                    "stored_bytes": list(special_files.values()),
                }
            )
            files_df = files_df.union(self.spark.createDataFrame(sizes))
        return files_df

    def all_names(self) -> DataFrame:
        """Return every ``file_path``, including empty files. Unlike :meth:`files`, this lists them one by one."""
        paths = [
            path
            for path, _ in self._folder.walk()
            if not METADATA_PATH_PATTERN.search(path)
        ]
        return self.spark.createDataFrame(
            pa.table({"file_path": pa.array(paths, pa.string())})
        )

    def lines(
        self, prefix: str = "", suffix: str = "", layout: RecordLayout = RecordLayout()
    ) -> DataFrame:
        """Read all lines of the files whose paths match ``prefix`` and ``suffix``.

        Large uncompressed files are read in several splits; ``split_start`` is the split's byte offset,
        and ``position`` increases within the split.
        """
        special_paths = [
            path for path in self._unusual_files(prefix) if path.endswith(suffix)
        ]
        return self._read(self._paths_under(prefix), special_paths, layout, suffix)

    def lines_of(
        self, paths: Sequence[str], layout: RecordLayout = RecordLayout()
    ) -> DataFrame:
        """Read all lines of exactly the given files and folders. Folder paths must end with a slash."""
        path_set = set(paths)
        folders = tuple(path for path in paths if path.endswith("/"))
        special = [
            p
            for p in self._unusual_files(commonprefix(list(paths)))
            if p in path_set or p.startswith(folders)
        ]
        regular = [
            literal_glob(self._folder.path(path))
            for path in paths
            if not re.search(SPECIAL_PATH_PATTERN, path)
        ]
        return self._read(regular, special, layout)

    def stream_lines(self, suffix: str = "") -> DataFrame:
        """Stream the lines of arriving files, reading each file once. Raise if existing files would be skipped."""
        if special_paths := [
            path for path in self._unusual_files("") if path.endswith(suffix)
        ]:
            raise ValueError(
                f"a stream cannot read {special_paths[0]}; rename the file or use a load"
            )
        reader = self.spark.readStream.options(
            **FILE_STREAM_OPTIONS, **_text_options(suffix)
        )
        return self._as_lines(reader.text(literal_glob(self.location)))

    def batch_lines(self, batch_df: DataFrame) -> DataFrame:
        """Convert a micro-batch of :meth:`stream_lines` to the schema of :meth:`lines`.

        A batch cannot be read file by file, so all of it is repartitioned if the stage has large gzip files.
        """
        lines_df = with_positions(batch_df)
        return (
            lines_df.repartition("file_path", line_chunk_id())
            if self.has_large_gzip()
            else lines_df
        )

    def has_large_gzip(self) -> bool:
        """Return whether any gzip file is too large to decompress and parse in a single task."""
        return (
            not self._usual_files("")
            .filter(_is_large_gzip(col("file_path"), col("stored_bytes")))
            .isEmpty()
        )

    def scan(
        self, file_format: FileFormat, prefix: str = "", suffix: str = ""
    ) -> DataFrame:
        """Query files in place, returning ``file_path`` and the parsed records of all valid lines."""
        return parse_valid_rows(
            self.lines(prefix, suffix, file_format.layout), file_format
        )

    def inventory(self, prefix: str = "") -> DataFrame:
        """Return each file's line count, uncompressed size and stored size."""
        direct, unsplittable = self._scans(
            self._paths_under(prefix), list(self._unusual_files(prefix)), RecordLayout()
        )
        lines_df = direct.union(unsplittable)
        stats_df = lines_df.groupBy("file_path").agg(
            count("*").alias("num_lines"),
            F.sum(octet_length("line_text") + 1).alias("text_bytes"),
        )
        return (
            self.files(prefix)
            .join(stats_df, "file_path", "left")
            .fillna(0, ["num_lines", "text_bytes"])
            .withColumn("compressed", col("file_path").endswith(GZIP_SUFFIX))
            .select(
                "file_path", "num_lines", "text_bytes", "compressed", "stored_bytes"
            )
        )

    def _paths_under(self, prefix: str) -> list[str]:
        is_folder = not prefix or prefix.endswith("/")
        pattern = literal_glob(prefix) + ("" if is_folder else "*")
        if not self._folder.has_match(pattern):
            return []
        return [f"{literal_glob(self.location)}/{pattern}"]

    def _usual_files(self, prefix: str) -> DataFrame:
        paths = self._paths_under(prefix)
        if not paths:
            return create_empty_df(self.spark, FILES_SCHEMA)
        files_df = self.spark.read.format("binaryFile").load(
            paths, recursiveFileLookup=True
        )
        return files_df.filter(self._is_usual()).select(
            self._file_path(), col("length").alias("stored_bytes")
        )

    def _unusual_files(self, prefix: str) -> dict[str, int]:
        """Map special paths to file sizes, skipping the search if regular files account for all bytes."""
        folder = prefix[: prefix.rfind("/") + 1]
        if not self._folder.exists(folder):
            return {}
        if self._folder.total_bytes(folder) == (
            self._usual_files(folder).agg(F.sum("stored_bytes")).first()[0] or 0
        ):
            return {}
        return {
            path: size
            for path, size in self._folder.walk(folder)
            if size
            and path.startswith(prefix)
            and re.search(SPECIAL_PATH_PATTERN, path)
            and not METADATA_PATH_PATTERN.search(path)
        }

    def _read(
        self,
        paths: list[str],
        special: list[str],
        layout: RecordLayout,
        suffix: str = "",
    ) -> DataFrame:
        scans = self._scans(paths, special, layout, suffix)
        direct, unsplittable = (
            with_positions(blank_header_lines(scan, layout.header_lines))
            for scan in scans
        )
        lines_df = direct.union(unsplittable.repartition("file_path", line_chunk_id()))
        return json_values(lines_df) if layout.json_values else lines_df

    def _scans(
        self,
        paths: list[str],
        special: list[str],
        layout: RecordLayout,
        suffix: str = "",
    ) -> list[DataFrame]:
        """Return two scans: lines to parse directly in the reading task, and lines of large gzip or special files."""
        direct = unsplittable = create_empty_df(self.spark, LINES_SCHEMA).drop(
            "position"
        )
        if paths:
            options = _text_options(suffix) | {
                "lineSep": layout.line_end,
                "recursiveFileLookup": True,
            }
            scan = (
                self.spark.read.options(**options).text(paths).filter(self._is_usual())
            )
            metadata = col("_metadata")
            # Metadata filters prune files before they are opened, so each file is read only once.
            is_large = _is_large_gzip(metadata["file_name"], metadata["file_size"])
            direct = self._as_lines(scan.filter(~is_large))
            unsplittable = self._as_lines(scan.filter(is_large))
        if special:
            lines_df = read_lines(self.spark, self._folder, special, layout.line_end)
            unsplittable = unsplittable.unionByName(
                lines_df.withColumn("split_start", lit(0).cast("bigint"))
            )
        return [direct, unsplittable]

    def _is_usual(self) -> Column:
        """Negate ``SPECIAL_PATH_PATTERN`` using cheap predicates, because Spark evaluates them for every line."""
        uri = col("_metadata.file_path")
        subpath = substr(
            uri, length(substring_index(uri, "/", self.location.count("/") + 1)) + 1
        )
        may_be_special = (
            uri.contains("/_")
            | uri.contains("/.")
            | (substring_index(uri, ":", 2) != uri)
        )
        has_special_name = may_be_special & subpath.rlike("/[._]|:")
        file_name = col("_metadata.file_name")
        # Avoid lower(): its first call builds Unicode case tables, raising heap usage in the JVM that lists the files.
        has_codec_suffix = substring_index(file_name, ".", -1).rlike(
            rf"(?i)\A({'|'.join(OTHER_CODECS)})\z"
        )
        return ~(has_special_name | (file_name.contains(".") & has_codec_suffix))

    def _as_lines(self, scan: DataFrame) -> DataFrame:
        return scan.select(
            self._file_path(),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
        )

    def _file_path(self) -> Column:
        """Return the scanned file's path relative to the stage, decoded from Spark's percent-encoded URI."""
        uri = col("_metadata.file_path")
        stage_uri = substring_index(uri, "/", self.location.count("/") + 1)
        relative_path = substr(uri, length(stage_uri) + 2)
        decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
        return (
            when(uri.contains("%"), decoded_path)
            .otherwise(relative_path)
            .alias("file_path")
        )


def line_chunk_id() -> Column:
    """Return a partitioning key that keeps each chunk of a split's consecutive lines in one task."""
    return expr(f"position div {LINES_PER_RUN}")


def _is_large_gzip(file_name: Column, file_size: Column) -> Column:
    return file_name.endswith(GZIP_SUFFIX) & (file_size > LARGE_GZIP_BYTES)


def _text_options(suffix: str) -> dict[str, str]:
    return {"lineSep": "\n", "pathGlobFilter": "*" + literal_glob(suffix)}
