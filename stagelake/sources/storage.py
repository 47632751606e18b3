"""Basic file operations for jobs, on any file system that Spark can access."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Name prefix of this library's internal metadata folders.
INTERNAL_PREFIX = "_stagelake"


def literal_glob(path: str) -> str:
    """Escape glob characters in a path so that Spark's readers match it literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read zero or more Parquet files or folders with an explicit schema."""
    if not paths:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*map(literal_glob, paths))


class Folder:
    """A folder on the cluster's storage. Methods take paths that are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(path).toString().rstrip("/")

    def path(self, relative_path: str) -> str:
        """Return the fully qualified path of an entry in this folder."""
        return f"{self.location}/{relative_path}"

    def exists(self, relative_path: str = "") -> bool:
        """Return whether a file or folder exists."""
        return self._fs.exists(self._resolve(relative_path))

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        matches = self._fs.globStatus(
            self._new_path(f"{literal_glob(self.location)}/{pattern}")
        )
        return bool(matches)

    def names(self, relative_path: str = "") -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
        if not self.exists(relative_path):
            return []
        entries = self._fs.listStatus(self._resolve(relative_path))
        return sorted(entry.getPath().getName() for entry in entries)

    def walk(self, relative_path: str = "") -> Iterator[tuple[str, int]]:
        """Yield the path (relative to this folder) and size of every file under a subfolder, including hidden ones."""
        files = self._fs.listFiles(self._resolve(relative_path), True)
        while files.hasNext():
            file = files.next()
            yield file.getPath().toString()[len(self.location) + 1 :], file.getLen()

    def total_bytes(self, relative_path: str = "") -> int:
        """Return the total size of all files under a subfolder."""
        return self._fs.getContentSummary(self._resolve(relative_path)).getLength()

    def uri(self) -> str:
        """Return the folder's URI with mount points resolved, for non-Spark libraries. The folder must exist."""
        return self._fs.resolvePath(self._resolve("")).toUri().toASCIIString()

    def make_folder(self, relative_path: str = "") -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._resolve(relative_path))

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._resolve(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Write a small UTF-8 file. Raise if it already exists."""
        self.write_bytes(relative_path, text.encode())

    def write_bytes(self, relative_path: str, content: bytes) -> None:
        """Write a small binary file. Raise if it already exists."""
        stream = self._fs.create(self._resolve(relative_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or folder without overwriting. The destination's parent folder must exist."""
        target = self._resolve(dst)
        if self._fs.exists(target):
            raise FileExistsError(self.path(dst))
        if not self._fs.rename(self._resolve(src), target):
            raise OSError(f"could not rename {self.path(src)} to {self.path(dst)}")

    def _resolve(self, relative_path: str):
        return self._new_path(self.path(relative_path))
