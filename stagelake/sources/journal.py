"""An append-only log of small JSON records, and a versioned release store built on it."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import SparkSession

from stagelake.sources.storage import Folder


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. No changes were applied, so the job is safe to retry."""


class Journal:
    """A commit log of numbered JSON files. A record is committed by renaming its file to the final name.

    Jobs write their data before committing the record, so an interrupted job leaves nothing visible.
    Write conflicts are detected only if a rename cannot overwrite an existing file, as on HDFS. On
    other storage, use a single writer at a time.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._folder = Folder(spark, location)
        self._known = 0

    def __len__(self) -> int:
        stride = 1
        while stride:
            if self._folder.exists(_file_name(self._known + stride)):
                self._known += stride
                stride *= 2
            else:
                stride //= 2
        return self._known

    @property
    def location(self) -> str:
        """The journal directory, which Spark can read as JSON Lines."""
        return self._folder.location

    def record(self, sequence_no: int) -> dict[str, Any]:
        """Read the record with the given 1-based sequence number."""
        return json.loads(self._folder.read_text(_file_name(sequence_no)))

    def newest_first(self) -> Iterator[dict[str, Any]]:
        """Lazily read all records from newest to oldest."""
        return map(self.record, range(len(self), 0, -1))

    def append(self, sequence_no: int, record: dict[str, Any]) -> None:
        """Commit a record. ``sequence_no`` must be one greater than the last number the caller read."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self._folder.write_text(temp_name, json.dumps(record) + "\n")
        try:
            self._folder.rename(temp_name, _file_name(sequence_no))
        except FileExistsError as exc:
            raise ConcurrentWriteError(f"another writer has added {exc}") from None


def _file_name(sequence_no: int) -> str:
    return f"{sequence_no:010d}.json"


class ReleaseStore:
    """A location whose contents are replaced atomically, such as an export or a share.

    Each release is written to its own hidden directory and then committed as the current release, so
    readers never see a mix of old and new files. Superseded releases are kept for active readers,
    and cleanup is left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._folder = Folder(spark, location)
        self._journal = Journal(spark, self._folder.path("_releases/journal"))

    def current(self) -> str | None:
        """Return the path of the latest committed release, or ``None`` if there is none."""
        return next(
            (
                self._folder.path(record["folder"])
                for record in self._journal.newest_first()
            ),
            None,
        )

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Populate a new directory with ``write_fn``, commit it as the current release and return its path."""
        release_no = len(self._journal) + 1
        release_dir = f"_releases/{release_no:06d}-{uuid.uuid4().hex[:12]}"
        write_fn(self._folder.path(release_dir))
        self._journal.append(release_no, {"folder": release_dir})
        return self._folder.path(release_dir)
