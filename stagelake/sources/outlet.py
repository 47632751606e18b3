"""A stable location where readers find the latest output of a job, such as an export or a share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from stagelake.sources.journal import Journal
from stagelake.sources.storage import INTERNAL_PREFIX, Folder


class PublishTarget:
    """A folder whose published files and subfolders are fully replaced by each release.

    A release is staged next to the folder and moved in once it is complete, so a failed job leaves the
    folder unchanged. The previous release's entries are first moved to a sibling archive that only the
    publisher should be able to read. Nothing is deleted, and entries added by other writers are left
    untouched. If the job is interrupted between these moves, publish again.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._folder = Folder(spark, location)
        parent, _, self._name = self._folder.location.rpartition("/")
        self._parent = Folder(spark, f"{parent}/")
        self._archive = f"{INTERNAL_PREFIX}_archive/{self._name}"
        self._journal = Journal(spark, self._parent.path(f"{self._archive}/journal"))

    def publish(
        self, write: Callable[[str], None], rename: Callable[[str], str] = str
    ) -> None:
        """Call ``write`` on a new staging folder and publish its entries, mapping their names with ``rename``."""
        version = len(self._journal) + 1
        release_dir = f"{self._archive}/{version:06d}-{uuid.uuid4().hex[:12]}"
        write(self._parent.path(f"{release_dir}/new"))
        entries = {
            name: rename(name)
            for name in self._parent.names(f"{release_dir}/new")
            if name != "_SUCCESS"
        }

        existing = set(self._folder.names())
        superseded = existing.intersection(
            self._journal.record(version - 1)["entries"] if version > 1 else ()
        )
        if conflicts := existing.intersection(entries.values()) - superseded:
            raise FileExistsError(
                f"{self._folder.path(min(conflicts))} is in the way, and no release made it"
            )
        self._journal.append(
            version, {"entries": sorted({*superseded, *entries.values()})}
        )

        self._folder.make_folder()
        self._parent.make_folder(f"{release_dir}/superseded")
        for name in superseded:
            self._parent.rename(
                f"{self._name}/{name}", f"{release_dir}/superseded/{name}"
            )
        for staged_name, published_name in entries.items():
            self._parent.rename(
                f"{release_dir}/new/{staged_name}", f"{self._name}/{published_name}"
            )
