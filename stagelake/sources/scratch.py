"""Store intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from stagelake.operators.execution import setting
from stagelake.sources.storage import Folder, read_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ScratchFolder(Folder):
    """A uniquely named folder that this process creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/stagelake-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        with suppress(Py4JError, OSError):
            self._fs.delete(self._resolve(""), True)


_run_folders: dict[str, _ScratchFolder] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage. Its contents are deleted when the process exits."""
    return _get_run_folder(spark).path(_generate_unique_name(label))


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Compute a DataFrame once, write it to a scratch table, and return a scan of that table.

    This truncates lineage, keeps the rows stable for plans that read them twice, and gives Spark
    accurate size statistics: an aggregate of a huge input is broadcast if it is actually small,
    and is shuffled like any other table otherwise.
    """
    return _write_and_read_back(df, scratch_path(df.sparkSession, label))


class Workspace:
    """A context manager that holds the scratch tables of a multi-step computation and deletes them on exit.

    Each step's shuffle files are released as soon as its table is written, so peak shuffle disk usage
    is that of the largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = _ScratchFolder(spark, _get_run_folder(spark).location)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def path(self, label: str) -> str:
        """Like :func:`scratch_path`, for files that are needed only within the ``with`` block."""
        return self._folder.path(_generate_unique_name(label))

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Like :func:`materialize`, for a table that is needed only within the ``with`` block."""
        with setting(self._spark, SHUFFLE_CLEANUP_SETTING, "true"):
            return _write_and_read_back(
                df, self._folder.path(_generate_unique_name(label))
            )

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """Like :func:`materialize`, for a result that outlives the ``with`` block."""
        with setting(self._spark, SHUFFLE_CLEANUP_SETTING, "true"):
            return materialize(df, label)


def _get_run_folder(spark: SparkSession) -> _ScratchFolder:
    parent = shared_folder(spark)
    if parent not in _run_folders:
        _run_folders[parent] = _ScratchFolder(spark, parent)
        atexit.register(_run_folders[parent].remove)
    return _run_folders[parent]


def _generate_unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex[:12]}"


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return read_parquet(df.sparkSession, df.schema, [path])
