"""Load staged files into a table, each file exactly once.

A load reads its files in a single pass and writes all lines to a new landing folder, partitioned by
outcome: valid records, bad lines (the quarantine) and empty lines. It then computes counts per file
split and commits the records and counts to the table atomically. Nothing is visible to readers before
the commit, so if a load is interrupted, the next one picks up the same files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StructType

from stagelake.operators.numbering import (
    with_line_numbers,
    with_sequence,
    with_file_row_index,
)
from stagelake.schemas import BIGINT, STRING, columns
from stagelake.sources.formats import BAD, EMPTY, ERROR_COLUMNS, ROW, FileFormat
from stagelake.sources.layout import RecordLayout
from stagelake.sources.stage import Stage, line_chunk_id
from stagelake.sources.storage import Folder, literal_glob, read_parquet
from stagelake.tables.database import Table, TableState, conform_to_schema

_SPLIT_KEY = {"load_no": BIGINT, "file_path": STRING, "split_start": BIGINT}
_SPLITS_SCHEMA = columns(
    **_SPLIT_KEY,
    first_position=BIGINT,
    num_lines=BIGINT,
    num_records=BIGINT,
    bad_lines=BIGINT,
    empty_lines=BIGINT,
    status=STRING,
)
_BAD_LINES_SCHEMA = columns(
    **_SPLIT_KEY,
    position=BIGINT,
    **dict.fromkeys(ERROR_COLUMNS, STRING),
    line_text=STRING,
)


class OnError(Enum):
    """How a load handles a bad line, in addition to quarantining it."""

    CONTINUE = "continue"
    """Skip only the bad line."""
    SKIP_FILE = "skip_file"
    """Skip the whole file, which is recorded as ``skipped`` and not retried."""
    FAIL_FOLDER = "fail_folder"
    """Reject the top-level folder, whose files are recorded as ``failed`` and retried by the next load."""
    ABORT = "abort"
    """Abort the whole load, raising :class:`LoadError` and committing nothing."""


class LoadError(ValueError):
    """A load using ``OnError.ABORT`` encountered a bad line."""


@dataclass(frozen=True)
class LandedBatch:
    """Parsed lines that have been written to storage but not yet committed to the table."""

    spark: SparkSession
    folder: str
    load_no: int
    schema: StructType

    def record_folders(self) -> list[str]:
        """Return the folders that contain the valid records."""
        return _list_outcome_folders(self.spark, [self.folder], ROW)

    def records(self) -> DataFrame:
        """Read the valid records, each with its source file, split and position."""
        return read_parquet(self.spark, self.schema, self.record_folders())

    def splits(self) -> DataFrame:
        """Read the line counts and status of each file split."""
        return _read_splits(self.spark, [self.folder])

    def noted_in(self, state: TableState) -> TableState:
        """Return ``state`` with this batch's file metadata and bad lines added, but not yet its records."""
        new_state = replace(state, loads=[*state.loads, self.folder])
        return new_state.with_progress({"load_no": self.load_no})


@dataclass(frozen=True)
class Load:
    """A load whose rows have been written. They become visible on :meth:`commit`."""

    table: Table
    text: str
    before: TableState
    after: TableState

    def files(self) -> DataFrame:
        """Return this load's per-file results, in the same format as :func:`loaded_files`."""
        new_loads = self.after.loads[len(self.before.loads) :]
        return _aggregate_by_file(_read_splits(self.table.database.spark, new_loads))

    def rows(self) -> DataFrame:
        """Read the rows that this load adds."""
        new_folders = self.after.folders[len(self.before.folders) :]
        return read_parquet(self.table.database.spark, self.after.schema, new_folders)

    def commit(self) -> Load:
        """Commit the load to the transaction log."""
        self.table.commit(self.text, self.before, self.after)
        return self


def prepare_load(
    table: Table,
    stage: Stage,
    file_format: FileFormat,
    *,
    prefix: str = "",
    on_error: OnError = OnError.ABORT,
    computed: Mapping[str, Column] | None = None,
    sequence: str | None = None,
    onto: TableState | None = None,
) -> Load:
    """Write the rows of staged files not yet loaded into an existing table, without committing them.

    Table columns are populated by name from the format's record columns, ``computed`` expressions
    over those columns, ``file_path`` and ``load_no``. The column named by ``sequence`` gets IDs that
    continue from its current maximum, in file and line order. The load is based on the ``onto``
    state, which defaults to the table's current state.
    """
    base_state = onto or table.state()
    query_text = f"copy into {table.name} from {stage.location}/{prefix}"
    lines_df = _read_new_lines(stage, prefix, base_state, file_format.layout)
    if lines_df is None:
        return Load(
            table,
            query_text,
            base_state,
            base_state.with_progress({"load_no": _next_load_no(base_state)}),
        )
    batch = land_lines(table, base_state, lines_df, file_format, on_error, computed)
    if on_error is OnError.ABORT:
        _raise_on_bad_lines(batch)
    folders = _prepare_accepted_folders(table, base_state, batch, on_error, sequence)
    return Load(
        table, query_text, base_state, batch.noted_in(base_state).with_folders(folders)
    )


def copy_into(table: Table, stage: Stage, file_format: FileFormat, **options) -> Load:
    """Load new staged files into an existing table. See :func:`prepare_load` for the options."""
    return prepare_load(table, stage, file_format, **options).commit()


def land_lines(
    table: Table,
    state: TableState,
    lines_df: DataFrame,
    file_format: FileFormat,
    on_error: OnError,
    computed: Mapping[str, Column] | None = None,
) -> LandedBatch:
    """Parse lines that have positions, write them partitioned by outcome, and count them per file split."""
    spark = table.database.spark
    folder = table.new_folder()
    load_no = _next_load_no(state)
    parsed_df = file_format.parse(lines_df).withColumns(
        {
            **(computed or {}),
            "load_no": lit(load_no),
            "line_text": when(col("outcome") == BAD, make_valid_utf8("line_text")),
        }
    )
    output_fields = {
        f.name: f for f in (*state.schema, *_BAD_LINES_SCHEMA, *columns(outcome=STRING))
    }
    sort_columns = [
        name
        for name in ("outcome", "position", "element_no")
        if name in parsed_df.columns
    ]
    schema = StructType(
        [
            output_fields.get(f.name, f)
            for f in parsed_df.schema
            if f.name in {*output_fields, *sort_columns}
        ]
    )
    sorted_df = conform_to_schema(parsed_df, schema).sortWithinPartitions(*sort_columns)
    sorted_df.write.partitionBy("outcome").parquet(f"{folder}/lines")

    landed_df = spark.read.schema(schema).parquet(literal_glob(f"{folder}/lines"))
    splits_df = landed_df.groupBy(*_SPLIT_KEY).agg(
        expr("min(position) AS first_position"),
        expr("max(position) - min(position) + 1 AS num_lines"),
        expr(f"count_if(outcome = '{ROW}') AS num_records"),
        expr(f"count_if(outcome = '{BAD}') AS bad_lines"),
        expr(f"count_if(outcome = '{EMPTY}') AS empty_lines"),
    )
    splits_df.withColumn("status", _load_status(on_error)).write.parquet(
        f"{folder}/splits"
    )
    return LandedBatch(
        spark, folder, load_no, StructType([f for f in schema if f.name != "outcome"])
    )


def loaded_files(table: Table) -> DataFrame:
    """Return ``status``, ``rows_loaded``, ``bad_lines`` and ``empty_lines`` for each load and file."""
    return _aggregate_by_file(_read_splits(table.database.spark, table.state().loads))


def quarantine(table: Table) -> DataFrame:
    """Return the table's quarantined lines, with their load, file, line number and rejection reason."""
    return _read_rejected_lines(table.database.spark, table.state().loads)


def top_level_folder(file_path: Column) -> Column:
    """Return the part of a path before its first slash, or an empty string if it has none."""
    return when(file_path.contains("/"), substring_index(file_path, "/", 1)).otherwise(
        ""
    )


def find_unloaded_paths(
    staged_df: DataFrame, loaded_df: DataFrame, prefix: str = ""
) -> list[str]:
    """Return the minimal set of paths under ``prefix`` that covers the staged files not yet loaded.

    A folder that contains no loaded files is returned as a single path, so individual file paths are
    collected to the driver only when new files share a folder with previously loaded ones.
    """
    segments = split("file_path", "(?<=/)")
    path_prefixes = explode(
        transform(segments, lambda _, i: array_join(F.slice(segments, 1, i + 1), ""))
    ).alias("path")
    candidates_df = staged_df.select("file_path", path_prefixes).filter(
        col("path").startswith(prefix)
    )
    unloaded_df = candidates_df.join(
        loaded_df.select(path_prefixes).distinct(), "path", "left_anti"
    )
    root_paths_df = (
        unloaded_df.groupBy("file_path")
        .agg(F.min("path").alias("path"))
        .select("path")
        .distinct()
    )
    return sorted(path for (path,) in root_paths_df.collect())


def _read_new_lines(
    stage: Stage, prefix: str, state: TableState, layout: RecordLayout
) -> DataFrame | None:
    """Read the lines of files that are new or previously failed to load."""
    if not state.loads:
        return stage.lines(prefix, layout=layout)
    processed_df = _read_splits(stage.spark, state.loads).filter(
        col("status") != "failed"
    )
    paths = find_unloaded_paths(stage.files(prefix), processed_df, prefix)
    return stage.lines_of(paths, layout) if paths else None


def _next_load_no(state: TableState) -> int:
    return state.progress.get("load_no", 0) + 1


def _load_status(on_error: OnError) -> Column:
    if on_error is OnError.SKIP_FILE:
        error_scope = col("file_path")
        error_status = "skipped"
    elif on_error is OnError.FAIL_FOLDER:
        error_scope = top_level_folder(col("file_path"))
        error_status = "failed"
    else:
        return lit("loaded")
    has_bad_lines = F.max("bad_lines").over(Window.partitionBy(error_scope)) > 0
    return when(has_bad_lines, error_status).otherwise("loaded")


def _raise_on_bad_lines(batch: LandedBatch) -> None:
    bad_line = (
        _read_rejected_lines(batch.spark, [batch.folder])
        .orderBy("file_path", "line_no")
        .first()
    )
    if bad_line:
        column_detail = (
            f" in column {bad_line.column_name}" if bad_line.column_name else ""
        )
        raise LoadError(
            f"{bad_line.file_path}, line {bad_line.line_no}: {bad_line.reason}{column_detail}"
        )


def _prepare_accepted_folders(
    table: Table,
    state: TableState,
    batch: LandedBatch,
    on_error: OnError,
    sequence: str | None,
) -> list[str]:
    """Return the folders to commit, rewriting landed records only to exclude rejected files or assign IDs."""
    rejected_files_df = (
        batch.splits().filter(col("status") != "loaded").select("file_path")
    )
    can_reject_files = on_error in (OnError.SKIP_FILE, OnError.FAIL_FOLDER)
    landed_folders = batch.record_folders()
    if not landed_folders or not (
        sequence or (can_reject_files and not rejected_files_df.isEmpty())
    ):
        return landed_folders
    accepted_df = with_file_row_index(batch.records()).join(
        rejected_files_df, "file_path", "left_anti"
    )
    if sequence:
        existing_df = read_parquet(batch.spark, state.schema, state.folders)
        start_id = (existing_df.agg(F.max(sequence)).first()[0] or 0) + 1
        sort_columns = ["file_path", "split_start", "_run"]
        accepted_df = with_sequence(
            accepted_df.withColumn("_run", line_chunk_id()),
            sequence,
            start_id,
            order_by=sort_columns,
        )
    return [table.store(conform_to_schema(accepted_df, state.schema))]


def _read_splits(spark: SparkSession, loads: Sequence[str]) -> DataFrame:
    return read_parquet(spark, _SPLITS_SCHEMA, [f"{load}/splits" for load in loads])


def _list_outcome_folders(
    spark: SparkSession, loads: Sequence[str], outcome: str
) -> list[str]:
    folders = (f"{load}/lines/outcome={outcome}" for load in loads)
    return [folder for folder in folders if Folder(spark, folder).exists()]


def _read_rejected_lines(spark: SparkSession, loads: Sequence[str]) -> DataFrame:
    bad_lines_df = read_parquet(
        spark, _BAD_LINES_SCHEMA, _list_outcome_folders(spark, loads, BAD)
    )
    numbered_df = with_line_numbers(
        bad_lines_df, _read_splits(spark, loads), ["load_no", "file_path"]
    )
    return numbered_df.select(
        "load_no", "file_path", "line_no", *ERROR_COLUMNS, "line_text"
    )


def _aggregate_by_file(splits_df: DataFrame) -> DataFrame:
    return splits_df.groupBy("load_no", "file_path", "status").agg(
        expr("sum(if(status = 'loaded', num_records, 0)) AS rows_loaded"),
        F.sum("bad_lines").alias("bad_lines"),
        F.sum("empty_lines").alias("empty_lines"),
    )
