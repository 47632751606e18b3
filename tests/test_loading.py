"""Tests for exactly-once file loading, including after failures. Corrupt lines are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from stagelake.operators.execution import setting
from stagelake.schemas import BIGINT, STRING, columns, with_lineage
from stagelake.sources.formats import CsvFormat, JsonFormat
from stagelake.sources.journal import ConcurrentWriteError
from stagelake.tables import loading, recovery
from stagelake.tables.database import Database
from stagelake.tables.loading import (
    LoadError,
    OnError,
    copy_into,
    loaded_files,
    quarantine,
)
from tests.helpers import collect_row_counts, write_stage

NUMBERS_FORMAT = CsvFormat(columns(n=BIGINT))
FILES = {
    "a/1 x.csv": ["1", "", "1"],
    "b/2.csv.gz": ["2"],
    "b/3.csv": ["3", "", "three"],
}


@pytest.fixture
def stage(spark, tmp_path):
    return write_stage(spark, tmp_path / "stage", FILES)


@pytest.fixture
def table(database):
    return database.table("t").declare(with_lineage(NUMBERS_FORMAT.schema))


def test_overlapping_loads_ingest_each_file_once(spark, tmp_path, stage, table):
    copy_into(table, stage, NUMBERS_FORMAT, prefix="a/")
    copy_into(table, stage, NUMBERS_FORMAT, on_error=OnError.CONTINUE)
    assert copy_into(table, stage, NUMBERS_FORMAT).files().count() == 0
    write_stage(spark, tmp_path / "stage", {"a/1 x.csv": ["9"], "a/[new].csv": ["4"]})
    copy_into(table, stage, NUMBERS_FORMAT)

    assert collect_row_counts(table.read(), "n", "load_no") == collect_row_counts(
        [(1, 1), (1, 1), (2, 2), (3, 2), (4, 4)]
    )
    assert collect_row_counts(quarantine(table)) == {
        (2, "b/3.csv", 3, "unfit_value", "n", "three", "three"): 1
    }


def test_deleted_rows_are_not_reloaded(stage, table):
    for prefix in ("a/", "b/2"):
        copy_into(table, stage, NUMBERS_FORMAT, prefix=prefix)
    table.delete(col("n") == 1)
    copy_into(table, stage, NUMBERS_FORMAT, on_error=OnError.CONTINUE)
    assert collect_row_counts(table.read(), "n") == collect_row_counts([(2,), (3,)])


def test_strict_load_fails_atomically_and_reports_error_location(stage, table):
    with pytest.raises(LoadError, match="b/3.csv, line 3: unfit_value in column n"):
        copy_into(table, stage, NUMBERS_FORMAT)
    assert table.read().count() == loaded_files(table).count() == 0


@pytest.mark.parametrize(
    ("on_error", "at_first", "after_repair"),
    [
        (OnError.SKIP_FILE, [1, 1, 2], [1, 1, 2]),
        (OnError.FAIL_FOLDER, [1, 1], [1, 1, 2, 3]),
    ],
)
def test_skipped_files_stay_skipped_and_failed_folders_are_retried(
    spark, tmp_path, stage, table, on_error, at_first, after_repair
):
    copy_into(table, stage, NUMBERS_FORMAT, on_error=on_error)
    assert collect_row_counts(table.read(), "n") == collect_row_counts(zip(at_first))
    write_stage(spark, tmp_path / "stage", {"b/3.csv": ["3"]})
    copy_into(table, stage, NUMBERS_FORMAT, on_error=on_error)
    assert collect_row_counts(table.read(), "n") == collect_row_counts(
        zip(after_repair)
    )


def test_uncommitted_load_is_invisible_and_cannot_commit_after_rerun(
    spark, stage, table
):
    pending_load = loading.prepare_load(
        table, stage, NUMBERS_FORMAT, on_error=OnError.CONTINUE
    )
    assert pending_load.rows().count() == 4
    assert table.read().count() == quarantine(table).count() == 0

    reopened_table = Database(spark, table.database.folder.location).table("t")
    copy_into(reopened_table, stage, NUMBERS_FORMAT, on_error=OnError.CONTINUE)
    with pytest.raises(ConcurrentWriteError):
        pending_load.commit()
    assert (table.read().count(), quarantine(table).count()) == (4, 1)


def test_restoring_pre_load_version_allows_reloading_files(stage, table):
    copy_into(table, stage, NUMBERS_FORMAT, prefix="a/")
    load_id = (
        table.database.history().filter("query_text LIKE 'copy%'").first().query_id
    )
    recovery.restore(table, before=load_id)
    assert (
        copy_into(table, stage, NUMBERS_FORMAT, prefix="a/").rows().count()
        == table.read().count()
        == 2
    )


@pytest.mark.parametrize("in_pieces", [False, True])
def test_ids_follow_file_line_and_element_order_regardless_of_input_splits(
    spark, tmp_path, database, monkeypatch, in_pieces
):
    def make_lines(start):
        groups = (
            [str(n), "", f"[{n + 1},{n + 2}]", "[]"]
            for n in range(start, start + 900, 3)
        )
        return [line for group in groups for line in group]

    files = {
        "B.json": make_lines(1),
        "a.json.gz": make_lines(901),
        "a/bad.json": ["0", "{"],
        "b.json": make_lines(1801),
    }
    stage = write_stage(spark, tmp_path / "stage", files)
    table = database.table("t").declare(columns(id=BIGINT, v=STRING))
    json_format = JsonFormat(strip_outer_array=True, as_text=True)
    if in_pieces:
        monkeypatch.setattr("stagelake.sources.stage.LARGE_GZIP_BYTES", 1000)
        monkeypatch.setattr("stagelake.sources.stage.LINES_PER_RUN", 100)
    with setting(
        spark, "spark.sql.files.maxPartitionBytes", "1000" if in_pieces else "1g"
    ):
        copy_into(table, stage, json_format, prefix="B", sequence="id")
        copy_into(table, stage, json_format, on_error=OnError.SKIP_FILE, sequence="id")
    assert collect_row_counts(table.read()) == collect_row_counts(
        (n, str(n)) for n in range(1, 2701)
    )
