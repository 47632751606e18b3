"""Tests for stages, dry-run validation, exports and scratch storage. Corrupt lines are synthetic."""

from __future__ import annotations

import gzip
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from stagelake.jobs import exports
from stagelake.operators.execution import setting
from stagelake.schemas import (
    BIGINT,
    FLAT_TRIPS_SCHEMA,
    LOG_RECORDS_SCHEMA,
    PACKED_STAGE_SCHEMA,
    columns,
)
from stagelake.sources.exports import read_quarantined_rows
from stagelake.sources.formats import CsvFormat
from stagelake.sources.journal import ReleaseStore
from stagelake.sources.packed import unpack_stage
from stagelake.sources.scratch import shared_folder
from stagelake.sources.stage import Stage
from stagelake.sources.validation import validate
from tests.helpers import at, collect_row_counts, create_df, write_stage

NUMBERS_FORMAT = CsvFormat(columns(n=BIGINT))
FILES = {
    "2019/a b+%20.csv": ["1"],
    "2019/x=1/{c}.csv.gz": ["2", ""],
    "2019_resent/é*.txt": ["3"],
}


@pytest.mark.parametrize(
    ("prefix", "numbers"),
    [
        ("", [1, 2, 3]),
        ("2019/", [1, 2]),
        ("2019", [1, 2, 3]),
        ("2019/x=1/{c}.csv.gz", [2]),
        ("no/", []),
    ],
)
def test_filters_files_by_path_prefix(spark, tmp_path, prefix, numbers):
    stage = write_stage(spark, tmp_path / "my [stage]", FILES)
    expected_paths = [list(FILES)[n - 1] for n in numbers]
    assert collect_row_counts(stage.scan(NUMBERS_FORMAT, prefix)) == collect_row_counts(
        zip(expected_paths, numbers)
    )
    assert collect_row_counts(stage.files(prefix), "file_path") == collect_row_counts(
        zip(expected_paths)
    )


def test_scan_skips_files_outside_prefix(spark, tmp_path):
    stage = write_stage(spark, tmp_path, FILES)
    (tmp_path / "2018.csv.gz").write_bytes(b"not gzip")
    assert stage.scan(NUMBERS_FORMAT, "2019/").count() == 2


def test_inventory_reports_actual_file_sizes(spark, tmp_path):
    inventory_df = write_stage(spark, tmp_path, FILES).inventory()
    assert collect_row_counts(inventory_df) == collect_row_counts(
        (
            path,
            len(lines),
            len(lines) + 1,
            path.endswith(".gz"),
            (tmp_path / path).stat().st_size,
        )
        for path, lines in FILES.items()
    )


def test_missing_stage_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Stage(spark, str(tmp_path / "missing"))


def test_unpack_preserves_bytes_and_line_order(spark, tmp_path):
    files = {"a/b c.txt": [f"é {n}\r" for n in range(3000)], "d.gz": ["", '"x"', ""]}
    rows = [
        (path, n, line)
        for path, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    unpack_stage(
        create_df(spark, PACKED_STAGE_SCHEMA, rows).repartition(5), str(tmp_path)
    )
    assert (tmp_path / "a/b c.txt").read_bytes().decode().split("\n")[:-1] == files[
        "a/b c.txt"
    ]
    assert gzip.decompress((tmp_path / "d.gz").read_bytes()) == b'\n"x"\n\n'


@pytest.mark.parametrize("name", ["../outside.csv", "/absolute.csv"])
def test_unpack_rejects_paths_outside_stage(spark, tmp_path, name):
    with pytest.raises(Exception, match="not a path below the stage"):
        unpack_stage(
            create_df(spark, PACKED_STAGE_SCHEMA, [(name, 1, "1")]),
            str(tmp_path / "stage"),
        )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    lines = [
        f"line {n}" if n % 97 == 0 else "" if n % 5 == 0 else str(n)
        for n in range(1, 3001)
    ]
    stage = write_stage(spark, tmp_path, {"a.csv": lines, "b.csv.gz": lines})
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        result = validate(stage, NUMBERS_FORMAT)
    expected_rejects = [(n, f"line {n}") for n in range(97, 3001, 97)]
    assert collect_row_counts(
        result.rejects, "line_no", "line_text"
    ) == collect_row_counts(expected_rejects * 2)
    assert collect_row_counts(
        result.files, "num_lines", "bad_lines", "first_bad_line"
    ) == {(3000, 30, 97): 2}


def test_large_gzip_file_is_parsed_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("stagelake.sources.stage.LARGE_GZIP_BYTES", 1000)
    monkeypatch.setattr("stagelake.sources.stage.LINES_PER_RUN", 100)
    stage = write_stage(
        spark, tmp_path, {"a.csv.gz": [*map(str, range(2000)), "unfit"]}
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert len(collect_row_counts(stage.lines().select(spark_partition_id()))) > 4
        assert collect_row_counts(validate(stage, NUMBERS_FORMAT).files) == {
            ("a.csv.gz", 2001, 1, 2001, 2000): 1
        }


def test_export_overwrites_previous_export(spark, tmp_path):
    initial_df = create_df(
        spark, FLAT_TRIPS_SCHEMA, [{"bikeid": n} for n in range(50)]
    ).coalesce(1)
    files = exports.export_flat_trips(initial_df, str(tmp_path)).files().collect()
    assert len(files) > 1 and all(file.file_path.endswith(".gz") for file in files)

    exports.export_flat_trips(create_df(spark, FLAT_TRIPS_SCHEMA, [{}]), str(tmp_path))
    assert collect_row_counts(
        Stage(spark, str(tmp_path)).scan(CsvFormat(FLAT_TRIPS_SCHEMA)), "bikeid"
    ) == {(None,): 1}


def test_failed_publish_preserves_current_release(spark, tmp_path):
    release_store = ReleaseStore(spark, str(tmp_path))
    published_release = release_store.publish(spark.range(1).write.parquet)
    with pytest.raises(Exception, match="broken"):
        release_store.publish(
            spark.sql("SELECT string(raise_error('broken')) AS x").write.parquet
        )
    assert release_store.current() == published_release


def test_log_export_nests_valid_json_and_quarantines_invalid_json(spark, tmp_path):
    timestamp = at("2019-03-10 02:30:00.000001")
    rows = [
        (1, '{"k":\n"a", "log_json": null}', timestamp),
        (2, '{"k":', timestamp),
        (3, "null", timestamp),
    ]
    export = exports.export_log_records(
        create_df(spark, LOG_RECORDS_SCHEMA, rows), str(tmp_path)
    )

    exported_records = [json.loads(line.line_text) for line in export.lines().collect()]
    assert {record["id_json"]: record["log_json"] for record in exported_records} == {
        1: {"k": "a", "log_json": None},
        3: None,
    }
    reloaded_df = exports.read_log_export(export)
    assert collect_row_counts(
        reloaded_df, "id_json", "dts_json", "record_kind"
    ) == collect_row_counts([(1, timestamp, "a"), (3, timestamp, None)])
    (quarantined_row,) = read_quarantined_rows(export).collect()
    assert json.loads(quarantined_row.line_text)["log_json"] == '{"k":'


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_storage_requires_shared_directory_on_cluster():
    assert (
        shared_folder(make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///s"}))
        == "hdfs:///s"
    )
    assert Path(
        shared_folder(make_fake_session("local[2]", {})).removeprefix("file:")
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))
