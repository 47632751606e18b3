"""Tests for unusual file names, record layouts, reloads and exports. Corrupt lines are synthetic."""

from __future__ import annotations

import gzip
import json
import re

import pytest

from stagelake.jobs import exports, loads
from stagelake.operators.execution import setting
from stagelake.schemas import FLAT_TRIPS_SCHEMA, PACKED_STAGE_SCHEMA
from stagelake.sources.layout import RecordLayout
from stagelake.sources.outlet import PublishTarget
from stagelake.sources.packed import unpack_stage
from stagelake.sources.stage import Stage
from stagelake.tables.loading import loaded_files, find_unloaded_paths, quarantine
from tests.helpers import collect_row_counts, create_df, write_stage

SPECIAL_PATHS = ["_b.csv", "_late/c.csv.gz", ".d.csv", "a.bz2", "2019/log-10:00.json"]


def test_files_with_special_names_are_listed_and_loaded_once(spark, tmp_path, database):
    names = ["a.csv", *SPECIAL_PATHS]
    packed_df = create_df(
        spark, PACKED_STAGE_SCHEMA, [(name, 1, str(n)) for n, name in enumerate(names)]
    )
    stage = unpack_stage(packed_df, str(tmp_path / "_my stage"))
    write_stage(spark, tmp_path / "_my stage", {"_temporary/0/part": ["9"]})
    assert collect_row_counts(
        stage.inventory(), "file_path", "num_lines", "text_bytes"
    ) == collect_row_counts((name, 1, 2) for name in names)

    loads.load_trips(stage, database)
    write_stage(spark, tmp_path / "_my stage", {"_late/e.csv": b"6"})
    table = loads.load_trips(stage, database).table
    assert collect_row_counts(
        table.read(), "tripduration", "file_path"
    ) == collect_row_counts(enumerate([*names, "_late/e.csv"]))
    with pytest.raises(ValueError, match="a stream cannot read"):
        stage.stream_lines()


def test_find_unloaded_paths_collapses_new_directories_to_prefixes(spark):
    loaded_df = create_df(
        spark, "file_path string", [("old/a.csv",), ("old/deep/b.csv",)]
    )
    new_files_df = create_df(
        spark,
        "file_path string",
        [("old/a.csv.2",), ("old/new/x/c.csv",), ("top.csv",)],
    )
    new_dir_df = spark.range(5000).selectExpr(
        "concat('fresh/', id % 7, '/', id, '.csv') AS file_path"
    )
    assert find_unloaded_paths(
        loaded_df.union(new_files_df).union(new_dir_df), loaded_df
    ) == ["fresh/", "old/a.csv.2", "old/new/", "top.csv"]


def test_load_applies_skip_header_and_record_delimiter(spark, tmp_path, database):
    content = "\r\n".join(
        [
            "a title",
            "0,names",
            *map(str, range(1, 600)),
            "",
            "stray header",
            "600,,,,,,Guest",
        ]
    )
    stage = write_stage(
        spark,
        tmp_path / "stage",
        dict.fromkeys(["a.csv", "b.csv.gz", "_c.csv"], content.encode()),
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        table = loads.load_trips(
            stage, database, skip_header=2, record_delimiter="\r\n"
        ).table
    expected_trips = [*((n, None) for n in range(1, 600)), (600, "Guest")]
    assert collect_row_counts(
        table.read(), "tripduration", "usertype"
    ) == collect_row_counts(expected_trips * 3)
    assert collect_row_counts(quarantine(table), "line_no", "line_text") == {
        (603, "stray header"): 3
    }


def test_multi_line_json_values_can_span_or_share_lines(spark, tmp_path, database):
    records = [{"k": f'a "{{[" b\\ {n}', "v": [n, None, {}]} for n in range(40)]
    files = {
        "a.json": [json.dumps(records, indent=2), 'null {"k": 1} 2', "", "[", "]"],
        "b.json.gz": ['{"k":', '"x y"}'],
        "cut.json": ['{"k": 1}', '{"k": [', "1"],
        "joined.json": ["{}{}"],
        "split_token.json": ["[tr", "ue]"],
        "split_string.json": ['["a', 'b"]'],
        "repeated_key.json": ['{"k": 1,', '"k": 2}'],
    }
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        table = loads.load_logs(
            write_stage(spark, tmp_path / "stage", files), database, multi_line=True
        ).table
    loaded_records = [
        json.loads(row.log_json) for row in table.read().orderBy("id_json").collect()
    ]
    assert loaded_records == [*records, None, {"k": 1}, 2, {"k": "x y"}]
    assert collect_row_counts(loaded_files(table), "status") == {
        ("loaded",): 2,
        ("skipped",): 5,
    }


def test_multi_line_json_reassembly_does_not_broadcast(spark, tmp_path, capsys):
    files = dict.fromkeys(
        ["a.json", "b.json.gz"],
        [line for n in range(300) for line in ('{"k":', f"{n}}}")],
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        values_df = write_stage(spark, tmp_path / "stage", files).lines(
            layout=RecordLayout(json_values=True)
        )
    actual = [(row.file_path, row.line_text) for row in values_df.collect()]
    assert collect_row_counts(actual) == collect_row_counts(
        [(name, f'{{"k": {n}}}') for name in files for n in range(300)]
    )
    values_df.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan
    assert "Broadcast" not in plan


def test_file_extension_filter_avoids_unicode_case_conversion(spark, tmp_path, capsys):
    names = ["a.json", "b.BZ2", "c.Zstd", "d.bz2x", "e.xlz4", "snappy"]
    lines_df = write_stage(
        spark, tmp_path / "stage", dict.fromkeys(names, ["1"])
    ).lines()
    assert collect_row_counts(lines_df, "file_path", "line_text") == collect_row_counts(
        [(name, "1") for name in names]
    )
    lines_df.explain("formatted")
    assert not re.search(r"\b(lower|upper)\(", capsys.readouterr().out)


def test_sync_replaces_rows_and_quarantined_lines_of_changed_files(
    spark, tmp_path, database
):
    initial_files = {
        "same.csv": ["1", "x"],
        "fixed.csv": ["2", "y"],
        "emptied.csv": ["3"],
        "swapped.csv": ["4", "5"],
    }
    loads.sync_trips(
        write_stage(spark, tmp_path / "monday", initial_files | {"purged.csv": ["6"]}),
        database,
    )
    updated_files = initial_files | {
        "fixed.csv": ["2", "7"],
        "emptied.csv": [],
        "swapped.csv": ["5", "4"],
        "new.csv": ["8"],
    }
    for _ in range(2):
        table = loads.sync_trips(
            write_stage(spark, tmp_path / "tuesday", updated_files), database
        ).table
    assert collect_row_counts(
        table.read(), "tripduration", "load_no"
    ) == collect_row_counts([(1, 1), (6, 1), (2, 2), (7, 2), (4, 2), (5, 2), (8, 2)])
    assert collect_row_counts(quarantine(table), "file_path", "line_no") == {
        ("same.csv", 2): 1
    }


def test_export_replaces_previous_export_and_preserves_other_files(spark, tmp_path):
    location = tmp_path / "export"
    exports.export_flat_trips(
        create_df(spark, FLAT_TRIPS_SCHEMA, [{"tripduration": 1}] * 20), str(location)
    )
    write_stage(spark, location, {"new.csv": ["3"]})
    exports.export_flat_trips(
        create_df(spark, FLAT_TRIPS_SCHEMA, [{"tripduration": 2}]), str(location)
    )
    assert (
        b"".join(gzip.decompress(file.read_bytes()) for file in location.rglob("*.gz"))
        == b"2" + b"," * 15 + b"\n"
    )
    assert collect_row_counts(
        Stage(spark, str(location)).scan(loads.FLAT_TRIP_FILE_FORMAT), "tripduration"
    ) == collect_row_counts([(2,), (3,)])


def test_publish_fails_on_path_conflict_and_preserves_unmanaged_files(spark, tmp_path):
    write_stage(spark, tmp_path / "share", {"id=0/theirs.txt": ["1"]})
    with pytest.raises(FileExistsError):
        PublishTarget(spark, str(tmp_path / "share")).publish(
            spark.sql("SELECT 0 id, 1 n").write.partitionBy("id").parquet
        )
    assert (tmp_path / "share/id=0/theirs.txt").exists()
