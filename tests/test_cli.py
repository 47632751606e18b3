"""End-to-end CLI tests, from loading staged files to restoring and querying a table."""

from __future__ import annotations

import pytest

from stagelake.cli import COMMANDS, main
from tests.helpers import collect_row_counts, write_stage


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert command in capsys.readouterr().out


def test_load_truncate_restore_and_query(spark, tmp_path, capsys):
    stage_path, database_path, output_path = (
        str(tmp_path / name) for name in ("stage", "db", "answer")
    )
    write_stage(
        spark, tmp_path / "stage", {"a.csv": ["60", "120"], "b.csv": ["180", "unfit"]}
    )
    main(["load-trips", stage_path, database_path, "--on-error", "skip_file"])
    assert "skipped" in capsys.readouterr().out

    main(["truncate", f"{database_path}#trips"])
    main(["restore", f"{database_path}#trips", capsys.readouterr().out.strip()])
    main(
        [
            "sql",
            database_path,
            "SELECT sum(tripduration) AS seconds FROM trips",
            "--output",
            output_path,
        ]
    )
    assert collect_row_counts(spark.read.parquet(output_path)) == {(180,): 1}


def test_queries_are_resolved_by_name(spark, odd_data, capsys):
    main(["list-queries"])
    assert "trips_by_weekday: Rides per day of the week" in capsys.readouterr().out
    main(["query", "trips_by_weekday", odd_data])
    assert "Sun" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="trips_by_weekday"):
        main(["query", "trips_by_weekdy", odd_data])
