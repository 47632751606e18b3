"""Tests for streaming with late data, restarts and replayed batches. Corrupt lines are synthetic."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stagelake import schemas
from stagelake.streaming import feeds, hourly, loads, sessions
from stagelake.tables import recovery
from stagelake.tables.database import Table
from stagelake.tables.loading import quarantine
from tests.helpers import at, collect_row_counts, create_df, write_stage
from tests.odd_data import job, make_observation_json, record

STATIONS = [(1, "Pier", 40.0, -74.0)]


@pytest.fixture
def table(database):
    return database.table("t")


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def append_input_file(spark, input_dir, schema, rows):
    create_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(
        str(input_dir)
    )


def make_ride(start, seconds=60):
    dimension_keys = {"start_station_id": 1, "end_station_id": 1, "program_id": 1}
    return {"starttime": start and at(start), "tripduration": seconds, **dimension_keys}


def run_with_failure_and_restart(monkeypatch, start, after_commit):
    """Fail the next micro-batch just before or after the table commit, then restart the stream."""
    original_commit = Table.commit

    def failing_commit(self, *args):
        if after_commit:
            original_commit(self, *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "commit", failing_commit)
        start().awaitTermination()
    start().awaitTermination()


def test_log_files_are_ingested_once_regardless_of_age(spark, inbox, table):
    stage = write_stage(
        spark, inbox, {"a/1.json": ['{"pid":1}', "{"], "2.txt": ['{"pid":2}']}
    )
    loads.stream_log_headers(stage, table).awaitTermination()
    write_stage(spark, inbox, {"b/c/3.json": ['{"pid":3}', '[{"pid":4}]']})
    os.utime(inbox / "b/c/3.json", (86_400, 86_400))
    for _ in range(2):
        loads.stream_log_headers(stage, table).awaitTermination()
        assert collect_row_counts(
            table.read().dropna(subset="read_at"), "pid"
        ) == collect_row_counts([(1,), (3,), (None,)])


@pytest.mark.parametrize("after_commit", [False, True])
def test_rides_and_rejected_lines_are_written_exactly_once(
    spark, inbox, table, monkeypatch, after_commit
):
    stage = write_stage(
        spark, inbox, {"1.csv": ["1,2019-01-01 00:00:00", "2", "2", "bad"]}
    )
    loads.stream_distinct_trips(stage, table).awaitTermination()
    lines_with_duplicates = [
        '"1",01/01/2019 00:00:00',
        "2,,",
        "3,2017-01-01 00:00:00",
        "worse",
    ]
    write_stage(spark, inbox, {"2.csv.gz": lines_with_duplicates})
    run_with_failure_and_restart(
        monkeypatch, lambda: loads.stream_distinct_trips(stage, table), after_commit
    )

    assert collect_row_counts(table.read(), "tripduration") == collect_row_counts(
        [(1,), (2,), (3,)]
    )
    assert collect_row_counts(
        quarantine(table), "line_no", "line_text"
    ) == collect_row_counts([(4, "bad"), (4, "worse")])


def test_stream_fails_after_rollback_until_table_is_truncated(spark, inbox, table):
    stage = write_stage(spark, inbox, {"1.json": ["{}"]})
    loads.stream_log_headers(stage, table).awaitTermination()
    batch_entry = (
        table.database.history().filter("query_text LIKE 'stream batch%'").first()
    )
    recovery.restore(table, before=batch_entry.query_id)
    write_stage(spark, inbox, {"2.json": ["{}"]})
    with pytest.raises(StreamingQueryException, match="set back"):
        loads.stream_log_headers(stage, table).awaitTermination()

    table.truncate()
    loads.stream_log_headers(stage, table).awaitTermination()
    assert table.read().count() == 2


def test_stale_observation_does_not_overwrite_latest(spark, inbox, table, monkeypatch):
    monkeypatch.setattr("stagelake.sources.stage.LARGE_GZIP_BYTES", 1)
    input_files = {
        "b.json": [
            make_observation_json(100, 1, "first"),
            make_observation_json(100, 1, "second"),
            "{",
        ],
        "a.json": [
            make_observation_json(100, 1, "earlier file"),
            make_observation_json(5, 2, "old"),
            make_observation_json(None, 3),
        ],
        "c.json.gz": [
            make_observation_json(99, 1, "late"),
            make_observation_json(6, 2, None),
        ],
    }
    for name, lines in input_files.items():
        loads.stream_current_weather(
            write_stage(spark, inbox, {name: lines}), table
        ).awaitTermination()
    assert collect_row_counts(
        table.read(), "city_id", "city_name"
    ) == collect_row_counts([(1, "second"), (2, None)])
    assert collect_row_counts(quarantine(table), "file_path", "line_no") == {
        ("b.json", 3): 1
    }


@pytest.mark.parametrize("after_commit", [False, True])
def test_hourly_stats_include_late_trips_without_double_counting_replays(
    spark, inbox, table, monkeypatch, after_commit
):
    def start_stream():
        return hourly.stream_hourly_stats(
            str(inbox), create_df(spark, schemas.STATIONS_SCHEMA, STATIONS), table
        )

    append_input_file(
        spark,
        inbox,
        schemas.TRIPS_SCHEMA,
        [make_ride("2017-01-01 05:10"), make_ride("2019-03-10 02:30"), make_ride(None)],
    )
    start_stream().awaitTermination()
    append_input_file(
        spark, inbox, schemas.TRIPS_SCHEMA, [make_ride("2017-01-01 05:20", 120)]
    )
    run_with_failure_and_restart(monkeypatch, start_stream, after_commit)
    append_input_file(
        spark, inbox, schemas.TRIPS_SCHEMA, [make_ride("2017-01-01 05:30", 180)]
    )
    start_stream().awaitTermination()

    assert collect_row_counts(table.read()) == collect_row_counts(
        [(at("2017-01-01 05:00"), 3, 2.0, 0.0), (at("2019-03-10 02:00"), 1, 1.0, 0.0)]
    )


def test_demand_and_weather_are_combined_regardless_of_arrival_order(
    spark, inbox, tmp_path, table
):
    duplicate_observations = [
        make_observation_json("2019-06-01 12:10:00", temp=273.15)
    ] * 2
    stage = write_stage(spark, tmp_path / "weather", {"1.json": duplicate_observations})
    append_input_file(
        spark, inbox, schemas.TRIPS_SCHEMA, [make_ride("2019-06-01 09:00")]
    )
    hourly.stream_demand_and_weather(str(inbox), stage, table).awaitTermination()
    assert collect_row_counts(table.read()) == {
        (at("2019-06-01 09:00"), 1, 0, None, None): 1
    }

    write_stage(
        spark,
        tmp_path / "weather",
        {"2.json": [make_observation_json("2019-06-01 13:00:00", temp=None)]},
    )
    append_input_file(
        spark, inbox, schemas.TRIPS_SCHEMA, [make_ride("2019-06-01 08:59")] * 3
    )
    hourly.stream_demand_and_weather(str(inbox), stage, table).awaitTermination()
    assert collect_row_counts(table.read()) == collect_row_counts(
        [
            (at("2019-06-01 08:00"), 3, 2, 0.0, 3.5),
            (at("2019-06-01 09:00"), 1, 1, None, None),
        ]
    )


def test_late_record_merges_sessions_across_week_boundary(spark, inbox, table):
    def ingest_records(*event_times, user="ana"):
        rows = [
            (0, record(event_time, [job(1, "hit")], user), at("2019-10-01"))
            for event_time in event_times
        ]
        append_input_file(spark, inbox, schemas.LOG_RECORDS_SCHEMA, rows)
        sessions.stream_activity_sessions(str(inbox), table).awaitTermination()

    ingest_records("2019-09-04 23:10:00", "2019-09-05 00:10:00", "2019-09-20 00:00:00")
    assert table.read().count() == 3
    ingest_records("2019-09-04 23:40:00", user="-")
    ingest_records("2019-09-04 23:40:00")
    assert collect_row_counts(table.read()) == collect_row_counts(
        [
            ("ana", at("2019-09-04 23:10"), at("2019-09-05 00:10"), 3, 3),
            ("ana", at("2019-09-20"), at("2019-09-20"), 1, 1),
        ]
    )


def test_replayed_batch_is_delivered_once_per_account(
    spark, inbox, tmp_path, monkeypatch
):
    entitlements = [("Publisher Account", "PUB", "%"), ("A", "A1", "A%")]
    location = str(tmp_path / "feeds")
    original_deliver_batch = feeds.deliver_batch

    def run_stream():
        feeds.stream_account_feeds(
            str(inbox),
            create_df(spark, schemas.STATIONS_SCHEMA, STATIONS),
            create_df(spark, schemas.PROGRAMS_SCHEMA, [(1, "Annual")]),
            create_df(spark, schemas.ENTITLEMENTS_SCHEMA, entitlements),
            location,
        ).awaitTermination()

    def deliver_then_fail(*args):
        original_deliver_batch(*args)
        raise InterruptedError

    append_input_file(spark, inbox, schemas.TRIPS_SCHEMA, [make_ride(None)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(feeds, "deliver_batch", deliver_then_fail)
        run_stream()
    append_input_file(spark, inbox, schemas.TRIPS_SCHEMA, [make_ride(None)])
    run_stream()

    assert collect_row_counts(
        feeds.open_account_feeds(spark, location).read(), "acct"
    ) == {("PUB",): 2, ("A1",): 2}
    account_rows = spark.read.parquet(
        f"{location}/account=A1", recursiveFileLookup=True
    ).collect()
    assert [(row.acct, row.start_station_name[:8]) for row in account_rows] == [
        ("A1", "REDACTED")
    ] * 2
