"""End-to-end job tests, including reruns and recovery from interruption. Corrupt lines are synthetic."""

from __future__ import annotations

import json
import logging
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.sql.functions import to_json

from stagelake import schemas
from stagelake.functions.json_values import Json
from stagelake.jobs import loads, log_tables, reporting, upkeep, views
from stagelake.jobs.migration import move_flat_trips
from stagelake.jobs.promotion import promote_weather
from stagelake.jobs.sharing import get_current_extracts, publish_extracts
from stagelake.operators.documents import parse_valid_documents
from stagelake.plans import logs
from stagelake.sources.datasets import read_table
from stagelake.tables.database import Database
from stagelake.tables.derived import Summary
from stagelake.tables.loading import quarantine
from tests.helpers import at, collect_row_counts, create_df, write_stage
from tests.odd_data import job, make_observation_json, record

NOON = at("2019-06-01 12:00")
RIDE = {"starttime": NOON, "start_station_id": 1, "end_station_id": 2}
ENTITLEMENTS = [
    ("Publisher Account", "PUB", "%"),
    ("A", "A1", "Annual%"),
    ("B", "B1", "Day%"),
]


@pytest.fixture
def star(spark, database):
    tables = {
        "trips": (
            schemas.TRIPS_SCHEMA,
            [{**RIDE, "program_id": n} for n in (1, 1, 2, 3)],
        ),
        "stations": (
            schemas.STATIONS_SCHEMA,
            [(1, "Pier", 40.0, -74.0), (2, "Park", 40.1, -74.0)],
        ),
        "programs": (schemas.PROGRAMS_SCHEMA, [(1, "Annual"), (2, "Day"), (3, None)]),
    }
    for name, (schema, rows) in tables.items():
        database.table(name).replace(create_df(spark, schema, rows))
    return database


def test_hourly_trip_report_is_idempotent(spark, tmp_path, star, caplog):
    line = "60,2019-06-01 12:00:00,,1,2,,,,,1"
    stage = write_stage(
        spark, tmp_path / "stage", {"2019/a.csv": [line], "2018/b.csv": [line, "x"]}
    )
    database = Database(spark, str(tmp_path / "loaded"), "loaded")
    lookups = star.read("stations"), star.read("programs")
    with caplog.at_level(logging.INFO, "stagelake"):
        for _ in range(2):
            report = reporting.report_hourly_trips(stage, database, *lookups, "2019/")
            assert collect_row_counts(report, "start_hour", "num_trips") == {
                (NOON, 2): 1
            }
    assert [
        entry.args[1] for entry in caplog.records if entry.name == reporting.__name__
    ] == [1, 2, 2, 2]
    assert spark.table("loaded_trips_enriched").count() == 2
    assert quarantine(database.table("trips")).count() == 1


def test_conditions_report_does_not_reload_files(spark, tmp_path, database):
    trips_stage = write_stage(
        spark, tmp_path / "rides", {"a.csv": ["1,2019-06-01 12:10:00", '"']}
    )
    lines = [
        make_observation_json("2019-06-01 12:00:00"),
        make_observation_json("2019-06-01 12:59:59"),
        "{",
    ]
    weather_stage = write_stage(spark, tmp_path / "weather", {"a.json": lines})
    weather_db = Database(spark, str(tmp_path / "climate"), "climate")
    for _ in range(2):
        assert collect_row_counts(
            reporting.report_conditions(
                trips_stage, weather_stage, database, weather_db
            )
        ) == {("Snow", 2): 1}
    assert quarantine(database.table("trips_flat")).count() == 1
    assert quarantine(weather_db.table("weather")).count() == 1


@pytest.mark.parametrize(
    "documents",
    [
        ['{"id":1,"ID":2,"Id":{"a":1,"A":null}}', '{"id":1,"ID":3}'],
        [
            '{"id":1,"":0,"a.b":{},"a b,;{}()=":[],"value":1,"typed_value":2,"metadata":null}'
        ],
        [
            '{"id":1,"n":1.5}',
            '{"id":1,"n":12345678901234567890123456789012345678}',
            '{"id":1,"n":1e-7}',
        ],
        [
            '{"id":1,"x":[1,"a",{"b":[null]}]}',
            '{"id":"1","x":{"b":true}}',
            '{"id":1.9,"x":"\\u0000"}',
        ],
    ],
)
def test_loaded_documents_round_trip_and_are_queryable_by_path(
    spark, tmp_path, database, documents
):
    stage = write_stage(spark, tmp_path / "stage", {"a.json": documents * 20})
    loaded_df = loads.load_weather(stage, database).table.read()
    assert [json.loads(row[0]) for row in loaded_df.select(to_json("v")).collect()] == [
        json.loads(document) for document in documents * 20
    ]
    assert collect_row_counts(loaded_df.select(Json("v").integer("id"))) == {
        (1,): 20 * len(documents)
    }


@pytest.mark.parametrize(
    "plan", [logs.query_facts, logs.activity, logs.miscounted_jobs]
)
def test_log_plan_results_match_for_string_and_variant_input(
    spark, odd_data, database, plan
):
    raw_df = read_table(spark, odd_data, "log_records")
    valid_df, document = parse_valid_documents(raw_df, "log_json")
    database.table("parsed").replace(
        valid_df.select("id_json", document.variant().alias("log_json"))
    )
    assert collect_row_counts(plan(database.read("parsed"))) == collect_row_counts(
        plan(raw_df)
    )


def test_weather_promotion_is_incremental_and_leaves_production_self_contained(
    spark, tmp_path, star
):
    for name, kelvin in (("a.json", 283.15), ("b.json", 293.15)):
        lines = [make_observation_json("2019-06-01 16:30:00", temp=kelvin), "{"]
        promote_weather(write_stage(spark, tmp_path / "stage", {name: lines}), star)
    assert (
        star.read("weather").count() == quarantine(star.table("weather")).count() == 2
    )
    assert Database(spark, star.folder.path("dev")).tables() == []
    promoted_state = star.table("weather").state()
    assert all(
        path.startswith(star.folder.path("data/weather/"))
        for path in promoted_state.folders + promoted_state.loads
    )

    result = views.run_sql(
        star, "SELECT round(temp_avg_f), count(*) FROM trips_weather GROUP BY 1"
    )
    assert collect_row_counts(result) == {(59.0, 4): 1}
    star.table("entitlements").replace(
        create_df(spark, schemas.ENTITLEMENTS_SCHEMA, ENTITLEMENTS)
    )
    assert views.publish_secure_trips_weather(star, "A1").count() == 2
    assert views.publish_secure_trips_weather(star, "unknown").count() == 0


def test_log_job_resumes_after_interruption_between_table_writes(
    spark, tmp_path, database, monkeypatch
):
    def stage_log_file(name, ts):
        return write_stage(
            spark, tmp_path / "stage", {name: [record(ts, [job(1, "hit", "miss")])]}
        )

    def raise_interrupted(*_):
        raise InterruptedError

    log_tables.summarize_staged_logs(
        stage_log_file("b.json", "2019-09-01 00:00:10"), database
    )
    first_load = collect_row_counts(database.read("log_records"))
    stage = stage_log_file("a.json", "2019-09-01 00:00:00")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Summary, "refresh", raise_interrupted)
        log_tables.summarize_staged_logs(stage, database)

    for _ in range(2):
        sessions = log_tables.summarize_staged_logs(stage, database)
        assert collect_row_counts(sessions, "duration", "queries") == {(10, 4): 1}
    assert first_load < collect_row_counts(database.read("log_records"))
    assert collect_row_counts(
        database.read("query_facts"), "id", "query_uid"
    ) == collect_row_counts([(1, 1), (1, 2), (2, 3), (2, 4)])


def test_query_subids_are_contiguous_when_many_jobs_share_an_id(spark, database):
    rows = [(1, record(0, [job(None, "hit", "miss")] * 20_000), NOON)]
    facts = log_tables.rebuild_query_facts(
        create_df(spark, schemas.LOG_RECORDS_SCHEMA, rows), database.table("facts")
    )
    assert collect_row_counts(
        facts, "query_subid", "elapsed_query"
    ) == collect_row_counts((n + 1, n % 2 * 1.5) for n in range(40_000))


def test_log_load_merge_is_idempotent(spark, database):
    rows = [
        (1, record("2019-09-01 00:00:10", [job(1, "hit")]), at("2019-09-02")),
        (
            2,
            record("2019-09-01 00:00:00", [job(1, "hit")]),
            at("2019-09-03 00:00:00.000001"),
        ),
    ]
    sessions = database.table("sessions")
    for batch in (rows[:1], rows[1:], rows[1:], rows):
        merged = log_tables.merge_new_log_loads(
            create_df(spark, schemas.LOG_RECORDS_SCHEMA, batch), sessions
        )
    assert collect_row_counts(merged, "duration", "queries", "merge_action") == {
        (10, 2, "updated"): 1
    }


def test_dry_run_writes_report_without_modifying_stage(spark, tmp_path):
    stage = write_stage(spark, tmp_path / "stage", {"a.csv": ["1", "x"]})
    for _ in range(2):
        rejects = loads.validate_trip_stages(stage, stage, str(tmp_path / "report"))
    assert collect_row_counts(rejects, "stage_name", "line_no") == collect_row_counts(
        [("stage_trips", 2), ("stage_trips_flat", 2)]
    )
    assert [path.name for path in (tmp_path / "stage").iterdir()] == ["a.csv"]


def test_station_upsert_is_idempotent(spark, star):
    coordinates = {"start_station_latitude": 40.5, "start_station_longitude": -74.5}
    trip_rows = [
        {**RIDE, **coordinates, "start_station_name": name} for name in ("Quay", "Dock")
    ]
    for _ in range(2):
        lookup = upkeep.update_stations(
            star.table("stations"),
            create_df(spark, schemas.FLAT_TRIPS_SCHEMA, trip_rows),
        )
        assert collect_row_counts(lookup) == collect_row_counts(
            [(1, "Dock", 40.5, -74.5, "replaced"), (2, "Park", 40.1, -74.0, "kept")]
        )
    assert collect_row_counts(
        views.publish_enriched_trips(star), "start_station_name"
    ) == {("Dock",): 4}


def test_extracts_enforce_account_entitlements(spark, tmp_path, star):
    share_dir = str(tmp_path / "share")

    def publish(rules):
        weather = create_df(spark, "v string", [])
        entitlements = create_df(spark, schemas.ENTITLEMENTS_SCHEMA, rules)
        lookups = star.read("stations"), star.read("programs")
        return publish_extracts(
            star.table("trips"), *lookups, weather, entitlements, share_dir
        )

    report = publish(ENTITLEMENTS)
    assert collect_row_counts(report) == collect_row_counts(
        [("Annual", "PUB", 2), ("Day", "PUB", 1), ("Annual", "A1", 2), ("Day", "B1", 1)]
    )
    for account in ("PUB", "A1", "B1"):
        rows = ds.dataset(Path(share_dir) / f"account={account}").to_table().to_pylist()
        assert {row["acct"] for row in rows} == {account}
        assert ("Pier" in str(rows)) == ("Park" in str(rows)) == (account == "PUB")

    publish(ENTITLEMENTS[:2])
    assert get_current_extracts(spark, share_dir).names() == [
        "account=A1",
        "account=PUB",
    ]
    assert get_current_extracts(spark, share_dir).read().count() == 5
    assert {file.parent.name for file in Path(share_dir).rglob("*.parquet")} == {
        "account=A1",
        "account=PUB",
    }
    assert (
        ds.dataset(
            [str(file) for file in Path(share_dir).rglob("*.parquet")]
        ).count_rows()
        == 5
    )


def test_out_of_order_log_load_is_merged_once(spark, database):
    rows = [(n, record(n, [job(1, "hit")]), at(f"2019-09-0{n}")) for n in (3, 2)]
    for batch in (rows[:1], rows, rows):
        merged = log_tables.merge_new_log_loads(
            create_df(spark, schemas.LOG_RECORDS_SCHEMA, batch), database.table("s")
        )
    assert collect_row_counts(merged, "duration", "queries") == {(1, 2): 1}


def test_builds_facts_from_parsed_records_and_quarantines_invalid_json(spark, database):
    rows = [
        (1, record(0, [job(1, "hit", "miss")]), NOON),
        (2, '{"k":', NOON),
        (3, "null", NOON),
    ]
    parsed_df = log_tables.store_parsed_records(
        create_df(spark, schemas.LOG_RECORDS_SCHEMA, rows), database.table("parsed")
    )
    assert (
        collect_row_counts(parsed_df, "id_json") == collect_row_counts([(1,), (3,)])
        and dict(parsed_df.dtypes)["log_json"] == "variant"
    )
    assert collect_row_counts(
        database.read("parsed_invalid"), "id_json", "log_text"
    ) == {(2, '{"k":'): 1}
    facts = log_tables.rebuild_query_facts(parsed_df, database.table("facts"))
    assert collect_row_counts(facts, "query_uid", "cache_hit") == collect_row_counts(
        [(1, "hit"), (2, "miss")]
    )


def test_weather_view_is_lazily_evaluated(spark, tmp_path, star):
    def load_observation(name, kelvin):
        lines = [make_observation_json("2019-06-01 16:30:00", temp=kelvin)]
        loads.load_weather(write_stage(spark, tmp_path / "stage", {name: lines}), star)

    load_observation("a.json", 283.15)
    sc = spark.sparkContext
    trips = star.table("trips")
    sc.setJobGroup("lazy view", "")
    views.publish_trips_weather(star)
    trips.commit("insert into trips", trips.state(), trips.state())
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup("lazy view") == []

    hourly_files = views.refresh_hourly_weather(star).inputFiles()
    assert views.refresh_hourly_weather(star).inputFiles() == hourly_files
    assert set(hourly_files) <= set(star.read("trips_weather").inputFiles())
    load_observation("b.json", 293.15)
    assert collect_row_counts(
        spark.sql("SELECT round(temp_avg_c) FROM trips_weather")
    ) == {(15.0,): 4}


def test_flat_trip_migration_to_star_schema_is_idempotent(spark, star):
    station_fields = {
        "start_station_name": "Quay",
        "start_station_latitude": 40.5,
        "start_station_longitude": -74.5,
    }
    trip_rows = [
        {**RIDE, **station_fields, "start_station_id": 9, "membership_type": name}
        for name in ("Day", "day", "", None)
    ]
    for _ in range(2):
        report = move_flat_trips(
            create_df(spark, schemas.FLAT_TRIPS_SCHEMA, trip_rows), star
        )
    assert collect_row_counts(report) == {(4, 0, 0, 1): 1}
    assert collect_row_counts(star.read("programs")) == collect_row_counts(
        [(1, "Annual"), (2, "Day"), (3, None), (4, ""), (5, "day")]
    )
    assert collect_row_counts(
        star.read("trips").filter("from_flat"), "program_id"
    ) == collect_row_counts([(2,), (5,), (4,), (None,)])
    assert collect_row_counts(star.read("trips_enriched"), "start_station_name") == {
        ("Pier",): 4,
        ("Quay",): 3,
    }
