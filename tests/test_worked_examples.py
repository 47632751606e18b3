"""Tests for reports on small datasets with hand-calculated expected results."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stagelake.functions.times import hour_start
from stagelake.plans import network, sharing, stations, trip_weather, trips, weather
from stagelake.queries import loads, logs
from stagelake.schemas import FLAT_TRIPS_SCHEMA, PACKED_STAGE_SCHEMA, TRIPS_SCHEMA
from tests.helpers import at, collect_row_counts, create_df
from tests.odd_data import make_observation_json


def make_ride(start, stop=None, **extra_fields):
    return {"starttime": at(start), "stoptime": stop and at(stop), **extra_fields}


def documents(spark, json_strings):
    return create_df(spark, "v string", zip(json_strings))


def test_hour_start_can_be_used_twice_in_select_join_and_filter(spark):
    trips_df = create_df(
        spark,
        TRIPS_SCHEMA,
        [make_ride("1969-12-31 23:59:59.5", "2019-03-10 02:30"), {}],
    ).select("starttime", "stoptime")
    start_hour = hour_start(col("starttime"))
    stop_hour = hour_start(col("stoptime"))
    assert collect_row_counts(
        trips_df.select(start_hour, stop_hour)
    ) == collect_row_counts(
        [(at("1969-12-31 23:00"), at("2019-03-10 02:00")), (None, None)]
    )
    timestamps_df = create_df(
        spark, "t timestamp_ntz", [(at("2019-03-10 02:59"),), (at("2019-03-10 03:30"),)]
    )
    assert collect_row_counts(
        trips_df.join(timestamps_df, stop_hour == hour_start(col("t"))), "t"
    ) == {(at("2019-03-10 02:59"),): 1}
    assert (
        trips_df.filter(start_hour < stop_hour).columns == trips_df.columns
        and trips_df.filter(start_hour < stop_hour).count() == 1
    )


def test_peak_concurrency_counts_ride_in_every_month_it_spans(spark):
    rides = [
        make_ride("2019-01-31 23:50", "2019-02-01 00:30", bikeid=1),
        make_ride("2019-02-01 00:10", "2019-02-01 00:20"),
    ]
    peaks_df = network.compute_peak_concurrent_rides(
        create_df(spark, TRIPS_SCHEMA, rides)
    )
    assert collect_row_counts(
        peaks_df, "peak_rides", "peak_time"
    ) == collect_row_counts([(1, at("2019-01-31 23:50")), (2, at("2019-02-01 00:10"))])


def test_overlapping_rides_are_detected_per_bike(spark):
    intervals = [
        ("10:00", "10:30", 1),
        ("10:20", "10:40", 1),
        ("10:40", "10:50", 1),
        ("10:10", "10:15", 2),
    ]
    rides = [
        make_ride(f"2019-01-01 {start}", f"2019-01-01 {stop}", bikeid=bike_id)
        for start, stop, bike_id in intervals
    ]
    assert collect_row_counts(
        network.find_overlapping_rides(create_df(spark, TRIPS_SCHEMA, rides)),
        "starttime",
    ) == {(at("2019-01-01 10:20"),): 1}


def test_reverted_station_name_creates_new_version_and_as_of_join_is_unique(spark):
    station_fields = {
        "start_station_id": 1,
        "start_station_latitude": 40.0,
        "start_station_longitude": -74.0,
    }
    name_history = [(2015, "A"), (2016, "A"), (2017, "B"), (2017, "C"), (2019, "A")]
    flat_trips_df = create_df(
        spark,
        FLAT_TRIPS_SCHEMA,
        [
            make_ride(f"{year}-06-15", start_station_name=name, **station_fields)
            for year, name in name_history
        ],
    )
    versions_df = stations.build_station_versions(flat_trips_df)
    validity_years_df = versions_df.select(
        "station_name", F.year("valid_from"), F.year("valid_to")
    )
    assert collect_row_counts(validity_years_df) == collect_row_counts(
        [("A", 2015, 2017), ("B", 2017, 2019), ("A", 2019, None)]
    )

    rides = [
        make_ride("2001-01-01", "2017-06-15", start_station_id=1, end_station_id=1),
        make_ride("2019-06-14", "2030-01-01", start_station_id=1, end_station_id=1),
        make_ride("2018-01-01", None, start_station_id=2, end_station_id=1),
    ]
    enriched_df = stations.with_stations_as_of(
        create_df(spark, TRIPS_SCHEMA, rides), versions_df
    )
    assert collect_row_counts(
        enriched_df, "start_station_name", "end_station_name"
    ) == collect_row_counts([("A", "B"), ("B", "A"), (None, None)])


def test_any_measurement_change_counts_as_correction(spark):
    changes = [
        {},
        {"main": {"temp_min": 1}},
        {"main": {"temp_max": 1}},
        {"wind": {"deg": 1}},
        {"note": "again"},
    ]
    observations = [
        json.dumps({"time": n, "city": {"id": 7}, **extra_fields})
        for n, change in enumerate(changes)
        for extra_fields in ({}, change)
    ]
    assert collect_row_counts(
        weather.summarize_duplicate_observations(documents(spark, observations))
    ) == {(7, 5, 2, 3, 5): 1}


def test_hourly_weather_uses_most_frequent_condition(spark):
    conditions = [
        ("16:10", "Snow"),
        ("16:20", "Snow"),
        ("16:30", "Clear"),
        ("17:10", "Rain"),
        ("17:20", "Fog"),
    ]
    observations = [
        make_observation_json(f"2019-06-01 {time}:00", weather=(condition,))
        for time, condition in conditions
    ]
    rides = [
        make_ride("2019-06-01 12:05", f"2019-06-01 {stop}")
        for stop in ("12:59", "13:00", "14:00")
    ]
    transitions_df = trip_weather.count_trips_by_weather_transition(
        create_df(spark, TRIPS_SCHEMA, rides), documents(spark, observations)
    )
    assert collect_row_counts(transitions_df) == collect_row_counts(
        [("Snow", "Snow", 1, 0), ("Snow", "Fog", 1, 1), ("Snow", None, 1, 1)]
    )


def test_wet_weather_effect_uses_comparable_dry_hours_as_baseline(spark):
    days = {
        "03": ("Rain", 1),
        "04": ("Clear", 2),
        "05": ("Clear", 4),
        "08": ("Clear", 9),
    }
    observations = [
        make_observation_json(f"2019-06-{day} 16:00:00", weather=(condition,))
        for day, (condition, _) in days.items()
    ]
    rides = [
        make_ride(f"2019-06-{day} 12:30")
        for day, (_, ride_count) in days.items()
        for _ in range(ride_count)
    ]
    effect_df = trip_weather.estimate_wet_weather_effect(
        create_df(spark, TRIPS_SCHEMA, rides), documents(spark, observations)
    )
    assert collect_row_counts(effect_df) == {(2, 1, 1, 3.0): 1}


def test_ride_seen_in_earlier_file_counts_as_duplicate(spark):
    rides_df = create_df(
        spark, TRIPS_SCHEMA, [{"bikeid": 1}, {"bikeid": 1}, {"bikeid": 2}]
    )
    staged_rides_df = (
        rides_df.filter("bikeid = 1")
        .withColumn("file_path", lit("a"))
        .union(rides_df.select("*", lit("b")))
    )
    assert collect_row_counts(
        trips.count_cross_file_duplicates(staged_rides_df)
    ) == collect_row_counts([("a", 2, 0), ("b", 3, 2)])


def test_quarantine_records_location_and_reason_for_each_rejected_line(spark, tmp_path):
    # The invalid lines are synthetic.
    files = {
        "2019/a.csv": ["60", "", '"open', "soon"],
        "2019/b.csv.gz": ["60,never", "61"],
    }
    packed_rows = [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    create_df(spark, PACKED_STAGE_SCHEMA, packed_rows).write.parquet(
        str(tmp_path / "stage_trips.parquet")
    )
    assert collect_row_counts(
        loads.trip_load_quarantine(spark, str(tmp_path))
    ) == collect_row_counts(
        [
            ("2019/a.csv", 3, "malformed", None, None, '"open'),
            ("2019/a.csv", 4, "unfit_value", "tripduration", "soon", "soon"),
            ("2019/b.csv.gz", 1, "unfit_value", "starttime", "never", "60,never"),
        ]
    )


def test_reidentification_risk_counts_rows_with_rare_quasi_identifiers(spark):
    schema = "acct string, program_name string, starttime_hr int, start_station_name string, end_station_name string"
    rows = [("A", "Day", hour, "x", "y") for hour in (1, 2, 2, 3, 3, 3, 3, 3)]
    assert collect_row_counts(
        sharing.compute_reidentification_risk(create_df(spark, schema, rows))
    ) == {("A", 8, 1, 3): 1}


def test_load_register_uses_single_current_timestamp(spark, odd_data):
    ((counted_at,),) = collect_row_counts(
        logs.log_load_register(spark, odd_data), "counted_at"
    )
    assert timedelta(0) <= datetime.now() - counted_at < timedelta(minutes=1)
