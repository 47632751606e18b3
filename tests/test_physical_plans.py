"""Tests for the physical plan properties that queries need to scale to a large cluster."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from stagelake.operators.execution import setting
from stagelake.plans import logs as log_plans
from stagelake.queries import history, logs, network, rides, sharing, trips, weather
from stagelake.sources.datasets import read_table
from tests.helpers import assert_same_rows, at, data_dir


def get_physical_plan(df) -> str:
    buffer = io.StringIO()
    with setting(
        df.sparkSession, "spark.sql.maxMetadataStringLength", "2000"
    ), redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


@pytest.fixture
def folder():
    return data_dir("sf0.1")


def test_star_report_pushes_down_filter_prunes_columns_and_shuffles_only_by_hour(
    spark, folder
):
    plan = get_physical_plan(trips.hourly_trip_stats_star(spark, folder))
    assert "LessThan(start_station_id,200)" in plan
    assert "usertype" not in plan and "station_name" not in plan
    assert plan.count("BroadcastHashJoin") == 2
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["start_hour"]


def test_year_filter_is_pushed_down_through_view(spark, folder):
    assert "GreaterThanOrEqual(starttime,2019" in get_physical_plan(
        trips.trips_year_preview(spark, folder)
    )


def test_time_range_filter_is_pushed_down_through_weather_view(spark, folder):
    filtered_df = weather.trips_weather(
        spark, folder, between=(at("2019-01-01"), at("2020-01-01"))
    )
    assert "GreaterThanOrEqual(starttime,2019" in get_physical_plan(filtered_df)


def test_secure_view_does_not_shuffle_trips(spark, folder):
    plan = get_physical_plan(sharing.secure_trips_weather(spark, folder))
    assert "Exchange hashpartitioning" not in plan and "NestedLoop" not in plan


def test_secure_view_respects_broadcast_threshold(spark, odd_data):
    expected = sharing.secure_trips_weather(spark, odd_data).collect()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1"):
        shuffled = sharing.secure_trips_weather(spark, odd_data)
        assert "Broadcast" not in get_physical_plan(shuffled)
        assert_same_rows(shuffled.collect(), expected)


def test_query_facts_parses_json_once_without_shuffle(spark, folder):
    plan = get_physical_plan(
        log_plans.query_facts(read_table(spark, folder, "log_records"))
    )
    assert plan.count("parseJson") == 1 and "Exchange" not in plan


def test_history_query_applies_window_group_limit_before_first_shuffle(spark, folder):
    plan = get_physical_plan(history.history_last_delete(spark, folder))
    assert "WindowGroupLimit" in plan.rpartition("Exchange")[2]


def test_row_numbering_shuffles_only_counts(spark, folder):
    plan = get_physical_plan(rides.numbered_trips(spark, folder))
    assert "SortMergeJoin" not in plan and "BuildRight" in plan


@pytest.mark.parametrize(
    "query",
    [
        weather.weather_in_month,
        weather.condition_frequency_by_city,
        weather.trips_by_condition,
        weather.weather_coverage_gaps,
        weather.trip_latest_weather,
        logs.session_summary,
        logs.json_path_profile,
        logs.most_missed_query_texts,
        logs.peak_concurrent_sessions,
        network.bike_relocations,
        network.top_routes_by_month,
        sharing.entitlement_audit,
        trips.rider_cube,
    ],
)
def test_reports_stay_distributed_and_in_the_jvm(spark, folder, query):
    plan = get_physical_plan(query(spark, folder))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Arrow", plan)
    assert plan.count("parseJson") <= 1
