"""Invariant checks for queries that have no exact SQL reference result."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from stagelake.queries import (
    loads,
    logs,
    network,
    rides,
    sharing,
    stages,
    trips,
    weather,
)
from stagelake.queries.trips_sql import TRIPS_ENRICHED
from tests.helpers import collect_row_counts, data_dir, run_sql


@pytest.fixture(params=["generated", "odd"])
def folder(request, odd_data):
    return odd_data if request.param == "odd" else data_dir("sf0.01")


def fetch_sql_rows(sql, folder):
    return run_sql(sql, folder)[1]


def test_previews_return_twenty_source_rows(spark, folder):
    for query, sql in (
        (trips.trips_year_preview, f"{TRIPS_ENRICHED} WHERE year(starttime) = 2019"),
        (rides.flat_trips_preview, "FROM trips_flat"),
    ):
        preview = collect_row_counts(query(spark, folder))
        assert preview.total() == 20 and preview <= collect_row_counts(
            fetch_sql_rows(sql, folder)
        )


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (trips.hourly_trip_stats, "start_hour", False),
        (trips.hourly_trip_stats_star, "avg_distance_km", True),
        (trips.trips_by_month, "num_trips", True),
        (trips.trips_by_program, "num_trips", True),
        (weather.trips_by_condition, "num_trips", True),
        (sharing.trips_by_program_account, "num_trips", True),
        (logs.session_summary, "queries", True),
        (rides.trips_longest_first, "tripduration", True),
    ],
)
def test_reports_are_sorted_with_nulls_last(spark, odd_data, query, column, descending):
    values = [row[column] for row in query(spark, odd_data).collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert values == sorted_non_null + [None] * values.count(None)


def test_ids_are_unique_and_contiguous(spark, folder):
    for query, column in (
        (rides.numbered_trips, "trip_id"),
        (logs.log_query_facts, "query_uid"),
        (loads.log_staging_load, "id_json"),
    ):
        ids = sorted(row[column] for row in query(spark, folder).collect())
        assert ids and ids == list(range(1, len(ids) + 1))
    assert collect_row_counts(
        rides.numbered_trips(spark, folder).drop("trip_id")
    ) == collect_row_counts(fetch_sql_rows("FROM trips", folder))


def test_audit_columns_hold_a_single_current_timestamp(spark, odd_data):
    for query, column in (
        (loads.log_staging_load, "dts_json"),
        (stages.log_external_table, "read_at"),
    ):
        result = query(spark, odd_data)
        ((timestamp,),) = collect_row_counts(result, column)
        assert dict(result.dtypes)[column] == "timestamp"
        assert abs(datetime.now() - timestamp) < timedelta(minutes=10)


def test_approx_distinct_bike_counts_are_within_tolerance(spark, folder):
    exact = fetch_sql_rows(
        """SELECT start_station_id, period, count(*), count(DISTINCT bikeid)
           FROM (SELECT *, unnest([strftime(starttime, '%Y-%m'), 'all']) AS period FROM trips)
           WHERE start_station_id IS NOT NULL AND starttime IS NOT NULL AND bikeid IS NOT NULL
           GROUP BY ALL ORDER BY ALL""",
        folder,
    )
    estimated = sorted(trips.approx_active_bikes(spark, folder).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.04
    )


def test_approx_percentiles_are_within_rank_error_bounds(spark, folder):
    groups = fetch_sql_rows(
        """SELECT date_trunc('month', starttime)::DATE, usertype, list_sort(list(tripduration))
           FROM trips WHERE tripduration IS NOT NULL GROUP BY ALL""",
        folder,
    )
    estimated = {
        row[:2]: row[2:]
        for row in trips.approx_duration_percentiles(spark, folder).collect()
    }
    assert len(estimated) == len(groups)
    for month, usertype, values in groups:
        n, *quantiles = estimated[month, usertype]
        assert n == len(values)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                value
                in values[
                    max(math.floor((q - 0.001) * n) - 1, 0) : math.ceil((q + 0.001) * n)
                ]
            )


def test_station_pagerank_matches_exact_solution(spark, folder):
    routes = fetch_sql_rows(
        """SELECT start_station_id, end_station_id FROM trips
           WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL""",
        folder,
    )
    stations, edge_indices = np.unique(routes, return_inverse=True)
    num_stations = len(stations)
    adjacency = np.zeros((len(stations),) * 2)
    np.add.at(adjacency, (edge_indices[:, 1], edge_indices[:, 0]), 1)
    departures = adjacency.sum(axis=0)
    adjacency[:, departures == 0] = 1
    exact = np.linalg.solve(
        np.eye(num_stations) - 0.85 * adjacency / adjacency.sum(axis=0),
        [0.15 / num_stations] * num_stations,
    )

    actual = sorted(network.station_rank(spark, folder).collect())
    assert [(row.station_id, row.departures) for row in actual] == list(
        zip(stations, departures)
    )
    assert [row.score for row in actual] == pytest.approx(exact, rel=1e-4)


def test_ride_times_match_bellman_ford_shortest_paths(spark, folder):
    edges = fetch_sql_rows(
        """SELECT start_station_id, end_station_id, quantile_disc(tripduration, 0.5),
                  sum(count(*)) OVER (PARTITION BY start_station_id) AS departures
           FROM trips WHERE start_station_id != end_station_id AND tripduration > 0
           GROUP BY start_station_id, end_station_id ORDER BY departures DESC, start_station_id""",
        folder,
    )
    origin = edges[0][0]
    distances, previous = {origin: (0, 0)}, None
    while distances != previous:
        previous = dict(distances)
        for start, end, seconds, _ in edges:
            if start in distances:
                candidate = (distances[start][0] + seconds, distances[start][1] + 1)
                distances[end] = min(distances.get(end, candidate), candidate)
    expected = [
        (station, origin, *cost_and_hops)
        for station, cost_and_hops in distances.items()
    ]
    assert collect_row_counts(
        network.station_ride_times(spark, folder)
    ) == collect_row_counts(expected)
