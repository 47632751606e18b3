"""Model tests covering holdout accuracy, data leakage and insufficient training data."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from stagelake import schemas
from stagelake.models.demand import backtest_demand
from stagelake.models.duration import backtest_duration
from stagelake.models.rider_type import backtest_rider_type, predict_rider_type
from stagelake.models.slow_jobs import find_slow_jobs
from stagelake.models.station_usage import cluster_stations, build_usage_profiles
from stagelake.queries import models
from stagelake.sources.datasets import read_table, read_weather
from tests.helpers import assert_same_rows, at, collect_row_counts, data_dir, create_df
from tests.odd_data import job, record

LATER_TRIPS_FILTER = "starttime >= TIMESTAMP_NTZ '2019-01-01 00:00:00'"


def test_demand_model_beats_mean_baseline_without_leakage(spark, database):
    folder = data_dir("sf0.01")
    trips = read_table(spark, folder, "trips")
    weather = read_weather(spark, folder)
    result = backtest_demand(trips, weather, database, 2019)
    report = result.report.first()
    hourly_pdf = result.predictions.toPandas()
    assert report.model_error == pytest.approx(
        (hourly_pdf.predicted_trips - hourly_pdf.num_trips).abs().mean()
    )
    assert report.model_error < 0.5 * report.baseline_error

    train_only_result = backtest_demand(
        trips.where(f"NOT {LATER_TRIPS_FILTER}"), weather, database, 2019
    )
    assert_same_rows(
        *(
            r.predictions.drop("num_trips").collect()
            for r in (result, train_only_result)
        )
    )


def test_duration_model_beats_median_baseline_without_leakage(spark, database):
    trips = read_table(spark, data_dir("sf0.01"), "trips_flat")
    result = backtest_duration(trips, database, 2019)
    report = result.report.first()
    assert report.model_error < 0.5 * report.baseline_error

    masked_duration = expr(
        f"if({LATER_TRIPS_FILTER} AND tripduration BETWEEN 60 AND 10800, 60, tripduration)"
    )
    masked_trips = trips.withColumns(
        {"tripduration": masked_duration, "stoptime": col("starttime")}
    )
    masked_result = backtest_duration(masked_trips, database, 2019)
    assert_same_rows(
        *(r.predictions.drop("tripduration").collect() for r in (result, masked_result))
    )


def test_rider_type_model_ranks_casual_riders_first_without_leakage(spark, database):
    trips = read_table(spark, data_dir("sf0.01"), "trips")
    result = backtest_rider_type(trips, database, 2019)
    scores = result.predictions.toPandas().groupby("usertype").customer_probability
    customer_scores, subscriber_scores = (
        scores.get_group(label).to_numpy() for label in ("Customer", "Subscriber")
    )
    auc = (np.sign(customer_scores[:, None] - subscriber_scores) + 1).mean() / 2
    assert auc > 0.85
    assert result.report.first().area_under_roc == pytest.approx(auc, abs=1e-4)

    unlabeled_predictions = predict_rider_type(
        trips.where(LATER_TRIPS_FILTER).drop("usertype", "program_id"), database
    )
    assert collect_row_counts(
        unlabeled_predictions, "customer_probability"
    ) == collect_row_counts(result.predictions, "customer_probability")


def test_empty_training_set_does_not_reuse_previous_model(spark, odd_data, database):
    flat_trips = read_table(spark, odd_data, "trips_flat")
    backtest_duration(flat_trips, database, 2030)
    predictions = backtest_duration(flat_trips, database, 1900).predictions
    assert set(collect_row_counts(predictions, "predicted_seconds")) == {(None,)}


def test_predictions_are_null_without_usable_training_data(spark, odd_data, database):
    trips, flat_trips = (
        read_table(spark, odd_data, name) for name in ("trips", "trips_flat")
    )
    for result in (
        backtest_demand(trips, read_weather(spark, odd_data), database, 1900),
        backtest_duration(flat_trips, database, 1900),
        backtest_rider_type(trips.where("usertype != 'Customer'"), database, 2019),
    ):
        assert {row[-1] for row in result.predictions.collect()} == {None}


@pytest.mark.parametrize(
    ("query", "greatest"),
    [
        (models.hourly_demand_model, math.inf),
        (models.trip_duration_model, math.inf),
        (models.rider_type_model, 1),
    ],
)
def test_edge_case_rows_get_finite_predictions(spark, odd_data, query, greatest):
    predictions = [row[-1] for row in query(spark, odd_data).collect()]
    assert predictions and all(0 <= value < greatest for value in predictions)


def test_clusters_are_compact_and_centroids_are_persisted(spark, database):
    trips = read_table(spark, data_dir("sf0.01"), "trips")
    clustered = cluster_stations(trips, database.table("means"))
    rows = (
        clustered.join(build_usage_profiles(trips, 20), "station_id")
        .orderBy("station_id")
        .collect()
    )
    profiles = np.array([r.profile for r in rows])
    labels = np.array([r.cluster_no for r in rows])
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    assert (distances.argmin(axis=1) + 1 == labels).mean() >= 0.99
    assert [r.distance for r in rows] == pytest.approx(
        distances[range(len(rows)), labels - 1]
    )
    assert (
        sum(r.distance**2 for r in rows)
        < 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    stored_centroids = database.read("means").orderBy("cluster_no").collect()
    assert np.allclose([row.mean_profile for row in stored_centroids], centroids)


@pytest.mark.parametrize(
    ("hours", "numbers"),
    [
        ([], []),
        ([5, 5], [1, 1]),
        ([9, 5, 9], [1, 2, 1]),
        ([1] * 30 + [2, 3, 4], [1] * 30 + [2, 3, 4]),
    ],
)
def test_cluster_count_is_capped_by_distinct_profiles(spark, database, hours, numbers):
    trip_rows = [
        {"start_station_id": station, "starttime": at("2019-01-01").replace(hour=hour)}
        for station, hour in enumerate(hours)
    ]
    clustered = cluster_stations(
        create_df(spark, schemas.TRIPS_SCHEMA, trip_rows * 20), database.table("means")
    )
    assert collect_row_counts(clustered) == collect_row_counts(
        (station, 20, n, 0.0) for station, n in enumerate(numbers)
    )


def test_empty_k_means_clusters_are_filled(spark, database, monkeypatch):
    def assign_single_cluster(profiles, _):
        return profiles.withColumn("cluster", lit(0))

    monkeypatch.setattr(
        "stagelake.models.station_usage._k_means", assign_single_cluster
    )
    trip_rows = [
        {"start_station_id": n, "starttime": at("2019-01-01").replace(hour=n // 2)}
        for n in range(8)
    ]
    clustered = cluster_stations(
        create_df(spark, schemas.TRIPS_SCHEMA, trip_rows * 20), database.table("means")
    )
    assert collect_row_counts(
        clustered, "station_id", "cluster_no"
    ) == collect_row_counts((n, n // 2 + 1) for n in range(8))


def test_slow_job_detection_controls_for_dashboard_and_cache_usage(spark, database):
    rng = random.Random(5)
    rows = []
    outlier_ids = {10, 111, 312}
    for n in range(400):
        dashboard, dashboard_factor = ("heavy", 30) if n % 2 else ("light", 1)
        cache_result, cache_factor = ("miss", 10) if n % 3 else ("hit", 1)
        seconds = (
            0.1
            * dashboard_factor
            * cache_factor
            * rng.uniform(0.8, 1.25)
            * (6 if n in outlier_ids else 1)
        )
        jobs = [job(1, cache_result, elapsed=seconds, **{"owner-dashboard": dashboard})]
        rows.append((n, record(0, jobs), at("2019-09-01")))
    slow_jobs = find_slow_jobs(
        create_df(spark, schemas.LOG_RECORDS_SCHEMA, rows), database
    )
    assert {row.id for row in slow_jobs.collect()} == outlier_ids


def test_stable_dashboards_are_not_flagged_regardless_of_job_count_or_null_name(
    spark, database
):
    normal_runtimes = (
        [("light", 1)] * 400
        + [("three", 30)] * 3
        + [("19", 30)] * 19
        + [("20", 30)] * 20
        + [(None, 30)] * 50
    )
    outliers = [("few", 300), (None, 300)]
    rows = [
        (
            n,
            record(
                0, [job(1, "hit", elapsed=seconds, **{"owner-dashboard": dashboard})]
            ),
            at("2019-09-01"),
        )
        for n, (dashboard, seconds) in enumerate(
            [*outliers, *normal_runtimes, *[("few", 30)] * 6]
        )
    ]
    slow_jobs = find_slow_jobs(
        create_df(spark, schemas.LOG_RECORDS_SCHEMA, rows), database
    )
    assert {row.id for row in slow_jobs.collect()} == {0, 1}
