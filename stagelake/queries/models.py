"""Train models on the tables in a data directory and return predictions, clusters or anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagelake.models.demand import backtest_demand
from stagelake.models.duration import backtest_duration
from stagelake.models.rider_type import backtest_rider_type
from stagelake.models.slow_jobs import find_slow_jobs
from stagelake.models.station_usage import cluster_stations
from stagelake.queries.workspace import create_scratch_database
from stagelake.sources.datasets import read_log_records, read_table, read_weather

TEST_YEAR = 2019


def hourly_demand_model(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """Train on data before the given year and predict hourly ride counts from that year onward."""
    trips = read_table(spark, data_dir, "trips")
    weather = read_weather(spark, data_dir)
    return backtest_demand(
        trips, weather, create_scratch_database(spark), year
    ).predictions


def trip_duration_model(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """Train on rides before the given year and predict ride duration in seconds from that year onward."""
    flat_trips = read_table(spark, data_dir, "trips_flat")
    return backtest_duration(
        flat_trips, create_scratch_database(spark), year
    ).predictions


def rider_type_model(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """Predict the probability of a casual rider for each ride from the given year onward."""
    trips = read_table(spark, data_dir, "trips")
    return backtest_rider_type(trips, create_scratch_database(spark), year).predictions


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their hourly departure profiles."""
    profile_table = create_scratch_database(spark).table("cluster_profiles")
    return cluster_stations(read_table(spark, data_dir, "trips"), profile_table)


def slow_job_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dashboard jobs that were unusually slow given their queries and cache hits."""
    return find_slow_jobs(
        read_log_records(spark, data_dir), create_scratch_database(spark)
    )
