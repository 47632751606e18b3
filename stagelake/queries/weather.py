"""Standard weather views and reports, including joins with trips."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stagelake.functions.sql import register_sql_functions
from stagelake.functions.times import in_month
from stagelake.jobs.views import publish
from stagelake.plans import trip_weather, weather
from stagelake.queries.trips import trips_enriched
from stagelake.sources.datasets import read_table, read_weather
from stagelake.sources.scratch import materialize


def weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a typed view of the weather documents for the city covered by the trip data."""
    return publish(
        weather.observations(read_weather(spark, data_dir)), "weather_observations"
    )


def weather_in_month(
    spark: SparkSession, data_dir: str, year: int = 2018, month: int = 1
) -> DataFrame:
    """Return all New York observations for the given UTC month."""
    observations_df = weather_observations(spark, data_dir)
    return observations_df.filter(in_month(col("observation_time"), year, month))


def weather_by_condition(
    spark: SparkSession, data_dir: str, city: str = "New York", condition: str = "Snow"
) -> DataFrame:
    """Filter weather documents by city and first listed condition."""
    return weather.filter_by_first_condition(
        read_weather(spark, data_dir), city, condition
    )


def condition_frequency_by_city(
    spark: SparkSession, data_dir: str, year: int = 2019
) -> DataFrame:
    """Count how often five cities reported each condition in the given year."""
    return weather.count_conditions_by_city(read_weather(spark, data_dir), year)


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature and wind by local hour, and register the SQL unit conversion functions."""
    register_sql_functions(spark)
    return weather.aggregate_hourly_weather(read_weather(spark, data_dir))


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of missing hours and the longest gap in the feed for each city."""
    return weather.find_coverage_gaps(read_weather(spark, data_dir))


def weather_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and corrected observations for each city."""
    return weather.summarize_duplicate_observations(read_weather(spark, data_dir))


def ride_weather_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by start and stop conditions to show how often the weather changed mid-trip."""
    return trip_weather.count_trips_by_weather_transition(
        read_table(spark, data_dir, "trips"), read_weather(spark, data_dir)
    )


def trips_weather(
    spark: SparkSession, data_dir: str, between: tuple[datetime, datetime] | None = None
) -> DataFrame:
    """Materialize hourly weather and publish a view that joins trips to it on their start hour."""
    hourly_weather_df = materialize(
        weather.aggregate_hourly_weather(read_weather(spark, data_dir)),
        "hourly-weather",
    )
    joined_df = trip_weather.trips_weather(
        trips_enriched(spark, data_dir), hourly_weather_df, between
    )
    return publish(joined_df, "trips_weather")


def trips_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by weather condition. Each trip counts once per observation in its hour."""
    flat_trips_df = read_table(spark, data_dir, "trips_flat")
    return trip_weather.count_trips_by_condition(
        flat_trips_df, weather_observations(spark, data_dir)
    )


def hourly_conditions_and_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join hourly counts from ``trips_flat`` with observation counts by hour and condition."""
    flat_trips_df = read_table(spark, data_dir, "trips_flat")
    return trip_weather.join_hourly_counts(
        flat_trips_df, weather_observations(spark, data_dir)
    )


def ridership_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trips per observed hour for each five-degree temperature bucket."""
    trips_df = read_table(spark, data_dir, "trips")
    return trip_weather.compute_ridership_by_temperature(
        trips_df, read_weather(spark, data_dir)
    )


def wet_weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trips lost to rain and snow per quarter, using comparable dry hours as the baseline."""
    trips_df = read_table(spark, data_dir, "trips")
    return trip_weather.estimate_wet_weather_effect(
        trips_df, read_weather(spark, data_dir)
    )


def trip_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to the latest observation as of its start time."""
    trips_df = read_table(spark, data_dir, "trips").select(
        "starttime", "start_station_id", "bikeid"
    )
    return trip_weather.with_latest_weather(trips_df, read_weather(spark, data_dir))
