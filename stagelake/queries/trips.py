"""Standard trip reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    dayname,
    lit,
    monthname,
    substring_index,
)

from stagelake.functions.times import in_year
from stagelake.jobs.views import publish
from stagelake.plans import estimates, trips
from stagelake.queries.workspace import create_scratch_table
from stagelake.sources.datasets import read_table, read_tables

STAR_TABLES = ("trips", "stations", "programs")


def hourly_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flat trip counts and average duration and distance by start hour, in time order."""
    stats = trips.compute_hourly_stats(read_table(spark, data_dir, "trips_flat"))
    return stats.orderBy(asc_nulls_last("start_hour"))


def hourly_trip_stats_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics from the star schema, ordered by average distance descending."""
    return trips.build_hourly_star_report(
        *read_tables(spark, data_dir, "trips", "stations")
    )


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by calendar month across all years, ordered by count descending."""
    flat_trips = read_table(spark, data_dir, "trips_flat")
    return trips.count_trips_by_key(flat_trips, "month_name", monthname("starttime"))


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per day of the week, busiest first."""
    flat_trips = read_table(spark, data_dir, "trips_flat")
    return trips.count_trips_by_key(flat_trips, "day_name", dayname("starttime"))


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 start station names by trip count."""
    return trips.get_top_stations(read_table(spark, data_dir, "trips_flat"))


def trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of trips enriched with station and program attributes."""
    return publish(
        trips.enriched(*read_tables(spark, data_dir, *STAR_TABLES)), "trips_enriched"
    )


def trips_year_preview(
    spark: SparkSession, data_dir: str, year: int = 2019, rows: int = 20
) -> DataFrame:
    """Return up to ``rows`` arbitrary enriched trips from the given year."""
    return (
        trips_enriched(spark, data_dir)
        .filter(in_year(col("starttime"), year))
        .limit(rows)
    )


def trips_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by membership program, including the group with a null name."""
    return trips.count_trips_by_program(trips_enriched(spark, data_dir))


def rider_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip totals and subtotals by year, program, user type and gender."""
    return trips.build_rider_cube(trips_enriched(spark, data_dir))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate trips, implausible trips and lookup mismatches by year."""
    return trips.build_quality_report(*read_tables(spark, data_dir, *STAR_TABLES))


def approx_active_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct bikes per station, monthly and overall."""
    monthly_sketches = estimates.monthly_bike_sketches(
        read_table(spark, data_dir, "trips")
    )
    stored_sketches = create_scratch_table(monthly_sketches, "bike_sketches").read()
    month = substring_index(col("start_month").cast("string"), "-", 2)
    return estimates.estimate_active_bikes(stored_sketches, month, lit("all"))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of trip duration by month and user type."""
    return estimates.compute_duration_percentiles(read_table(spark, data_dir, "trips"))
