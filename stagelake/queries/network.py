"""Station network reports for planning bike and dock allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagelake.plans import network, stations
from stagelake.sources.datasets import read_table


def station_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures, arrivals and cumulative net flow per station and day."""
    return network.compute_daily_flow(read_table(spark, data_dir, "trips"))


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by ride count for each month."""
    return network.get_top_routes_by_month(read_table(spark, data_dir, "trips"))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.1% of all rides."""
    routes = network.find_frequent_routes(read_table(spark, data_dir, "trips"))
    return routes.withColumnRenamed("num_trips", "approx_trips")


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike relocations between consecutive rides for each station pair."""
    return network.find_bike_relocations(read_table(spark, data_dir, "trips"))


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank in the ride graph."""
    return network.compute_station_pagerank(read_table(spark, data_dir, "trips"))


def station_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighbourhoods as connected components, linking each station to its most common destination."""
    return network.find_neighbourhoods(read_table(spark, data_dir, "trips"))


def station_ride_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path times from the busiest station to all others, using typical ride durations."""
    return network.compute_shortest_ride_times(read_table(spark, data_dir, "trips"))


def overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides that start before the same bike's previous ride ends."""
    return network.find_overlapping_rides(read_table(spark, data_dir, "trips"))


def fleet_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent rides per month for fleet capacity planning."""
    return network.compute_peak_concurrent_rides(read_table(spark, data_dir, "trips"))


def station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of station names and coordinates, with validity intervals."""
    return stations.build_station_versions(read_table(spark, data_dir, "trips_flat"))


def trips_stations_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ride to its station names and coordinates as of the time of the ride."""
    rides = read_table(spark, data_dir, "trips").select(*network.RIDE_ORDER, "bikeid")
    return stations.with_stations_as_of(rides, station_versions(spark, data_dir))
