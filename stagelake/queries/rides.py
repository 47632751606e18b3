"""Common ad hoc trip queries, each short enough to use as a template."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    floor,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    try_subtract,
    when,
)

from stagelake.functions.times import hour_start, month_start, seconds_between
from stagelake.operators.differences import find_missing_rows
from stagelake.operators.numbering import with_sequence, with_file_row_index
from stagelake.operators.ranking import salted_sort, top_rows
from stagelake.plans.network import ROUTE_KEY
from stagelake.plans.trips import (
    count_trips_by_key,
    ride_distance_km,
    find_unnamed_programs,
    with_stations,
)
from stagelake.queries.trips import STAR_TABLES, trips_enriched
from stagelake.sources.datasets import read_table, read_tables


def trips_with_minutes_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips with the duration in minutes and the age the rider turns that year."""
    return read_table(spark, data_dir, "trips").select(
        "*",
        (col("tripduration") / 60).alias("minutes"),
        try_subtract(F.year("starttime"), "birth_year").alias("rider_age"),
    )


def false_starts(spark: SparkSession, data_dir: str, seconds: int = 300) -> DataFrame:
    """Return round trips shorter than ``seconds``, which often indicate a faulty bike."""
    return read_table(spark, data_dir, "trips").filter(
        (col("start_station_id") == col("end_station_id"))
        & (col("tripduration") < seconds)
    )


def unreturned_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that have a start station ID but no end station ID."""
    trips = read_table(spark, data_dir, "trips")
    return trips.filter(isnotnull("start_station_id") & isnull("end_station_id"))


def long_distance_rides(
    spark: SparkSession, data_dir: str, km: float = 4.0
) -> DataFrame:
    """Return flat trips whose start and end stations are more than ``km`` kilometres apart."""
    trips = read_table(spark, data_dir, "trips_flat").select(
        "starttime", *ROUTE_KEY, ride_distance_km().alias("distance_km")
    )
    return trips.filter(col("distance_km") > km)


def duration_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose recorded duration differs from the elapsed time between start and stop."""
    elapsed_seconds = seconds_between(col("starttime"), col("stoptime")).alias(
        "clock_seconds"
    )
    trips = read_table(spark, data_dir, "trips").select(
        "bikeid", "starttime", "tripduration", elapsed_seconds
    )
    return trips.filter(col("clock_seconds") != col("tripduration"))


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the star schema tables as a single row."""
    counts = [
        read_table(spark, data_dir, name).agg(count("*")).scalar().alias(f"num_{name}")
        for name in STAR_TABLES
    ]
    return spark.range(1).select(*counts)


def enriched_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the enriched trips view."""
    return trips_enriched(spark, data_dir).agg(count("*").alias("num_trips"))


def filled_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each column of the trips table."""
    trips = read_table(spark, data_dir, "trips")
    return trips.agg(*(count(name).alias(name) for name in trips.columns))


def busiest_station_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily departures from the station with the most departures overall."""
    trips = read_table(spark, data_dir, "trips").filter(isnotnull("start_station_id"))
    ranked_stations = count_trips_by_key(trips, "station_id", col("start_station_id"))
    return (
        trips.filter(
            col("start_station_id")
            == ranked_stations.limit(1).select("station_id").scalar()
        )
        .groupBy("start_station_id", col("starttime").cast("date").alias("start_date"))
        .agg(count("*").alias("num_trips"))
    )


def busy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose trip count exceeds the daily average for their year."""
    return spark.sql(
        """
        WITH days AS (
            SELECT CAST(starttime AS DATE) AS start_date, count(*) AS num_trips
            FROM {trips} GROUP BY start_date),
        years AS (
            SELECT year(start_date) AS year, avg(num_trips) AS usual_trips FROM days GROUP BY year)
        SELECT start_date, num_trips, usual_trips
        FROM days JOIN years ON year(start_date) = year
        WHERE num_trips > usual_trips
        """,
        trips=read_table(spark, data_dir, "trips"),
    )


def program_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of distinct start station counts per program, built on the enriched view."""
    trips_enriched(spark, data_dir)
    spark.sql("""
        CREATE OR REPLACE TEMPORARY VIEW program_reach AS
        SELECT program_name, count(DISTINCT start_station_name) AS num_stations
        FROM trips_enriched GROUP BY program_name
        """)
    return spark.table("program_reach")


def departures_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures by station ID and name, for stations in the lookup table."""
    trips, stations = read_tables(spark, data_dir, "trips", "stations")
    matched_trips = trips.join(stations, col("start_station_id") == col("station_id"))
    return matched_trips.groupBy("station_id", "station_name").agg(
        count("*").alias("departures")
    )


def routes_per_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by program, start station name and end station name."""
    group_columns = ("program_name", "start_station_name", "end_station_name")
    return (
        trips_enriched(spark, data_dir)
        .groupBy(*group_columns)
        .agg(count("*").alias("num_trips"))
    )


def trips_with_program_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the program name to each trip, keeping trips with no matching program."""
    trips, programs = read_tables(spark, data_dir, "trips", "programs")
    return trips.join(programs, "program_id", "left").select(
        *trips.columns, "program_name"
    )


def trips_of_unnamed_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips in unnamed programs, which the cleanup before sharing would delete."""
    trips, programs = read_tables(spark, data_dir, "trips", "programs")
    return trips.join(
        find_unnamed_programs(programs), "program_id", "left_semi"
    ).select(*trips.columns)


def station_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by whether their start and end stations exist in the lookup table."""
    trips, stations = read_tables(spark, data_dir, "trips", "stations")
    match_flags = {
        f"{endpoint}_listed": stations.filter(
            col("station_id") == col(f"{endpoint}_station_id").outer()
        ).exists()
        for endpoint in ("start", "end")
    }
    return (
        trips.withColumns(match_flags)
        .groupBy(*match_flags)
        .agg(count("*").alias("num_trips"))
    )


def rides_per_rider_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by user type and birth decade."""
    decade = (floor(col("birth_year") / 10) * 10).alias("birth_decade")
    trips = read_table(spark, data_dir, "trips")
    return trips.groupBy("usertype", decade).agg(count("*").alias("num_trips"))


def mean_ride_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average duration (minutes) and distance (km) of flat trips by user type."""
    return (
        read_table(spark, data_dir, "trips_flat")
        .groupBy("usertype")
        .agg(
            (avg("tripduration") / 60).alias("avg_duration_mins"),
            avg(ride_distance_km()).alias("avg_distance_km"),
        )
    )


def bike_service_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's first and last start time and its minimum and maximum trip duration."""
    return (
        read_table(spark, data_dir, "trips")
        .groupBy("bikeid")
        .agg(
            F.min("starttime").alias("first_start"),
            F.max("starttime").alias("last_start"),
            F.min("tripduration").alias("shortest_seconds"),
            F.max("tripduration").alias("longest_seconds"),
        )
    )


def gender_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosstab of trip counts, with user types as rows and gender codes as columns."""
    gender_counts = [
        count_if(col("gender") == code).alias(f"gender_{code}") for code in (0, 1, 2)
    ]
    return read_table(spark, data_dir, "trips").groupBy("usertype").agg(*gender_counts)


def ride_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count round trips and one-way trips by user type; a null station ID counts as one-way."""
    is_round_trip = col("start_station_id") == col("end_station_id")
    trip_type = when(is_round_trip, "round trip").otherwise("one way").alias("shape")
    trips = read_table(spark, data_dir, "trips")
    return trips.groupBy("usertype", trip_type).agg(count("*").alias("num_trips"))


def peak_hour_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest hour of each month, breaking ties by the earliest hour."""
    trips = read_table(spark, data_dir, "trips").filter(isnotnull("starttime"))
    hourly_counts = trips.groupBy(
        hour_start(col("starttime")).alias("start_hour")
    ).count()
    return hourly_counts.groupBy(
        month_start(col("start_hour")).alias("start_month")
    ).agg(
        min_by("start_hour", struct(-col("count"), "start_hour")).alias("peak_hour"),
        F.max("count").alias("num_trips"),
    )


def rides_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by year, ordered by count descending."""
    year = F.year("starttime").cast("bigint")
    return count_trips_by_key(read_table(spark, data_dir, "trips"), "trip_year", year)


def route_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and straight-line distance of each route ridden between known stations."""
    trips, stations = read_tables(spark, data_dir, "trips", "stations")
    routes = with_stations(
        trips.groupBy(*ROUTE_KEY).agg(count("*").alias("num_trips")), stations
    )
    return routes.select(
        *ROUTE_KEY, "num_trips", ride_distance_km().alias("distance_km")
    )


def route_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flat trips by route label (``A to B``), which is null if either station name is null."""
    label = concat("start_station_name", lit(" to "), "end_station_name")
    return count_trips_by_key(read_table(spark, data_dir, "trips_flat"), "route", label)


def trips_longest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all trips by duration descending, breaking ties by the remaining columns."""
    trips = read_table(spark, data_dir, "trips")
    return salted_sort(trips, _order_by_duration_desc(trips))


def longest_rides(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return the top trips by duration, most of which are due to improperly docked bikes."""
    trips = read_table(spark, data_dir, "trips")
    return top_rows(trips, _order_by_duration_desc(trips), rows)


def flat_trips_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return up to ``rows`` arbitrary flat trips."""
    return read_table(spark, data_dir, "trips_flat").limit(rows)


def numbered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a gapless surrogate key, ``trip_id``, starting at 1 and assigned without a shuffle."""
    return with_sequence(
        with_file_row_index(read_table(spark, data_dir, "trips")), "trip_id"
    )


def unseen_added_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rows of ``trips_added`` that are not yet in ``trips``."""
    return find_missing_rows(*read_tables(spark, data_dir, "trips_added", "trips"))


def _order_by_duration_desc(trips: DataFrame) -> list[Column]:
    tiebreakers = [name for name in trips.columns if name != "tripduration"]
    return [desc_nulls_last("tripduration"), *map(asc_nulls_last, tiebreakers)]
