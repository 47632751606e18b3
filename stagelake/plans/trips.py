"""Views and reports over flat trips and the star schema of trips, stations and programs.

Lookup joins use no hints. Spark broadcasts a lookup table if it is small enough and otherwise
falls back to a shuffle join that splits skewed station partitions. In every star join, trips with
a null or unmatched join key are dropped, and duplicate lookup keys produce duplicate trips.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    shiftright,
    try_divide,
    when,
    year,
)

from stagelake.functions.geo import haversine_km
from stagelake.functions.times import hour_start, month_start
from stagelake.operators.ranking import top_rows
from stagelake.schemas import TRIPS_SCHEMA

# Exclusive upper bound on the start station ids included in the hourly star report.
REPORT_STATION_LIMIT = 200

ENRICHED_COLUMNS = (
    "tripduration",
    "starttime",
    "stoptime",
    "start_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_name",
    "end_station_latitude",
    "end_station_longitude",
    "bikeid",
    "usertype",
    "birth_year",
    "gender",
    "program_name",
)


def with_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Add start and end station names and coordinates, using the flat trip column names."""
    for prefix in ("start", "end"):
        prefixed_stations = stations.toDF(
            *(f"{prefix}_{name}" for name in stations.columns)
        )
        trips = trips.join(prefixed_stations, f"{prefix}_station_id")
    return trips


def enriched(trips: DataFrame, stations: DataFrame, programs: DataFrame) -> DataFrame:
    """Denormalize trips with station and program attributes and drop the join keys."""
    return (
        with_stations(trips, stations)
        .join(programs, "program_id")
        .select(*ENRICHED_COLUMNS)
    )


def ride_distance_km() -> Column:
    """Return the haversine distance between the stations of a flat or enriched trip."""
    return haversine_km(
        col("start_station_latitude"),
        col("start_station_longitude"),
        col("end_station_latitude"),
        col("end_station_longitude"),
    )


def compute_hourly_stats(trips_with_stations: DataFrame) -> DataFrame:
    """Compute trip count, mean duration and mean distance per start hour (batch or streaming)."""
    rides = trips_with_stations.select(
        hour_start(col("starttime")).alias("start_hour"),
        "tripduration",
        ride_distance_km().alias("distance_km"),
    )
    return rides.groupBy("start_hour").agg(
        count("*").alias("num_trips"),
        (avg("tripduration") / 60).alias("avg_duration_mins"),
        avg("distance_km").alias("avg_distance_km"),
    )


def build_hourly_star_report(
    trips: DataFrame, stations: DataFrame, station_limit: int = REPORT_STATION_LIMIT
) -> DataFrame:
    """Return hourly stats for start station ids below ``station_limit``, longest mean distance first."""
    filtered_trips = trips.filter(col("start_station_id") < station_limit)
    return compute_hourly_stats(with_stations(filtered_trips, stations)).orderBy(
        desc_nulls_last("avg_distance_km"), asc_nulls_last("start_hour")
    )


def count_trips_by_hour(trips: DataFrame) -> DataFrame:
    """Count trips per start hour, excluding null start times."""
    valid_trips = trips.filter(isnotnull("starttime"))
    hour = hour_start(col("starttime")).alias("start_hour")
    return valid_trips.groupBy(hour).agg(count("*").alias("num_trips"))


def count_trips_by_key(trips: DataFrame, key_name: str, key: Column) -> DataFrame:
    """Count trips per key value, including null, sorted by count descending."""
    counts = trips.groupBy(key.alias(key_name)).agg(count("*").alias("num_trips"))
    return counts.orderBy(desc("num_trips"), asc_nulls_last(key_name))


def count_trips_by_program(enriched_trips: DataFrame) -> DataFrame:
    """Count trips per program name, treating null names as one group."""
    return count_trips_by_key(enriched_trips, "program_name", col("program_name"))


def get_top_stations(trips_with_stations: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top start station names by trip count, breaking ties by name with nulls last."""
    station = col("start_station_name").alias("station")
    ride_counts = trips_with_stations.groupBy(station).agg(count("*").alias("rides"))
    return top_rows(ride_counts, [desc("rides"), asc_nulls_last("station")], limit)


def find_unnamed_programs(programs: DataFrame) -> DataFrame:
    """Return the ids of programs with a null name."""
    return programs.filter(isnull("program_name")).select("program_id")


def monthly_program_totals(trips: DataFrame) -> DataFrame:
    """Compute trip count, total seconds and first and last start time per program and month."""
    return trips.groupBy(
        "program_id", month_start(col("starttime")).alias("start_month")
    ).agg(
        count("*").alias("num_trips"),
        F.sum("tripduration").alias("total_seconds"),
        F.min("starttime").alias("first_start"),
        F.max("starttime").alias("last_start"),
    )


def build_rider_cube(enriched_trips: DataFrame) -> DataFrame:
    """Cube trip count, distinct bikes and mean duration by year, program, user type and gender.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1, respectively). Distinct bike
    counts are exact, using bitmap words of 64 ids each. Trips are pre-aggregated to one row per cell
    and word, so the cube's 16x expansion applies to those rows rather than to every trip or bike.
    """
    dimensions = ["trip_year", "program_name", "usertype", "gender"]
    totals = [
        F.sum(name).alias(name) for name in ("num_trips", "timed_trips", "seconds")
    ]
    cell_bitmaps = (
        enriched_trips.withColumn("trip_year", year("starttime").cast("bigint"))
        .groupBy(*dimensions, shiftright("bikeid", 6).alias("word"))
        .agg(
            expr("bit_or(shiftleft(1L, int(bikeid & 63))) AS bikes"),
            count("*").alias("num_trips"),
            count("tripduration").alias("timed_trips"),
            F.sum(col("tripduration").cast("double")).alias("seconds"),
        )
    )
    grouping_sets = [
        [*subset, "word"]
        for size in range(5)
        for subset in combinations(dimensions, size)
    ]
    cube_bitmaps = cell_bitmaps.groupingSets(grouping_sets, *dimensions, "word").agg(
        shiftright(grouping_id(), 1).alias("rolled_up"),
        bit_or("bikes").alias("bikes"),
        *totals,
    )
    return cube_bitmaps.groupBy("rolled_up", *dimensions).agg(
        F.sum("num_trips").alias("num_trips"),
        coalesce(F.sum(bit_count("bikes")), lit(0)).alias("num_bikes"),
        (try_divide(F.sum("seconds"), F.sum("timed_trips")) / 60).alias(
            "avg_duration_mins"
        ),
    )


def build_quality_report(
    trips: DataFrame, stations: DataFrame, programs: DataFrame
) -> DataFrame:
    """Count duplicate trips, invalid trips and trips with missing or ambiguous lookups per year."""
    trip_counts = trips.groupBy(*trips.columns).agg(count("*").alias("copies"))
    for prefix in ("start", "end"):
        station_id = col("station_id").alias(f"{prefix}_station_id")
        station_counts = stations.groupBy(station_id).agg(
            count("*").alias(f"{prefix}_rows")
        )
        trip_counts = trip_counts.join(station_counts, f"{prefix}_station_id", "left")
    program_counts = programs.groupBy("program_id").agg(
        count("*").alias("program_rows"),
        bool_or(isnull("program_name")).alias("is_unnamed"),
    )
    failure_conditions = {
        "no_station": isnull("start_rows") | isnull("end_rows"),
        "no_program": isnull("program_rows"),
        "unnamed_program": col("is_unnamed"),
        "ambiguous_lookup": greatest("start_rows", "end_rows", "program_rows") > 1,
        "bad_duration": isnull("tripduration") | (col("tripduration") <= 0),
        "stops_before_start": col("stoptime") < col("starttime"),
    }
    failure_counts = [
        F.sum(when(condition, col("copies")).otherwise(0)).alias(name)
        for name, condition in failure_conditions.items()
    ]
    return (
        trip_counts.join(program_counts, "program_id", "left")
        .groupBy(year("starttime").cast("bigint").alias("trip_year"))
        .agg(
            F.sum("copies").alias("num_trips"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            *failure_counts,
        )
    )


def count_cross_file_duplicates(loaded_trips: DataFrame) -> DataFrame:
    """Count each file's rows and how many also appear in a file whose path sorts earlier.

    Loads identify files by path, so resending a file under a new name duplicates its trips.
    Duplicates within a file are aggregated first, leaving at most one row per trip and file.
    """
    trip_columns = TRIPS_SCHEMA.fieldNames()
    is_resent = col("file_path") > F.min("file_path").over(
        Window.partitionBy(*trip_columns)
    )
    return (
        loaded_trips.groupBy("file_path", *trip_columns)
        .count()
        .withColumn("resent", when(is_resent, col("count")).otherwise(0))
        .groupBy("file_path")
        .agg(F.sum("count").alias("num_rows"), F.sum("resent").alias("resent_rows"))
    )
