"""Views and reports that join trips to the weather in their city."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    hour,
    isnotnull,
    struct,
    weekday,
    year,
)

from stagelake.functions.times import hour_start, in_range
from stagelake.functions.units import kelvin_to_celsius
from stagelake.operators.joins import as_of_join
from stagelake.plans import weather
from stagelake.plans.trips import ENRICHED_COLUMNS, count_trips_by_hour
from stagelake.sources.scratch import materialize


def trips_weather(
    enriched_trips: DataFrame,
    hourly_weather: DataFrame,
    between: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Lazily join enriched trips to the weather of their start hour, truncating trip times to the hour.

    ``between`` filters start times to the half-open range ``[start, end)``. It is applied before
    truncation to allow predicate pushdown. If the hourly weather is a stored table, Spark knows its size
    and broadcasts it without shuffling the trips.
    """
    if between:
        enriched_trips = enriched_trips.filter(in_range(col("starttime"), *between))
    hour_cols = {
        name: hour_start(col(name)).alias(name) for name in ("starttime", "stoptime")
    }
    trips = enriched_trips.select(
        *hour_cols.values(),
        *(name for name in ENRICHED_COLUMNS if name not in hour_cols),
    )
    return trips.join(
        hourly_weather, col("starttime") == col("observation_time"), "left"
    )


def count_trips_by_weather_transition(
    trips: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count trips by start-hour and stop-hour weather condition, and how many cross an hour boundary.

    An hour's condition is the mode of its documents' primary conditions, with ties broken alphabetically.
    """
    readings = weather.extract_local_readings(documents).dropna(
        subset=["t", "conditions"]
    )
    condition_counts = readings.groupBy(
        hour_start(col("t")).alias("hour"), "conditions"
    ).count()
    most_common_condition = F.min(struct(-col("count"), "conditions")).conditions.alias(
        "conditions"
    )
    hourly_conditions = materialize(
        condition_counts.groupBy("hour").agg(most_common_condition), "conditions"
    )
    trip_counts = trips.groupBy(
        *(
            hour_start(col(f"{prefix}time")).alias(f"{prefix}_hour")
            for prefix in ("start", "stop")
        )
    ).count()
    for prefix in ("start", "stop"):
        trip_counts = trip_counts.join(
            hourly_conditions.toDF(f"{prefix}_hour", f"{prefix}_conditions"),
            f"{prefix}_hour",
            "left",
        )
    return trip_counts.groupBy("start_conditions", "stop_conditions").agg(
        F.sum("count").alias("num_trips"),
        expr("sum(if(start_hour != stop_hour, count, 0)) AS crossing_trips"),
    )


def join_hourly_counts(trips: DataFrame, observations: DataFrame) -> DataFrame:
    """Inner join ``num_observations`` per hour and primary condition to the hour's ``num_trips``.

    Local trip times are compared with UTC observation times without time zone conversion. Both sides
    are pre-aggregated to avoid a many-to-many join between each hour's trips and observations.
    """
    observation_counts = observations.groupBy(
        hour_start(col("observation_time")).alias("start_hour"),
        col("weather").alias("conditions"),
    ).agg(count("*").alias("num_observations"))
    return observation_counts.join(count_trips_by_hour(trips), "start_hour")


def count_trips_by_condition(trips: DataFrame, observations: DataFrame) -> DataFrame:
    """Count same-hour trip-observation pairs for each non-null primary condition."""
    return (
        join_hourly_counts(trips, observations)
        .filter(isnotnull("conditions"))
        .groupBy("conditions")
        .agg(F.sum(col("num_trips") * col("num_observations")).alias("num_trips"))
        .orderBy(desc("num_trips"), "conditions")
    )


def compute_ridership_by_temperature(
    trips: DataFrame, documents: DataFrame, bin_width: int = 5
) -> DataFrame:
    """Compute trips per observed hour, binning mean hourly temperature by ``bin_width`` degrees Celsius."""
    # Round to six decimals so floating-point error in the mean cannot push an hour into the bin below.
    celsius = F.round(kelvin_to_celsius(avg("temp")), 6)
    hourly_bins = (
        weather.extract_local_readings(documents)
        .dropna(subset=["t", "temp"])
        .groupBy(hour_start(col("t")).alias("start_hour"))
        .agg((floor(celsius / bin_width) * bin_width).alias("band_c"))
    )
    return (
        hourly_bins.join(count_trips_by_hour(trips), "start_hour", "left")
        .fillna(0, ["num_trips"])
        .groupBy("band_c")
        .agg(count("*").alias("num_hours"), F.sum("num_trips").alias("num_trips"))
        .withColumn("trips_per_hour", col("num_trips") / col("num_hours"))
    )


def estimate_wet_weather_effect(trips: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare trip counts in wet hours with a baseline from matched dry hours, per quarter of the year.

    An hour is wet if most of its observations are. Hours are stratified by year, quarter, hour of day
    and weekend flag to control for seasonality and rush hours.
    Wet hours with no dry hour in their stratum are excluded.
    """
    is_wet = avg(col("conditions").isin(*weather.WET_CONDITIONS).cast("int")) > 0.5
    hourly_counts = (
        weather.extract_local_readings(documents)
        .dropna(subset=["t", "conditions"])
        .groupBy(hour_start(col("t")).alias("start_hour"))
        .agg(is_wet.alias("is_wet"))
        .join(count_trips_by_hour(trips), "start_hour", "left")
        .fillna(0, ["num_trips"])
    )
    quarter = F.quarter("start_hour").cast("bigint").alias("quarter")
    strata = hourly_counts.groupBy(
        quarter, year("start_hour"), hour("start_hour"), weekday("start_hour") >= 5
    )
    matched_strata = strata.agg(
        count_if("is_wet").alias("wet_hours"),
        expr("sum(num_trips) FILTER (WHERE is_wet) AS wet_trips"),
        expr(
            "avg(num_trips) FILTER (WHERE NOT is_wet) * count_if(is_wet) AS trips_if_dry"
        ),
    ).dropna(subset=["wet_trips", "trips_if_dry"])
    totals = [
        F.sum(name).alias(name) for name in ("wet_hours", "wet_trips", "trips_if_dry")
    ]
    return matched_strata.groupBy("quarter").agg(*totals)


def with_latest_weather(
    trips: DataFrame, documents: DataFrame, max_age: timedelta = timedelta(hours=3)
) -> DataFrame:
    """As-of join each trip to the latest observation at its start time, looking back at most ``max_age``.

    ``documents`` must include ``file_path`` and ``line_no``; on a timestamp tie, the later line is used.
    """
    readings = weather.extract_local_readings(documents).select(
        "file_path",
        "line_no",
        col("t").alias("observation_time"),
        "conditions",
        kelvin_to_celsius(col("temp")).alias("temp_c"),
    )
    return as_of_join(
        trips,
        "starttime",
        readings,
        "observation_time",
        max_age,
        ["file_path", "line_no"],
    )
