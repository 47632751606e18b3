"""Streaming hourly aggregates. Their state has one row per hour, regardless of trip volume.

A stream's shuffle partition count is fixed when it first starts. It defaults to the session's setting,
can be overridden with ``partitions``, and applies to the joins and parsing as well as to the state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, isnotnull, lit, year
from pyspark.sql.streaming import StreamingQuery

from stagelake.functions.times import hour_start
from stagelake.functions.units import kelvin_to_celsius
from stagelake.operators.execution import cached, setting, get_shuffle_partitions
from stagelake.plans.trips import compute_hourly_stats, with_stations
from stagelake.plans.weather import extract_local_readings
from stagelake.schemas import TRIPS_SCHEMA
from stagelake.sources.stage import Stage
from stagelake.streaming.runner import stream_folder, stream_into
from stagelake.tables.database import Table, TableState
from stagelake.tables.partitions import PartitionedTable


def stream_hourly_stats(
    trips_folder: str,
    stations: DataFrame,
    table: Table,
    interval: str | None = None,
    partitions: int = 0,
) -> StreamingQuery:
    """Upsert the trip count, mean duration in minutes and mean distance per start hour as trips arrive."""
    trips_df = stream_folder(table.database.spark, trips_folder, TRIPS_SCHEMA).filter(
        isnotnull("starttime")
    )
    return _upsert_hours(
        compute_hourly_stats(with_stations(trips_df, stations)),
        table,
        interval,
        partitions,
        lit(True),
    )


def stream_demand_and_weather(
    trips_folder: str,
    weather_stage: Stage,
    table: Table,
    interval: str | None = None,
    partitions: int = 0,
) -> StreamingQuery:
    """Maintain a table of hourly trip counts and weather, regardless of which arrives first.

    The streams are unioned and aggregated rather than joined, so no unmatched rows are buffered in state
    and observations cannot fan out trips. An hour appears in the table once it has a trip.
    """
    trips_df = stream_folder(table.database.spark, trips_folder, TRIPS_SCHEMA)
    # Gzip is not splittable, so lines that may match the city are repartitioned for parallel parsing.
    json_df = weather_stage.stream_lines().select(col("line_text").alias("v"))
    readings_df = extract_local_readings(
        json_df.repartition(partitions or get_shuffle_partitions(weather_stage.spark))
    )
    events_df = trips_df.selectExpr("starttime AS t", "true AS is_trip").unionByName(
        readings_df.selectExpr("t", "false AS is_trip", "temp", "wind_speed"),
        allowMissingColumns=True,
    )
    hourly_df = (
        events_df.filter(isnotnull("t"))
        .groupBy(hour_start(col("t")).alias("start_hour"))
        .agg(
            count_if("is_trip").alias("num_trips"),
            count_if(~col("is_trip")).alias("num_observations"),
            kelvin_to_celsius(avg("temp")).alias("temp_avg_c"),
            avg("wind_speed").alias("wind_speed"),
        )
    )
    return _upsert_hours(hourly_df, table, interval, partitions, col("num_trips") > 0)


def _upsert_hours(
    hourly_df: DataFrame,
    table: Table,
    interval: str | None,
    partitions: int,
    output_filter: Column,
) -> StreamingQuery:
    by_year = PartitionedTable(table, "year", year("start_hour"))

    def upsert_batch(state: TableState, updates_df: DataFrame) -> TableState:
        with cached(updates_df):
            return by_year.upsert(
                state, updates_df.filter(output_filter), ["start_hour"]
            )

    spark = table.database.spark
    with setting(
        spark,
        "spark.sql.shuffle.partitions",
        str(partitions or get_shuffle_partitions(spark)),
    ):
        return stream_into(
            table.declare(hourly_df.schema),
            hourly_df,
            upsert_batch,
            interval,
            output_mode="update",
        )
