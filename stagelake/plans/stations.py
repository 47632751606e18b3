"""Derive the slowly changing station dimension (names and coordinates) from flat trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    lead,
    lit,
    struct,
    when,
)

from stagelake.functions.times import month_start
from stagelake.operators.ranking import top_per_group
from stagelake.operators.timelines import with_lag
from stagelake.schemas import STATIONS_SCHEMA
from stagelake.sources.scratch import materialize

STATION_COLUMNS = STATIONS_SCHEMA.fieldNames()
ENDPOINT_TIME_COLUMNS = {"start": "starttime", "end": "stoptime"}


def build_station_versions(flat_trips: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a station's name and coordinates.

    A version runs from its first observation (``valid_from``) until the next version starts (``valid_to``,
    exclusive; null for the current version). Versions never overlap, and reverting to an earlier name
    creates a new one. Timestamp ties are broken by the lowest name, latitude and longitude.
    """
    attributes = F.min(struct(*STATION_COLUMNS[1:])).alias("looks")
    observations = (
        _extract_station_observations(flat_trips)
        .groupBy("station_id", "seen")
        .agg(attributes)
    )
    changes = with_lag(
        observations, ["station_id"], ["seen"], "looks", "before"
    ).filter("NOT looks <=> before")
    next_change_time = lead("seen").over(
        Window.partitionBy("station_id").orderBy("seen")
    )
    return changes.select(
        "station_id",
        "looks.*",
        col("seen").alias("valid_from"),
        next_change_time.alias("valid_to"),
    )


def with_stations_as_of(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Add station names and coordinates with a point-in-time join on each trip's start and stop times.

    Times before a station's first version match that version. Versions are first expanded to the months in
    which trips reference them, so the join key is station and month, which limits skew from busy stations.
    """
    is_first = col("valid_from") == F.min("valid_from").over(
        Window.partitionBy("station_id")
    )
    periods = versions.withColumn("valid_from", when(~is_first, col("valid_from")))
    endpoints = trips.selectExpr(
        "stack(2, start_station_id, starttime, end_station_id, stoptime) AS (station_id, time)"
    )
    station_months = (
        endpoints.dropna()
        .select("station_id", month_start(col("time")).alias("month"))
        .distinct()
    )
    first_month, last_month = (
        coalesce(month_start(col(bound)), "month")
        for bound in ("valid_from", "valid_to")
    )
    monthly_versions = materialize(
        station_months.join(periods, "station_id").filter(
            col("month").between(first_month, last_month)
        ),
        "versions",
    )

    for prefix, time_col in ENDPOINT_TIME_COLUMNS.items():
        join_condition = (
            (col(f"{prefix}_station_id") == col("station_id"))
            & (month_start(col(time_col)) == col("month"))
            & expr(
                f"({time_col} < valid_from) IS NOT TRUE AND ({time_col} >= valid_to) IS NOT TRUE"
            )
        )
        station_cols = (
            col(name).alias(f"{prefix}_{name}") for name in STATION_COLUMNS[1:]
        )
        trips = trips.join(monthly_versions, join_condition, "left").select(
            *trips.columns, *station_cols
        )
    return trips


def get_latest_observations(flat_trips: DataFrame) -> DataFrame:
    """Return each station's latest observation, breaking ties by the lowest name, latitude and longitude."""
    last_seen = (
        _extract_station_observations(flat_trips)
        .groupBy(*STATION_COLUMNS)
        .agg(F.max("seen").alias("seen"))
    )
    return top_per_group(
        last_seen, ["station_id"], [desc("seen"), *map(asc, STATION_COLUMNS)], 1
    ).select(*STATION_COLUMNS)


def upsert_stations(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the station lookup by ID, recording each row's outcome in ``merge_action``."""
    existing_ids = stations.select(
        "station_id", lit("replaced").alias("merge_action")
    ).distinct()
    upserted = updates.join(existing_ids, "station_id", "left").fillna(
        "inserted", ["merge_action"]
    )
    unchanged = stations.select(*STATION_COLUMNS).join(
        updates, "station_id", "left_anti"
    )
    return unchanged.withColumn("merge_action", lit("kept")).unionByName(upserted)


def _extract_station_observations(flat_trips: DataFrame) -> DataFrame:
    """Unpivot trips into start and end station observations, dropping any with a null or a zero coordinate."""
    stack_args = ", ".join(
        f"{', '.join(f'{prefix}_{name}' for name in STATION_COLUMNS)}, {time_col}"
        for prefix, time_col in ENDPOINT_TIME_COLUMNS.items()
    )
    observations = flat_trips.selectExpr(
        f"stack(2, {stack_args}) AS ({', '.join(STATION_COLUMNS)}, seen)"
    )
    return observations.dropna(subset=["station_id", "station_name", "seen"]).filter(
        "station_latitude != 0 AND station_longitude != 0"
    )
