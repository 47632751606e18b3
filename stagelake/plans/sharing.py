"""Per-account row filtering and column masking for shared trips.

An entitlement grants an account access to the programs whose names match a pattern. Patterns are
matched once against the small set of program names, so the trips need only an equi-join.
These functions only transform data; the storage layer must restrict access to the base tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, isnotnull, when

from stagelake.functions.text import pseudonymize
from stagelake.functions.times import hour_start
from stagelake.operators.joins import pattern_join
from stagelake.sources.scratch import materialize

# The organization that owns the data and sees unmasked station names.
PUBLISHER_NAME = "Publisher Account"

MASKED_COLUMNS = ("start_station_name", "end_station_name")
SHARED_WEATHER_COLUMNS = ("temp_avg_c", "temp_avg_f", "wind_speed")


def grants(programs: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Return ``program_name``, ``acct`` and ``is_publisher`` for each entitlement and matching program name.

    The result is materialized so that Spark can use its actual size to decide whether to broadcast it.
    """
    is_publisher = bool_or(col("account_name").eqNullSafe(PUBLISHER_NAME))
    rules = entitlements.filter(isnotnull("account")).select(
        col("account").alias("acct"),
        "program_filter",
        is_publisher.over(Window.partitionBy("account")).alias("is_publisher"),
    )
    program_names = programs.select("program_name").distinct()
    matched = pattern_join(program_names, "program_name", rules, "program_filter")
    return materialize(matched.drop("program_filter"), "grants")


def apply_grants_and_masking(
    trips: DataFrame, grants_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Join enriched trips to grants, truncate start times to the hour and mask stations for non-publishers.

    A trip appears once per grant, so overlapping patterns produce duplicates; pass distinct grants to
    avoid that. Other columns are kept only if listed in ``passthrough_cols``. Supports batch and streaming.
    """
    station_cols = [
        when(col("is_publisher"), col(name))
        .otherwise(pseudonymize(col(name)))
        .alias(name)
        for name in MASKED_COLUMNS
    ]
    hour = hour_start(col("starttime")).alias("starttime_hr")
    return trips.join(grants_df, "program_name").select(
        "acct", "program_name", hour, *station_cols, *passthrough_cols
    )


def secure_trips_weather(
    trips_weather: DataFrame, programs: DataFrame, entitlements: DataFrame, account: str
) -> DataFrame:
    """Filter and mask the trips-with-weather view for one account; an unknown account gets no rows."""
    grants_df = grants(programs, entitlements.filter(col("account") == account))
    return apply_grants_and_masking(trips_weather, grants_df, SHARED_WEATHER_COLUMNS)


def count_visible_trips(enriched_trips: DataFrame, grants_df: DataFrame) -> DataFrame:
    """Count the rows visible to each account per program, sorted by descending count."""
    return (
        enriched_trips.groupBy("program_name")
        .count()
        .join(grants_df, "program_name")
        .groupBy("program_name", "acct")
        .agg(F.sum("count").alias("num_trips"))
        .orderBy(desc("num_trips"), "program_name", "acct")
    )


def compute_reidentification_risk(
    shared_trips: DataFrame, min_group_size: int = 5
) -> DataFrame:
    """Check k-anonymity per account: count unique rows and rows in groups smaller than ``min_group_size``.

    Rows are grouped by their quasi-identifiers: program, hour and both station labels. A unique row
    can be re-identified by anyone who knows when and where the ride began.
    """
    group_size = col("count")
    return (
        shared_trips.groupBy("acct", "program_name", "starttime_hr", *MASKED_COLUMNS)
        .count()
        .groupBy("acct")
        .agg(
            F.sum(group_size).alias("num_rows"),
            count_if(group_size == 1).alias("lone_rows"),
            F.sum(when(group_size < min_group_size, group_size).otherwise(0)).alias(
                "uncrowded_rows"
            ),
        )
    )


def audit_entitlements(
    entitlements: DataFrame, programs: DataFrame, trips: DataFrame
) -> DataFrame:
    """Count the programs and trips each rule covers, and those trips granted to its account more than once."""
    rule_cols = ["account", "program_filter", "copies"]
    rules = entitlements.groupBy("account", "program_filter").agg(
        count("*").alias("copies")
    )
    trip_counts = trips.groupBy("program_id").agg(count("*").alias("rides"))
    coverage = (
        pattern_join(programs.dropna(), "program_name", rules, "program_filter")
        .select(*rule_cols, "program_id")
        .distinct()
        .withColumn(
            "covers", F.sum("copies").over(Window.partitionBy("account", "program_id"))
        )
        .join(trip_counts, "program_id", "left")
    )
    return (
        coverage.unionByName(rules, allowMissingColumns=True)
        .groupBy(*rule_cols)
        .agg(
            count("program_id").alias("num_programs"),
            F.sum("rides").alias("num_trips"),
            F.sum(when(col("covers") > 1, col("rides"))).alias("overlap_trips"),
        )
        .fillna(0, ["num_trips", "overlap_trips"])
    )
