"""Approximate trip aggregates, computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
)

from stagelake.functions.times import month_start

# 2^13 registers give a standard error of about 1.2% in 8 KB.
SKETCH_PRECISION = 13
# The relative rank error of a quantile is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def monthly_bike_sketches(trips: DataFrame) -> DataFrame:
    """Return ``num_trips`` and a mergeable HLL sketch of bike IDs per start station and ``start_month``."""
    valid_trips = trips.dropna(subset=["start_station_id", "starttime", "bikeid"])
    month = month_start(col("starttime")).alias("start_month")
    return valid_trips.groupBy("start_station_id", month).agg(
        count("*").alias("num_trips"),
        hll_sketch_agg("bikeid", SKETCH_PRECISION).alias("bike_sketch"),
    )


def estimate_active_bikes(sketches: DataFrame, *periods: Column) -> DataFrame:
    """Estimate the distinct bike count per station and period by merging the monthly sketches.

    Each period is a string expression over ``start_month``, such as its year or a constant.
    """
    return (
        sketches.withColumn("period", explode(array(*periods)))
        .groupBy("start_station_id", "period")
        .agg(
            F.sum("num_trips").alias("num_trips"),
            hll_sketch_estimate(hll_union_agg("bike_sketch")).alias("approx_bikes"),
        )
    )


def compute_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 trip duration in seconds, per month and user type."""
    month = month_start(col("starttime")).alias("start_month")
    quantiles = percentile_approx("tripduration", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        trips.filter(isnotnull("tripduration"))
        .groupBy(month, "usertype")
        .agg(count("*").alias("num_trips"), quantiles.alias("seconds"))
        .withColumns(
            {f"p{p}_seconds": col("seconds")[i] for i, p in enumerate((50, 90, 99))}
        )
        .drop("seconds")
    )
