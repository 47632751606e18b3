"""Predict trip duration from station, start time and rider features.

The model is a linear regression on log duration, so it predicts a typical trip rather than a mean
inflated by a few long ones. The normal equation solver needs only a single pass over the trips.
"""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    percentile,
)

from stagelake.models import backtests
from stagelake.models.features import Features
from stagelake.plans.trips import ride_distance_km
from stagelake.tables.database import Database

MODEL_NAME = "trip_duration"
SHORTEST_SECONDS, LONGEST_SECONDS = 60, 10_800
# A bike cannot travel farther within LONGEST_SECONDS, so a larger distance indicates a bad coordinate.
MAX_DISTANCE_KM = 60

FEATURES = Features(
    terms=(
        "log_km",
        "log_km * log_km",
        "is_round_trip",
        "usertype = 'Customer'",
        "usertype = 'Subscriber'",
        "is_round_trip AND usertype = 'Customer'",
        "gender = 1",
        "gender = 2",
        "age / 50",
        "age IS NULL",
        "weekday(starttime) >= 5",
        "weekday(starttime) < 5 AND hour(starttime) IN (7, 8, 9, 16, 17, 18)",
        "hour(starttime) < 6",
    )
)


def build_duration_examples(flat_trips: DataFrame) -> DataFrame:
    """Filter to trips with a start time, a plausible duration and non-null, nonzero station coordinates."""
    examples = flat_trips.filter(
        isnotnull("starttime")
        & col("tripduration").between(SHORTEST_SECONDS, LONGEST_SECONDS)
    )
    for prefix in ("start", "end"):
        examples = examples.filter(
            f"{prefix}_station_latitude != 0 AND {prefix}_station_longitude != 0"
        )
    return examples


def fit_duration(examples: DataFrame, database: Database) -> None:
    """Fit and save the duration model, or save ``None`` if there are no examples."""
    train_df = _with_trip_features(examples).select(
        FEATURES.vector(), log("tripduration").alias("label")
    )
    regression = LinearRegression(solver="normal", regParam=1e-4)
    backtests.save_model(
        database, MODEL_NAME, None if examples.isEmpty() else regression.fit(train_df)
    )


def predict_duration(flat_trips: DataFrame, database: Database) -> DataFrame:
    """Add ``predicted_seconds`` using the saved model, or null if there is no model."""
    model = backtests.load_model(database, MODEL_NAME, LinearRegressionModel)
    if model is None:
        return flat_trips.withColumn("predicted_seconds", lit(None).cast("double"))
    log_min, log_max = (
        lit(math.log(limit)) for limit in (SHORTEST_SECONDS, LONGEST_SECONDS)
    )
    seconds = exp(least(greatest(FEATURES.linear_score(model), log_min), log_max))
    return _with_trip_features(flat_trips).select(
        *flat_trips.columns, seconds.alias("predicted_seconds")
    )


def backtest_duration(
    flat_trips: DataFrame, database: Database, test_year: int
) -> backtests.Backtest:
    """Train on trips before ``test_year`` and evaluate on the rest, with the training median as the baseline."""
    train_df, test_df = backtests.split_by_year(
        build_duration_examples(flat_trips), "starttime", test_year
    )
    fit_duration(train_df, database)
    baseline = train_df.agg(percentile("tripduration", 0.5)).scalar()
    key_columns = ("starttime", "start_station_id", "end_station_id", "bikeid")
    return backtests.record_backtest(
        database,
        MODEL_NAME,
        predict_duration(test_df, database).select(
            *key_columns, "tripduration", "predicted_seconds"
        ),
        lambda df: backtests.mean_absolute_errors(
            df, "tripduration", "predicted_seconds", baseline
        ),
    )


def _with_trip_features(flat_trips: DataFrame) -> DataFrame:
    age_expr = "year(starttime) - double(birth_year)"
    return flat_trips.withColumn("km", ride_distance_km()).selectExpr(
        "*",
        "km = 0 AS is_round_trip",
        f"CASE WHEN km > 0 AND km < {MAX_DISTANCE_KM} THEN ln(km + 0.1) END AS log_km",
        f"CASE WHEN {age_expr} BETWEEN 10 AND 100 THEN {age_expr} END AS age",
    )
