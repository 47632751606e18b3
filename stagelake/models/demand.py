"""Predict hourly ride demand from calendar and weather features with a Poisson regression."""

from __future__ import annotations

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, exp, isnotnull, lit, tanh

from stagelake.functions.times import hour_start
from stagelake.functions.units import kelvin_to_celsius
from stagelake.models import backtests
from stagelake.models.features import Features
from stagelake.operators.execution import cached
from stagelake.plans.trips import count_trips_by_hour
from stagelake.plans.weather import WET_CONDITIONS, extract_local_readings
from stagelake.sources.scratch import materialize
from stagelake.tables.database import Database

MODEL_NAME = "hourly_demand"

# Every term is bounded so that an outlier cannot make a prediction overflow.
FEATURES = Features(
    terms=(
        "sin(season)",
        "cos(season)",
        "warmth",
        "warmth * warmth",
        "warmth IS NULL",
        "tanh(wind_speed / 15)",
        *WET_CONDITIONS,
    ),
    levels={"hour_kind": 48},
)


def build_demand_examples(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the weather features and ``num_trips`` for each local hour that has a weather document."""
    condition_shares = [
        avg((col("conditions") == name).cast("int")).alias(name)
        for name in WET_CONDITIONS
    ]
    hourly_weather = (
        extract_local_readings(weather)
        .filter(isnotnull("t"))
        .groupBy(hour_start(col("t")).alias("start_hour"))
        .agg(
            tanh((kelvin_to_celsius(avg("temp")) - 15) / 30).alias("warmth"),
            avg("wind_speed").alias("wind_speed"),
            *condition_shares,
        )
    )
    return hourly_weather.join(count_trips_by_hour(trips), "start_hour", "left").fillna(
        0, ["num_trips"]
    )


def fit_demand(examples: DataFrame, database: Database) -> None:
    """Fit and save the demand model, or save ``None`` if there are no examples."""
    poisson = GeneralizedLinearRegression(
        family="poisson", labelCol="num_trips", regParam=1e-3, tol=1e-3
    )
    with cached(
        _with_calendar_features(examples).select(FEATURES.vector(), "num_trips")
    ) as train_df:
        backtests.save_model(
            database, MODEL_NAME, None if train_df.isEmpty() else poisson.fit(train_df)
        )


def predict_demand(examples: DataFrame, database: Database) -> DataFrame:
    """Add ``predicted_trips`` using the saved model, or null if there is no model."""
    model = backtests.load_model(database, MODEL_NAME, GeneralizedLinearRegressionModel)
    if model is None:
        return examples.withColumn("predicted_trips", lit(None).cast("double"))
    prediction = exp(FEATURES.linear_score(model)).alias("predicted_trips")
    return _with_calendar_features(examples).select(*examples.columns, prediction)


def backtest_demand(
    trips: DataFrame, weather: DataFrame, database: Database, test_year: int
) -> backtests.Backtest:
    """Train on hours before ``test_year`` and evaluate on the rest, with the training mean as the baseline."""
    examples = materialize(build_demand_examples(trips, weather), "demand")
    train_df, test_df = backtests.split_by_year(examples, "start_hour", test_year)
    fit_demand(train_df, database)
    baseline = train_df.agg(avg("num_trips")).scalar()
    return backtests.record_backtest(
        database,
        MODEL_NAME,
        predict_demand(test_df, database).select(
            "start_hour", "num_trips", "predicted_trips"
        ),
        lambda df: backtests.mean_absolute_errors(
            df, "num_trips", "predicted_trips", baseline
        ),
    )


def _with_calendar_features(examples: DataFrame) -> DataFrame:
    return examples.selectExpr(
        "*",
        "hour(start_hour) + if(weekday(start_hour) >= 5, 24, 0) AS hour_kind",
        "dayofyear(start_hour) * 2 * pi() / 365 AS season",
    )
