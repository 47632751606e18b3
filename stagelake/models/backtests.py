"""Shared model persistence and backtesting utilities."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from stagelake.functions.times import timestamp_ntz_literal
from stagelake.sources.journal import ReleaseStore
from stagelake.sources.storage import Folder
from stagelake.tables.database import Database

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """A model's predictions on held-out data and a single-row report of evaluation metrics."""

    predictions: DataFrame
    report: DataFrame


def split_by_year(
    df: DataFrame, time_col: str, test_year: int
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows before ``test_year`` and test rows from that year on, dropping null timestamps."""
    is_train = col(time_col) < timestamp_ntz_literal(datetime(test_year, 1, 1))
    return df.filter(is_train), df.filter(~is_train)


def save_model(database: Database, name: str, model: Model | None) -> None:
    """Publish a new version of the named model. ``None`` records that there was no training data."""
    _get_model_releases(database, name).publish(
        model.save if model else lambda path: None
    )


def load_model(database: Database, name: str, model_type: type[Model]) -> Model | None:
    """Load the latest version of the named model, or return ``None`` if the last fit produced no model."""
    path = _get_model_releases(database, name).current()
    return (
        model_type.load(path)
        if path and Folder(database.spark, path).exists()
        else None
    )


def record_backtest(
    database: Database,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> Backtest:
    """Write predictions to ``<name>_predictions`` and their metrics from ``evaluate`` to ``<name>_report``."""
    database.table(f"{name}_predictions").replace(predictions)
    stored_predictions = database.read(f"{name}_predictions")
    database.table(f"{name}_report").replace(evaluate(stored_predictions))
    report = database.read(f"{name}_report")
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", name, report.first().asDict())
    return Backtest(stored_predictions, report)


def mean_absolute_errors(
    df: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Compute the mean absolute error of both the model and the baseline."""
    return df.withColumn("baseline", baseline).agg(
        count("*").alias("examples"),
        avg(F.abs(col(prediction_col) - col(label_col))).alias("model_error"),
        avg(F.abs(col("baseline") - col(label_col))).alias("baseline_error"),
    )


def _get_model_releases(database: Database, name: str) -> ReleaseStore:
    return ReleaseStore(database.spark, database.folder.path(f"models/{name}"))
