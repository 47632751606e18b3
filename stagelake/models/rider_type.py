"""Classify riders as casual or subscriber from trip features using logistic regression.

All features are low-cardinality categoricals. Trips are aggregated by feature combination in one
pass, and the model trains on the weighted rows, so the training set does not grow with trip volume.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, floor, isnotnull, lit

from stagelake.models import backtests
from stagelake.models.features import Features
from stagelake.sources.scratch import materialize
from stagelake.tables.database import Database

MODEL_NAME = "rider_type"
CASUAL, MEMBER = "Customer", "Subscriber"
# Probabilities that match to this many decimal places are treated as ties when computing ROC AUC.
CURVE_DECIMALS = 5

# Feature name -> (SQL expression, cardinality). The program is excluded because it leaks the label.
CATEGORICAL_FEATURES = {
    "time_kind": ("hour(starttime) div 2 + if(weekday(starttime) >= 5, 12, 0)", 24),
    "length_kind": ("width_bucket(log2(tripduration / 60), 0, 7, 14)", 16),
    "birth_kind": (
        "if(birth_year BETWEEN 1940 AND 2019, (birth_year - 1940) div 5, NULL)",
        16,
    ),
    "birth_unknown": ("int(birth_year IS NULL)", 2),
    "gender_kind": ("if(gender BETWEEN 0 AND 2, gender, NULL)", 3),
    "round_trip": ("int(start_station_id = end_station_id)", 2),
}
FEATURES = Features(
    levels={
        name: cardinality for name, (_, cardinality) in CATEGORICAL_FEATURES.items()
    }
)


def fit_rider_type(trips: DataFrame, database: Database) -> None:
    """Train and save the model on trips labeled exactly ``CASUAL`` or ``MEMBER``, if both occur."""
    feature_counts = materialize(
        _with_categorical_features(trips.filter(col("usertype").isin(CASUAL, MEMBER)))
        .groupBy(
            *CATEGORICAL_FEATURES,
            (col("usertype") == CASUAL).cast("double").alias("label"),
        )
        .count(),
        "rider-cells",
    )
    has_both_classes = feature_counts.select("label").distinct().count() == 2
    train_df = feature_counts.select("label", "count", FEATURES.vector())
    estimator = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
    backtests.save_model(
        database, MODEL_NAME, estimator.fit(train_df) if has_both_classes else None
    )


def predict_rider_type(trips: DataFrame, database: Database) -> DataFrame:
    """Add ``customer_probability`` using the saved model, or null if no model exists."""
    model = backtests.load_model(database, MODEL_NAME, LogisticRegressionModel)
    if model is None:
        return trips.withColumn("customer_probability", lit(None).cast("double"))
    probability = 1 / (1 + exp(-FEATURES.linear_score(model)))
    return _with_categorical_features(trips).select(
        *trips.columns, probability.alias("customer_probability")
    )


def area_under_curve(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC from a histogram of the scores, with casual riders as the positive class."""
    histogram = (
        scored.filter(isnotnull("customer_probability"))
        .groupBy(floor(col("customer_probability") * 10**CURVE_DECIMALS).alias("score"))
        .agg(
            count_if(col("usertype") == CASUAL).cast("double").alias("casual"),
            count_if(col("usertype") == MEMBER).cast("double").alias("members"),
        )
    )
    members_ranked_below = (
        F.sum("members").over(Window.orderBy("score")) - col("members") / 2
    )
    return histogram.withColumn("beaten", members_ranked_below).selectExpr(
        "bigint(coalesce(sum(casual + members), 0)) AS examples",
        "try_divide(sum(casual * beaten), sum(casual) * sum(members)) AS area_under_roc",
    )


def backtest_rider_type(
    trips: DataFrame, database: Database, test_year: int
) -> backtests.Backtest:
    """Train on trips before ``test_year``, score all later trips, and evaluate ROC AUC."""
    train_df, test_df = backtests.split_by_year(trips, "starttime", test_year)
    fit_rider_type(train_df, database)
    scored = predict_rider_type(test_df, database).select(
        "starttime", "start_station_id", "bikeid", "usertype", "customer_probability"
    )
    return backtests.record_backtest(database, MODEL_NAME, scored, area_under_curve)


def _with_categorical_features(trips: DataFrame) -> DataFrame:
    return trips.selectExpr(
        "*", *(f"{sql} AS {name}" for name, (sql, _) in CATEGORICAL_FEATURES.items())
    )
