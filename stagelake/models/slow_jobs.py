"""Detect dashboard jobs with anomalously long durations.

A linear regression over all jobs predicts log duration from cache hits and misses. The residuals
are then summarized per dashboard: the median is the dashboard's baseline and the interquartile
range gives its scale. Quartiles are used because they are robust to the outliers being detected.

The same estimator handles dashboards of any size. Each keeps its own baseline, while its scale is
shrunk toward the pooled scale across dashboards. The more jobs it has, the less shrinkage applies.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    try_divide,
)

from stagelake.models import backtests
from stagelake.models.features import Features
from stagelake.plans import logs
from stagelake.sources.scratch import materialize
from stagelake.tables.database import Database

MODEL_NAME = "job_time"
FEATURES = Features(
    terms=(
        "ln(num_queries)",
        "ln(1 + num_misses)",
        "num_misses > 0",
        "num_misses / num_queries",
    )
)

# Resolution of the logged durations. Added to each duration to avoid log(0).
CLOCK_TICK_SECONDS = 0.001
# Weight of the pooled scale (the prior), as an equivalent number of jobs.
PRIOR_JOBS = 10
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
MIN_SPREAD = 0.05


def extract_job_timings(records: DataFrame) -> DataFrame:
    """Return jobs that have queries and a valid duration, with their cache miss counts."""
    jobs = logs.jobs(records).filter(
        "job_elapsed >= 0 AND job_elapsed < double('Infinity')"
    )
    cache_misses = (col("num_queries") - logs.count_cache_hits()).alias("num_misses")
    context_cols = ("job_no", "ts", "site", "dashboard", "sheet", "num_queries")
    return jobs.select(
        col("id_json").alias("id"), *context_cols, cache_misses, "job_elapsed"
    )


def score_jobs(jobs: DataFrame, database: Database) -> DataFrame:
    """Add each job's ``expected_seconds`` and ``score``, a robust z-score of its log duration.

    Saves the regression model and writes per-dashboard statistics to the ``dashboard_pace`` table.
    Jobs with a null dashboard are treated as one group.
    """
    residuals = _with_residual(jobs, database)
    stats_table = database.table("dashboard_pace")
    quartiles = percentile_approx("residual", [0.25, 0.5, 0.75])
    stats_table.replace(
        residuals.groupBy(col("dashboard").alias("paced")).agg(
            count("*").alias("jobs"),
            quartiles[1].alias("pace"),
            ((quartiles[2] - quartiles[0]) / NORMAL_IQR).alias("spread"),
        )
    )
    stats = stats_table.read()
    weight = col("jobs") - 1
    prior = (
        stats.agg(try_divide(F.sum(weight * col("spread")), F.sum(weight))).first()[0]
        or 0.0
    )
    scale = greatest(
        (weight * col("spread") + PRIOR_JOBS * prior) / (weight + PRIOR_JOBS),
        lit(MIN_SPREAD),
    )
    return residuals.join(stats, col("dashboard").eqNullSafe(col("paced"))).select(
        *jobs.columns,
        exp(col("prediction") + col("pace")).alias("expected_seconds"),
        ((col("residual") - col("pace")) / scale).alias("score"),
    )


def find_slow_jobs(
    records: DataFrame, database: Database, threshold: float = 3.5
) -> DataFrame:
    """Return jobs from a log staging table that score above ``threshold``, highest score first."""
    scored = score_jobs(materialize(extract_job_timings(records), "jobs"), database)
    return scored.filter(col("score") > threshold).orderBy(
        desc("score"), "id", "job_no"
    )


def _with_residual(jobs: DataFrame, database: Database) -> DataFrame:
    label = log(col("job_elapsed") + CLOCK_TICK_SECONDS)
    prediction = lit(0.0)
    if not jobs.isEmpty():
        train_df = jobs.select(label.alias("label"), FEATURES.vector())
        model = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)
        backtests.save_model(database, MODEL_NAME, model)
        prediction = FEATURES.linear_score(model)
    return jobs.withColumns({"prediction": prediction, "residual": label - prediction})
