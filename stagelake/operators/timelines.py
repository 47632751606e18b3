"""Per-key time series operators: lag, sessionization and peak concurrency.

None of them sorts all rows of a key in a single task. Each first works within time buckets and then
processes only one or two rows per bucket, so a hot key is partitioned by time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    expr,
    lag,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from stagelake.functions.times import time_slot


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
    bucket_size: timedelta = timedelta(days=1),
) -> DataFrame:
    """Add ``output_col`` with the previous row's ``value_col`` per key, or null for the first row.

    Rows are sorted by the ``order`` columns, ascending with nulls last; the first must be a non-null
    timestamp. One ``lag`` runs within each time bucket. A second ``lag`` over only the first and last
    rows of each bucket propagates the value across bucket boundaries.
    """
    sort_cols = [asc_nulls_last(column) for column in order]
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(*sort_cols)
    flagged = df.withColumn("_slot", time_slot(col(order[0]), bucket_size)).withColumns(
        {
            output_col: lag(value_col).over(bucket_window),
            "_opens": lag("_slot").over(bucket_window).isNull(),
            "_closes": lead("_slot").over(bucket_window).isNull(),
        }
    )
    is_boundary = col("_opens") | col("_closes")
    cross_bucket_lag = lag(value_col).over(
        Window.partitionBy(*keys).orderBy("_slot", "_closes")
    )
    boundary_rows = flagged.filter(is_boundary).withColumn(
        output_col, when(col("_opens"), cross_bucket_lag).otherwise(col(output_col))
    )
    return (
        flagged.filter(~is_boundary)
        .unionByName(boundary_rows)
        .select(*df.columns, output_col)
    )


def build_activity_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    count_cols: Sequence[str],
) -> DataFrame:
    """Aggregate events into one span per key and ``gap``-sized time bucket, summing ``count_cols``.

    Events in the same bucket are never more than ``gap`` apart, so they belong to the same session.
    """
    return (
        events.groupBy(*keys, time_slot(col(time_col), gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("start_time"),
            F.max(time_col).alias("end_time"),
            *(F.sum(column).alias(column) for column in count_cols),
        )
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, count_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's spans into sessions when they overlap or are at most ``gap`` apart.

    Sessions are spans too, so earlier results can be merged incrementally with new spans.
    """
    key_window = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    max_previous_end = F.max("end_time").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_opens", col("start_time") - max_previous_end > lit(gap))
        .withColumn("_session", count_if("_opens").over(key_window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *(F.sum(column).alias(column) for column in count_cols),
        )
        .drop("_session")
    )


def compute_peak_concurrency(
    spans: DataFrame,
    keys: Sequence[str],
    bucket_size: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return ``num_spans``, the ``peak`` concurrency and the earliest ``peak_time`` for each key.

    A span is active from ``start_time`` to ``end_time``, inclusive. Each time bucket's peak is computed
    relative to its start; a running sum over the buckets then adds the spans that were already active.
    """
    endpoints = expr(
        "inline(array(struct(start_time AS at, 1 AS up), struct(end_time AS at, 0 AS up)))"
    )
    deltas = (
        spans.select(*keys, endpoints)
        .groupBy(*keys, "at")
        .agg(F.sum("up").alias("opened"), F.sum(1 - col("up")).alias("closed"))
        .withColumns(
            {"slot": time_slot(col("at"), bucket_size), "net": expr("opened - closed")}
        )
    )
    bucket_window = Window.partitionBy(*keys, "slot").orderBy("at")
    first_peak_time = min_by("at", struct(-col("level"), "at"))
    bucket_peaks = (
        deltas.withColumn("level", F.sum("net").over(bucket_window) + col("closed"))
        .groupBy(*keys, "slot")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("net").alias("net"),
            F.max("level").alias("level"),
            first_peak_time.alias("at"),
        )
    )
    active_at_start = F.sum("net").over(
        Window.partitionBy(*keys).orderBy("slot")
    ) - col("net")
    return (
        bucket_peaks.withColumn("level", col("level") + active_at_start)
        .groupBy(*keys)
        .agg(
            F.sum("opened").alias("num_spans"),
            F.max("level").alias("peak"),
            first_peak_time.alias("peak_time"),
        )
    )
