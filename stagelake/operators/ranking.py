"""Global sorts, top-N rows overall and per group, and exact medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

NUM_SALT_BUCKETS = 256


def salted_sort(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort all rows, salting the sort key so that large groups of ties are split across tasks."""
    return (
        df.withColumn("_tie", monotonically_increasing_id())
        .orderBy(*order, "_tie")
        .drop("_tie")
    )


def top_rows(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a leading 1-based ``position``. Only those rows are ranked."""
    position = row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(limit).select(position.alias("position"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based ``position``.

    The limit is first applied within salt buckets derived from the input partition ID, so the final
    ranking task sees at most ``NUM_SALT_BUCKETS * limit`` rows per group, regardless of group size.
    For small limits, Spark also applies the limit map-side, before the shuffle.
    """
    df = df.withColumn("_salt", spark_partition_id() % NUM_SALT_BUCKETS)
    salted_window = Window.partitionBy(*keys, "_salt").orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    for window in (salted_window, group_window):
        df = df.withColumn("position", row_number().over(window))
        df = df.filter(col("position") <= limit)
    return df.withColumn("position", col("position").cast("bigint")).drop("_salt")


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's lower median: the non-null value at ascending position ``ceil(n / 2)``.

    It is computed from a histogram, so each group needs only one row per distinct value.
    """
    histogram = df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    group_window = Window.partitionBy(*keys).orderBy(value_col)
    running_count = F.sum("count").over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = F.sum("count").over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        histogram.withColumn("_past_middle", running_count * 2 - total_count)
        .filter((col("_past_middle") >= 0) & (col("_past_middle") < col("count") * 2))
        .select(*keys, value_col)
    )
