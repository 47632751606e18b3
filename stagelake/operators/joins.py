"""Null-safe semi and anti joins, pattern joins and as-of joins, all built on equi-joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    last,
    least,
    left,
    lit,
    max_by,
    regexp_extract,
    sequence,
    struct,
    transform,
)

from stagelake.functions.text import matches_pattern
from stagelake.functions.times import time_slot
from stagelake.sources.scratch import materialize

PATTERN_KEY_LENGTH = 8


def with_keys(frame: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match a row of ``keys``, using a null-safe semi join on all its columns."""
    return _filter_by_keys(frame, keys, "left_semi")


def without_keys(frame: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match no row of ``keys``, the complement of :func:`with_keys`."""
    return _filter_by_keys(frame, keys, "left_anti")


def _filter_by_keys(frame: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    conditions = [
        col(f"rows.`{name}`").eqNullSafe(col(f"keys.`{name}`")) for name in keys.columns
    ]
    return frame.alias("rows").join(keys.alias("keys"), conditions, how)


def pattern_join(
    texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Join each string to every ``LIKE`` pattern that fully matches it.

    A pattern can only match strings that start with its literal prefix, so the prefix is used as the
    join key and the pattern is evaluated only on those candidates. Nulls never match.
    """
    prefixes = transform(
        sequence(lit(0), least(F.length(text_col), lit(PATTERN_KEY_LENGTH))),
        lambda length: left(col(text_col), length),
    )
    literal_prefix = regexp_extract(pattern_col, f"^[^%_]{{0,{PATTERN_KEY_LENGTH}}}", 0)
    return (
        texts.withColumn("_start", explode(prefixes))
        .join(patterns.withColumn("_start", literal_prefix), "_start")
        .filter(matches_pattern(col(text_col), col(pattern_col)))
        .drop("_start")
    )


def as_of_join(
    events: DataFrame,
    event_time: str,
    readings: DataFrame,
    reading_time: str,
    tolerance: timedelta,
    tiebreakers: Sequence[str] = (),
    bucket_size: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Join each event to the latest reading at or before its timestamp, within ``tolerance``.

    Among readings with the same timestamp, the greatest by the ``tiebreakers`` columns is used.
    Unmatched events are kept, with nulls. The lookup runs on distinct timestamps partitioned by time
    bucket, so the join does not fan out and a hot timestamp is processed as a single row.
    """
    value_cols = [name for name in readings.columns if name not in tiebreakers]
    top_reading = F.max(struct(*tiebreakers, struct(*value_cols).alias("reading")))[
        "reading"
    ]
    distinct_readings = materialize(
        readings.filter(isnotnull(reading_time))
        .groupBy(col(reading_time).alias("_instant"))
        .agg(top_reading.alias("_reading")),
        "readings",
    )
    timestamps = events.select(col(event_time).alias("_instant")).dropna().distinct()
    matches = _find_latest_readings(
        timestamps, distinct_readings, tolerance, bucket_size
    ).filter(col("_instant") <= col("_reading")[reading_time] + lit(tolerance))
    # Events with a null timestamp bypass the join, which would shuffle them all to one task.
    timestamped = events.filter(isnotnull(event_time)).join(
        matches, col(event_time) == col("_instant"), "left"
    )
    joined = timestamped.unionByName(
        events.filter(isnull(event_time)), allowMissingColumns=True
    )
    return joined.select(*events.columns, "_reading.*")


def _find_latest_readings(
    timestamps: DataFrame,
    readings: DataFrame,
    tolerance: timedelta,
    bucket_size: timedelta,
) -> DataFrame:
    """Forward-fill readings in each time bucket, seeded with the last readings of earlier buckets."""
    timestamp = col("_instant")
    bucketed = readings.withColumn("_slot", time_slot(timestamp, bucket_size))
    later_buckets = sequence(
        col("_slot") + 1, col("_slot") + tolerance // bucket_size + 1
    )
    carried_forward = (
        bucketed.groupBy("_slot")
        .agg(
            F.max(timestamp).alias("_instant"),
            max_by("_reading", timestamp).alias("_reading"),
        )
        .withColumn("_slot", explode(later_buckets))
    )
    timeline = bucketed.unionByName(carried_forward).unionByName(
        timestamps.withColumn("_slot", time_slot(timestamp, bucket_size)),
        allowMissingColumns=True,
    )
    running_window = (
        Window.partitionBy("_slot")
        .orderBy("_instant", "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("_is_event", isnull("_reading"))
        .withColumn("_reading", last("_reading", ignorenulls=True).over(running_window))
        .filter("_is_event")
        .select("_instant", "_reading")
    )
