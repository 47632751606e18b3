"""Diff two snapshots of a table with no primary key. Comparisons are null-safe and count duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    least,
    lit,
    parse_json,
    sequence,
    struct,
    to_json,
    when,
)

from stagelake.operators.documents import is_variant_column

COPIES_PER_ROW = 100_000


def count_row_occurrences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row with its counts, ``copies_before`` and ``copies_after``.

    Uses one aggregation instead of a join, so heavily duplicated rows are combined before the shuffle.
    Variant columns cannot be grouped, so they are compared as JSON strings, which have sorted keys.
    """
    variant_cols = [name for name in before.columns if is_variant_column(before, name)]
    combined = before.withColumn("_is_after", lit(False)).unionByName(
        after.withColumn("_is_after", lit(True))
    )
    return (
        combined.withColumns({name: to_json(name) for name in variant_cols})
        .groupBy(*before.columns)
        .agg(
            count_if(~col("_is_after")).alias("copies_before"),
            count_if("_is_after").alias("copies_after"),
        )
        .withColumns({name: parse_json(name) for name in variant_cols})
    )


def build_change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows whose occurrence count changed, each marked as a net ``insert`` or ``delete``."""
    net_change = col("copies_after") - col("copies_before")
    return (
        count_row_occurrences(before, after)
        .filter(net_change != 0)
        .withColumn("change_type", when(net_change > 0, "insert").otherwise("delete"))
    )


def find_missing_rows(
    before: DataFrame, after: DataFrame, keep_copies: bool = False
) -> DataFrame:
    """Return ``before`` minus ``after``, like ``EXCEPT``, or ``EXCEPT ALL`` if ``keep_copies`` is set."""
    row_counts = count_row_occurrences(before, after)
    if not keep_copies:
        return row_counts.filter(col("copies_after") == 0).select(*before.columns)
    num_missing = col("copies_before") - col("copies_after")
    # Split heavily duplicated rows into chunks first, so they are written by multiple tasks.
    chunk_size = least(num_missing - col("_portion"), lit(COPIES_PER_ROW))
    return (
        row_counts.filter(num_missing > 0)
        .withColumn(
            "_portion", explode(sequence(lit(0), num_missing - 1, lit(COPIES_PER_ROW)))
        )
        .repartition(to_json(struct(*before.columns)), "_portion")
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .select(*before.columns)
    )
