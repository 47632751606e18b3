"""Joins and running sums that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stagelake.operators.execution import get_shuffle_partitions

HOT_KEYS = 10_000
ROWS_PER_SALT = 32
SALTS_PER_PARTITION = 4


def salted_join_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Inner-join ``rows`` to a materialized ``groups`` table whose ``size`` column holds row counts.

    Each group is replicated once per salt, and rows of the ``HOT_KEYS`` largest groups are salted by
    hashing ``salt_cols``. Only those hot keys are broadcast. Every other group holds at most
    ``1 / HOT_KEYS`` of the rows and uses salt 0. ``groups`` must have one row per key.
    """
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    num_salts = least(ceil(col(size) / ROWS_PER_SALT), lit(max_salts))
    hot_groups = (
        groups.filter(col(size) > ROWS_PER_SALT).orderBy(desc(size)).limit(HOT_KEYS)
    )
    salted = rows.join(
        broadcast(hot_groups.select(*keys, num_salts.alias("_salts"))),
        list(keys),
        "left",
    ).withColumn("_salt", coalesce(pmod(xxhash64(*salt_cols), col("_salts")), lit(0)))
    replicated_groups = groups.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_groups, [*keys, "_salt"]).drop("_salt", "_salts")


def with_exclusive_running_sum(
    rows: DataFrame, name: str, value: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows with the same non-null ``keys``.

    ``order_by`` must go from coarse to fine and have no ties. To avoid a window over an entire key,
    rows are also partitioned by all but the last order column, and the partition totals are summed
    recursively. Choose coarse columns that split a hot key into many small partitions.
    """
    *coarse_cols, finest_col = order_by
    partition_cols = [*keys, *coarse_cols]
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(finest_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sum = F.sum(value).over(running_window) - col(value)
    if not coarse_cols:
        return rows.withColumn(name, local_sum)
    offset_col = f"_before_{len(partition_cols)}"
    totals = rows.groupBy(*partition_cols).agg(F.sum(value).alias(value))
    offsets = with_exclusive_running_sum(
        totals, offset_col, value, keys, coarse_cols
    ).drop(value)
    return (
        rows.withColumn(name, local_sum)
        .join(offsets, partition_cols)
        .withColumn(name, col(name) + col(offset_col))
        .drop(offset_col)
    )
