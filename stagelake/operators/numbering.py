"""Assign gapless row and line numbers without a global sort or a shuffle of the rows.

Rows arrive in chunks, such as file splits, within which their positions are already consecutive.
Only the chunk sizes are summed, first within each file and then over one row per file (a list Spark
already holds for any scan). Each row's number is its position plus its chunk's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from stagelake.sources.scratch import materialize


def with_positions(lines: DataFrame) -> DataFrame:
    """Add ``position``, consecutive within each split, to lines read directly from a file scan.

    Positions are not comparable across scans, so compute them once and store what is needed.
    """
    return lines.withColumn("position", monotonically_increasing_id())


def with_line_numbers(
    lines: DataFrame, splits: DataFrame, file_keys: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Add ``line_no``, 1-based within each file, to any subset of a scan's lines.

    ``splits`` must have ``first_position`` and ``num_lines`` for every split of that scan.
    """
    keys = [*file_keys, "split_start"]
    file_window = Window.partitionBy(*file_keys).orderBy("split_start")
    offset = (
        _exclusive_running_sum(col("num_lines"), file_window)
        - col("first_position")
        + 1
    )
    return (
        lines.join(splits.select(*keys, offset.alias("_shift")), keys)
        .withColumn("line_no", col("position") + col("_shift"))
        .drop("_shift")
    )


def with_file_row_index(parquet_scan: DataFrame) -> DataFrame:
    """Add each row's Parquet file path and row index, as required by :func:`with_sequence`."""
    return parquet_scan.select(
        "*",
        col("_metadata.file_path").alias("_stored_file"),
        col("_metadata.row_index").alias("_stored_index"),
    )


def with_sequence(
    indexed_df: DataFrame,
    name: str,
    start: int = 1,
    step: int = 1,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Number stored rows ``start, start + step, ...`` without gaps.

    The input must come from :func:`with_file_row_index`, which makes the numbers deterministic across
    task retries. Rows are ordered by the non-null ``order_by`` columns, the first of which identifies
    the source file, and then by storage order. Rows with equal ``order_by`` values must be stored
    contiguously.
    """
    keys = [*order_by, "_stored_file"]
    chunks = indexed_df.groupBy(*keys).agg(
        F.min("_stored_index").alias("_first"), count("*").alias("_rows")
    )
    offsets = materialize(_compute_row_offsets(chunks, keys), "offsets")
    return (
        indexed_df.join(offsets, keys)
        .withColumn(name, (col("_stored_index") + col("_shift")) * step + start)
        .drop("_stored_file", "_stored_index", "_shift")
    )


def _compute_row_offsets(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the per-chunk offset that converts a file row index to a 0-based global row number."""
    row_count, file_key = col("_rows"), keys[0]
    offset = _exclusive_running_sum(row_count, Window.orderBy(file_key))
    if len(keys) > 1:
        files = (
            chunks.groupBy(file_key)
            .agg(F.sum(row_count).alias("_rows"))
            .select(file_key, offset.alias("_before"))
        )
        chunks = chunks.join(files, file_key)
        offset = col("_before") + _exclusive_running_sum(
            row_count, Window.partitionBy(file_key).orderBy(*keys)
        )
    return chunks.select(*keys, (offset - col("_first")).alias("_shift"))


def _exclusive_running_sum(size: Column, window: WindowSpec) -> Column:
    return (
        F.sum(size).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - size
    )
