"""Run NumPy and Arrow functions on size-bounded batches in Spark tasks.

Each function returns its rows as a dictionary of columns, which is cast to the declared schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagelake.sources.shipping import ship_package

Columns = dict[str, Any]

SLICE_BYTES = 8 << 20


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into slices of similar byte size, at most ``max_bytes`` plus one value."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    if not len(end_offsets):
        return
    target_offsets = np.linspace(0, end_offsets[-1], end_offsets[-1] // max_bytes + 2)[
        1:-1
    ]
    boundaries = np.unique(
        [0, *np.searchsorted(end_offsets, target_offsets), len(end_offsets)]
    ).tolist()
    yield from map(slice, boundaries, boundaries[1:])


def map_stream(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply a function to each partition's iterator of record batches."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    sized_by: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to batch slices containing up to roughly ``max_bytes`` of the ``sized_by`` column."""
    return map_stream(
        df,
        lambda batches: (
            func(batch[row_slice])
            for batch in batches
            for row_slice in slice_by_bytes(batch[sized_by], max_bytes)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply a function to each group. The caller must ensure group sizes are bounded."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply a function to each pair of groups."""
    arrow_schema = _prepare_arrow_schema(left.sparkSession, schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: pa.table(
            func(left_group, right_group), arrow_schema
        ),
        schema,
    )


def _prepare_arrow_schema(spark: SparkSession, schema: str | StructType) -> pa.Schema:
    ship_package(spark)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
