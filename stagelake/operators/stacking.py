"""Union similar DataFrames, with leading label columns that identify each row's source."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def prepend_literal_columns(df: DataFrame, **labels: str | int | bool) -> DataFrame:
    """Prepend literal columns to a DataFrame. Integers are cast to ``bigint``."""
    literal_cols = [
        (lit(value).cast("bigint") if type(value) is int else lit(value)).alias(name)
        for name, value in labels.items()
    ]
    return df.select(*literal_cols, "*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
