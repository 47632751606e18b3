"""Helpers for building test inputs and comparing results with each other and with DuckDB."""

from __future__ import annotations

import gzip
import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagelake.sources.datasets import TABLE_SCHEMAS
from stagelake.sources.stage import Stage

# These columns hold JSON strings, which are compared by parsed value to ignore formatting.
JSON_COLUMNS = ("v", "log_json")
DUCKDB_TYPES = {"string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}

at = datetime.fromisoformat


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def collect_row_counts(result: DataFrame | Iterable, *columns: str) -> Counter:
    """Count occurrences of each row, optionally selecting DataFrame columns first."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).collect()
    return Counter(map(tuple, result))


def write_stage(
    spark: SparkSession, root: Path, files: Mapping[str, list[str] | bytes]
) -> Stage:
    """Write files, given as lines or bytes, to a directory and return it as a stage."""
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        if not isinstance(content, bytes):
            content = "".join(f"{line}\n" for line in content).encode()
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return Stage(spark, str(root))


def run_sql(sql: str, dataset_dir: str) -> tuple[dict[str, str], list[tuple]]:
    """Run a DuckDB query on a dataset directory and return the column types and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{dataset_dir}/{name}.parquet'")
        relation = connection.sql(sql)
        return (
            dict(zip(relation.columns, map(str, relation.types))),
            relation.fetchall(),
        )


def assert_matches_sql(
    result: DataFrame, sql: str, dataset_dir: str, ignored_columns: Iterable[str] = ()
) -> None:
    """Assert that the schema and rows match DuckDB, ignoring columns that SQL cannot reproduce."""
    types, expected = run_sql(sql, dataset_dir)
    result = result.drop(*ignored_columns)
    assert [(n, DUCKDB_TYPES.get(t, t.upper())) for n, t in result.dtypes] == list(
        types.items()
    )
    is_json = [name in JSON_COLUMNS for name in types]
    assert_same_rows(
        *(
            _normalize_json_columns(rows, is_json)
            for rows in (result.collect(), expected)
        )
    )


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that rows are equal, ignoring order and floating-point rounding errors."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _normalize_json_columns(rows: Iterable, is_json: list[bool]) -> Iterable:
    if not any(is_json):
        return rows
    return [
        [
            (
                json.dumps(json.loads(value, parse_int=float), sort_keys=True)
                if normalize
                else value
            )
            for value, normalize in zip(row, is_json)
        ]
        for row in rows
    ]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
