"""Scratch databases for queries that write tables. They last until the process exits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stagelake.operators.execution import run_concurrently
from stagelake.sources.datasets import read_table
from stagelake.sources.scratch import scratch_path
from stagelake.tables.database import Database, Table, TableState


def create_scratch_database(spark: SparkSession, name: str = "") -> Database:
    """Create an empty scratch database."""
    return Database(spark, scratch_path(spark, name or "database"), name)


def create_scratch_table(df: DataFrame, name: str) -> Table:
    """Write a DataFrame as the only table in a new scratch database."""
    table = create_scratch_database(df.sparkSession).table(name)
    table.replace(df)
    return table


def create_working_copy(
    spark: SparkSession, data_dir: str, *table_names: str, name: str = ""
) -> Database:
    """Copy input tables into a new scratch database so that statements can modify them."""
    database = create_scratch_database(spark, name)

    def copy_table(table_name: str) -> TableState:
        df = read_table(spark, data_dir, table_name)
        return TableState.empty(df.schema).with_folders(
            [database.table(table_name).store(df)]
        )

    states = run_concurrently(
        spark, *(partial(copy_table, table_name) for table_name in table_names)
    )
    database.commit(
        f"create tables {', '.join(table_names)}", dict(zip(table_names, states))
    )
    return database
