"""Read input tables from a data directory containing one ``<table>.parquet`` per table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stagelake import schemas
from stagelake.operators.execution import run_concurrently, spread
from stagelake.sources.packed import unpack_stage
from stagelake.sources.scratch import scratch_path
from stagelake.sources.stage import Stage
from stagelake.sources.storage import literal_glob

TABLE_SCHEMAS = {
    "trips": schemas.TRIPS_SCHEMA,
    "trips_added": schemas.TRIPS_SCHEMA,
    "trips_flat": schemas.FLAT_TRIPS_SCHEMA,
    "stations": schemas.STATIONS_SCHEMA,
    "programs": schemas.PROGRAMS_SCHEMA,
    "entitlements": schemas.ENTITLEMENTS_SCHEMA,
    "stage_trips": schemas.PACKED_STAGE_SCHEMA,
    "stage_trips_flat": schemas.PACKED_STAGE_SCHEMA,
    "stage_weather": schemas.PACKED_STAGE_SCHEMA,
    "stage_logs": schemas.PACKED_STAGE_SCHEMA,
    "log_records": schemas.LOG_RECORDS_SCHEMA,
    "query_history": schemas.STATEMENT_HISTORY_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        literal_glob(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the packed weather stage as a document table: ``v`` (JSON text), file path and line number."""
    return spread(read_table(spark, data_dir, "stage_weather")).withColumnRenamed(
        "line_text", "v"
    )


def read_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log staging table, partitioned so that parsing uses all cores."""
    return spread(read_table(spark, data_dir, "log_records"))


def open_stage(spark: SparkSession, data_dir: str, name: str) -> Stage:
    """Unpack a packed stage into individual files in a scratch directory."""
    return unpack_stage(read_table(spark, data_dir, name), scratch_path(spark, name))


def open_stages(spark: SparkSession, data_dir: str, *names: str) -> list[Stage]:
    """Unpack multiple stages concurrently."""
    return run_concurrently(
        spark, *(partial(open_stage, spark, data_dir, name) for name in names)
    )
