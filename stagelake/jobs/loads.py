"""Load trips, weather and logs from their stages, and dry-run those loads."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import StructType

from stagelake import schemas
from stagelake.functions.json_values import Json
from stagelake.functions.times import utc_now
from stagelake.operators.execution import run_concurrently
from stagelake.operators.stacking import prepend_literal_columns, union_by_name
from stagelake.plans.weather import local_time
from stagelake.sources.formats import CsvFormat, JsonFormat
from stagelake.sources.journal import ReleaseStore
from stagelake.sources.stage import Stage
from stagelake.sources.storage import read_parquet
from stagelake.sources.validation import validate
from stagelake.tables.database import Database, Table
from stagelake.tables.loading import (
    Load,
    OnError,
    copy_into,
    loaded_files,
    top_level_folder,
)
from stagelake.tables.reloading import sync_into

TRIP_FILE_FORMAT = CsvFormat(schemas.TRIPS_SCHEMA)
FLAT_TRIP_FILE_FORMAT = CsvFormat(schemas.FLAT_TRIPS_SCHEMA)
WEATHER_FILE_FORMAT = JsonFormat("v")
LOG_FILE_FORMAT = JsonFormat("log_json", strip_outer_array=True, as_text=True)


def get_or_create_trips_table(database: Database) -> Table:
    """Return ``trips``, creating it if needed with the ten trip columns plus file and load lineage."""
    return database.table("trips").declare(schemas.with_lineage(schemas.TRIPS_SCHEMA))


def load_trips(
    stage: Stage,
    database: Database,
    prefix: str = "",
    on_error: OnError = OnError.CONTINUE,
    skip_header: int = 0,
    record_delimiter: str = "\n",
) -> Load:
    """Load new CSV files of star-schema trips into the ``trips`` table."""
    file_format = replace(
        TRIP_FILE_FORMAT, skip_header=skip_header, record_delimiter=record_delimiter
    )
    return copy_into(
        get_or_create_trips_table(database),
        stage,
        file_format,
        prefix=prefix,
        on_error=on_error,
    )


def sync_trips(stage: Stage, database: Database) -> Load:
    """Load new trip files and reload corrected ones, replacing their rows and rejected lines."""
    return sync_into(
        get_or_create_trips_table(database),
        stage,
        TRIP_FILE_FORMAT,
        on_error=OnError.CONTINUE,
    )


def load_flat_trips(
    stage: Stage,
    database: Database,
    prefix: str = "",
    on_error: OnError = OnError.CONTINUE,
) -> Load:
    """Load new CSV files of trips with denormalized station details into ``trips_flat``."""
    table = database.table("trips_flat").declare(schemas.FLAT_TRIPS_SCHEMA)
    return copy_into(
        table, stage, FLAT_TRIP_FILE_FORMAT, prefix=prefix, on_error=on_error
    )


def load_weather(
    stage: Stage,
    database: Database,
    prefix: str = "",
    on_error: OnError = OnError.CONTINUE,
) -> Load:
    """Load new JSON files into ``weather``, storing each full document with its US Eastern timestamp."""
    table = database.table("weather").declare(schemas.WEATHER_SCHEMA)
    computed_columns = {"t": local_time(Json("v"))}
    return copy_into(
        table,
        stage,
        WEATHER_FILE_FORMAT,
        prefix=prefix,
        on_error=on_error,
        computed=computed_columns,
    )


def load_logs(
    stage: Stage, database: Database, prefix: str = "", multi_line: bool = False
) -> Load:
    """Load new log files into ``log_records`` with IDs and a load timestamp, skipping files with bad lines."""
    schema = StructType(
        [*schemas.LOG_RECORDS_SCHEMA, schemas.LINEAGE_SCHEMA["file_path"]]
    )
    return copy_into(
        database.table("log_records").declare(schema),
        stage,
        replace(LOG_FILE_FORMAT, multi_line=multi_line),
        prefix=prefix,
        on_error=OnError.SKIP_FILE,
        computed={"dts_json": utc_now()},
        sequence="id_json",
    )


def load_trips_by_folder(stage: Stage, database: Database) -> DataFrame:
    """Load each top-level folder of trip files atomically and return a per-folder report.

    Any bad line fails its entire folder. Folders share one pass over the stage but succeed or fail
    independently. Files in a failed folder are not marked as loaded, so the next run retries them.
    """
    load = load_trips(stage, database, on_error=OnError.FAIL_FOLDER)
    files_df = _with_stored_row_counts(load.files(), load.rows())
    return files_df.groupBy(
        top_level_folder(col("file_path")).alias("folder"), "status"
    ).agg(
        count("*").alias("num_files"),
        count_if(col("bad_lines") > 0).alias("bad_files"),
        F.sum("bad_lines").alias("bad_lines"),
        F.sum("rows_loaded").alias("rows_loaded"),
    )


def reconcile_trip_files(database: Database) -> DataFrame:
    """Report each loaded file's actual row count in ``trips``, along with its bad and empty line counts."""
    table = get_or_create_trips_table(database)
    files_df = _with_stored_row_counts(
        loaded_files(table).filter(col("status") != "failed"), table.read()
    )
    return files_df.select(
        "file_path",
        "rows_loaded",
        "bad_lines",
        "empty_lines",
        "first_start",
        "last_start",
    )


def validate_trip_stages(
    trips_stage: Stage, flat_trips_stage: Stage, report: str
) -> DataFrame:
    """Dry-run both CSV loads and write every line that would be rejected to a report folder."""
    spark = trips_stage.spark
    results = run_concurrently(
        spark,
        partial(validate, trips_stage, TRIP_FILE_FORMAT),
        partial(validate, flat_trips_stage, FLAT_TRIP_FILE_FORMAT),
    )
    rejects_df = union_by_name(
        prepend_literal_columns(result.rejects, stage_name=name)
        for name, result in zip(("stage_trips", "stage_trips_flat"), results)
    )
    folder = ReleaseStore(spark, report).publish(rejects_df.write.parquet)
    return read_parquet(spark, rejects_df.schema, [folder])


def validate_log_files(stage: Stage, prefix: str = "") -> DataFrame:
    """Report whether each log file would be loaded or skipped, with its first bad line and record count."""
    status = when(col("bad_lines") > 0, "skip").otherwise("load").alias("status")
    return validate(stage, LOG_FILE_FORMAT, prefix).files.select(
        "file_path", status, "num_lines", "bad_lines", "first_bad_line", "num_records"
    )


def _with_stored_row_counts(files_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Compute per-file row counts and start time ranges from the table instead of trusting load metadata."""
    file_stats_df = trips_df.groupBy("file_path").agg(
        count("*").alias("rows_loaded"),
        F.min("starttime").alias("first_start"),
        F.max("starttime").alias("last_start"),
    )
    return (
        files_df.drop("rows_loaded")
        .join(file_stats_df, "file_path", "left")
        .fillna(0, ["rows_loaded"])
    )
