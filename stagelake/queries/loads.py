"""Run load jobs and end-to-end pipelines on the staged files in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_json

from stagelake.functions.json_values import Json
from stagelake.functions.times import hour_start, to_instant
from stagelake.jobs import loads, reporting
from stagelake.jobs.log_tables import summarize_staged_logs
from stagelake.jobs.promotion import promote_weather
from stagelake.operators.stacking import prepend_literal_columns, union_by_name
from stagelake.plans import logs, weather
from stagelake.plans.trips import count_cross_file_duplicates, ride_distance_km
from stagelake.queries.trips import STAR_TABLES
from stagelake.queries.workspace import create_scratch_database, create_working_copy
from stagelake.schemas import BIGINT, DOUBLE, WALL_CLOCK, columns
from stagelake.sources.datasets import open_stage, open_stages, read_tables
from stagelake.tables.database import Table
from stagelake.tables.loading import OnError, copy_into, loaded_files, quarantine

# Path prefix of the latest year, which is loaded before backfilling earlier years.
LATEST_YEAR = "2019/"


def trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the trip stage and return the loaded rows."""
    load_result = loads.load_trips(
        open_stage(spark, data_dir, "stage_trips"), create_scratch_database(spark)
    )
    return load_result.table.read().drop("load_no")


def resent_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip stage and count cross-file duplicate rides per file."""
    return count_cross_file_duplicates(trips_load(spark, data_dir))


def trip_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined trip lines with their source location and rejection reason."""
    load_result = loads.load_trips(
        open_stage(spark, data_dir, "stage_trips"), create_scratch_database(spark)
    )
    return quarantine(load_result.table).drop("load_no")


def flat_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged flat trips into their typed table and return it."""
    stage = open_stage(spark, data_dir, "stage_trips_flat")
    return loads.load_flat_trips(stage, create_scratch_database(spark)).table.read()


def ride_distances_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bike IDs from the flat trip files, deriving start hour and distance during the load."""
    schema = columns(bikeid=BIGINT, start_hour=WALL_CLOCK, distance_km=DOUBLE)
    load_result = copy_into(
        create_scratch_database(spark).table("ride_distances").declare(schema),
        open_stage(spark, data_dir, "stage_trips_flat"),
        loads.FLAT_TRIP_FILE_FORMAT,
        on_error=OnError.CONTINUE,
        computed={
            "start_hour": hour_start(col("starttime")),
            "distance_km": ride_distance_km(),
        },
    )
    return load_result.table.read()


def flat_trips_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat trips twice, truncate, reload, and return metrics for each step."""
    stage = open_stage(spark, data_dir, "stage_trips_flat")
    database = create_scratch_database(spark)
    table = database.table("trips_flat")
    summaries = []
    for step, action in enumerate(("load", "load", "truncate", "load"), start=1):
        if action == "load":
            files = loads.load_flat_trips(stage, database).files()
        else:
            table.truncate()
            files = loaded_files(table)
        summaries.append(
            prepend_literal_columns(
                _summarize_load_step(files, table.read()), step=step, action=action
            )
        )
    return union_by_name(summaries)


def reloaded_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, truncate and reload the weather table, then return its load history."""
    stage = open_stage(spark, data_dir, "stage_weather")
    database = create_scratch_database(spark)
    loads.load_weather(stage, database).table.truncate()
    return loaded_files(loads.load_weather(stage, database).table)


def trips_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest year, then the full stage twice; return rows with their source file and load number."""
    return _load_incrementally(spark, data_dir).read()


def trip_load_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load history after three overlapping trip loads, with one row per file."""
    return loaded_files(_load_incrementally(spark, data_dir))


def clean_trip_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip stage, skipping files with invalid lines, and return the loaded rows."""
    stage = open_stage(spark, data_dir, "stage_trips")
    load_result = loads.load_trips(
        stage, create_scratch_database(spark), on_error=OnError.SKIP_FILE
    )
    return load_result.table.read().drop("load_no")


def trips_load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each top-level trip folder atomically and return a summary per folder."""
    stage = open_stage(spark, data_dir, "stage_trips")
    return loads.load_trips_by_folder(stage, create_scratch_database(spark))


def weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather stage and return the documents with their source file, local time and city ID."""
    stage = open_stage(spark, data_dir, "stage_weather")
    documents = loads.load_weather(stage, create_scratch_database(spark)).table.read()
    city_id = Json("v").integer("city.id").alias("city_id")
    return documents.select("file_path", to_json("v").alias("v"), "t", city_id)


def loaded_weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather stage and extract typed observations from the stored documents."""
    stage = open_stage(spark, data_dir, "stage_weather")
    return weather.observations(
        loads.load_weather(stage, create_scratch_database(spark)).table.read()
    )


def log_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log files with no invalid lines into a new staging table, adding IDs and a load timestamp."""
    load_result = loads.load_logs(
        open_stage(spark, data_dir, "stage_logs"), create_scratch_database(spark)
    )
    load_ts = to_instant(col("dts_json")).alias("dts_json")
    return logs.with_record_metadata(load_result.table.read()).select(
        "id_json", "log_json", load_ts, "file_path", "record_kind", "req"
    )


def log_staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged logs to a copy of the existing staging table, continuing its ID sequence."""
    database = create_working_copy(spark, data_dir, "log_records")
    max_existing_id = (
        database.read("log_records").agg(coalesce(F.max("id_json"), lit(0))).scalar()
    )
    load_result = loads.load_logs(open_stage(spark, data_dir, "stage_logs"), database)
    return logs.with_record_metadata(load_result.table.read()).select(
        "id_json",
        (col("id_json") > max_existing_id).alias("is_new"),
        "ts",
        "req",
        "record_kind",
    )


def trips_stage_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged trips, latest year first, and build the hourly report from the star schema."""
    stage = open_stage(spark, data_dir, "stage_trips")
    stations, programs = read_tables(spark, data_dir, "stations", "programs")
    database = create_scratch_database(spark, "loaded")
    return reporting.report_hourly_trips(
        stage, database, stations, programs, LATEST_YEAR
    )


def flat_stage_to_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged flat trips and weather, then count rides per weather condition."""
    stages = open_stages(spark, data_dir, "stage_trips_flat", "stage_weather")
    databases = create_scratch_database(spark, "rides"), create_scratch_database(
        spark, "climate"
    )
    return reporting.report_conditions(*stages, *databases)


def log_stage_to_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged logs into staging and fact tables, then materialize the session summary."""
    return summarize_staged_logs(
        open_stage(spark, data_dir, "stage_logs"), create_scratch_database(spark)
    )


def weather_dev_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the staged weather to production through a dev clone and return row counts after each phase."""
    prod = create_working_copy(spark, data_dir, *STAR_TABLES, name="prod")
    return promote_weather(open_stage(spark, data_dir, "stage_weather"), prod)


def _load_incrementally(spark: SparkSession, data_dir: str) -> Table:
    stage = open_stage(spark, data_dir, "stage_trips")
    database = create_scratch_database(spark)
    for prefix in (LATEST_YEAR, "", ""):
        loads.load_trips(stage, database, prefix)
    return loads.get_or_create_trips_table(database)


def _summarize_load_step(files: DataFrame, rows: DataFrame) -> DataFrame:
    df = union_by_name(
        [
            files.select("rows_loaded"),
            prepend_literal_columns(rows.select("starttime"), is_row=True),
        ]
    )
    return df.selectExpr(
        "count(rows_loaded) AS files_loaded",
        "coalesce(sum(rows_loaded), 0) AS rows_loaded",
        "count(is_row) AS table_rows",
        "min(starttime) AS first_start",
        "max(starttime) AS last_start",
    )
