"""Query staged files without loading them, and export tables as staged files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stagelake.functions.json_values import Json
from stagelake.jobs import exports, loads
from stagelake.jobs.views import publish_staged_logs
from stagelake.operators.stacking import prepend_literal_columns, union_by_name
from stagelake.plans import logs, weather
from stagelake.queries.workspace import create_scratch_database
from stagelake.sources.datasets import open_stage, open_stages, read_table
from stagelake.sources.exports import export_csv
from stagelake.sources.formats import JsonFormat
from stagelake.sources.scratch import scratch_path
from stagelake.tables.loading import OnError

STAGE_NAMES = ("stage_trips", "stage_trips_flat", "stage_weather", "stage_logs")


def stage_list(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """List the files in every stage, with their line counts and sizes."""
    stages = open_stages(spark, data_dir, *STAGE_NAMES)
    return union_by_name(
        prepend_literal_columns(stage.inventory(prefix), stage_name=name)
        for name, stage in zip(STAGE_NAMES, stages)
    )


def staged_trips(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Read staged trip files as typed rows with their file paths, optionally filtered by prefix."""
    return open_stage(spark, data_dir, "stage_trips").scan(
        loads.TRIP_FILE_FORMAT, prefix
    )


def staged_flat_trips(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """Read staged flat trip files as typed rows, handling quoted and escaped fields."""
    return open_stage(spark, data_dir, "stage_trips_flat").scan(
        loads.FLAT_TRIP_FILE_FORMAT, prefix
    )


def staged_weather(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Extract the city ID and UTC timestamp from each staged weather document."""
    documents = open_stage(spark, data_dir, "stage_weather").scan(
        loads.WEATHER_FILE_FORMAT, prefix
    )
    city_id = Json("v").integer("city.id")
    timestamp = Json("v").time("time")
    return documents.select(
        "file_path", city_id.alias("city_id"), timestamp.alias("time")
    )


def staged_record_kinds(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """Count staged log records by file and kind, treating each outer array element as a record."""
    log_format = JsonFormat("record", strip_outer_array=True)
    records = open_stage(spark, data_dir, "stage_logs").scan(log_format, prefix)
    kind = Json("record").text("k").alias("record_kind")
    return records.groupBy("file_path", kind).agg(count("*").alias("num_records"))


def weather_stage_scan(
    spark: SparkSession, data_dir: str, prefix: str = "2019/"
) -> DataFrame:
    """Summarize each staged weather file under ``prefix``."""
    return weather.summarize_staged_files(
        open_stage(spark, data_dir, "stage_weather").lines(prefix)
    )


def log_first_job(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Return one typed row per staged batch record, with the owner columns of its first job."""
    lines = open_stage(spark, data_dir, "stage_logs").lines(prefix)
    return logs.extract_first_jobs(logs.parse_staged_records(lines))


def log_queries(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Return one row per compiled query of every job in the staged log files."""
    lines = open_stage(spark, data_dir, "stage_logs").lines(prefix)
    return logs.extract_compiled_queries(logs.parse_staged_records(lines))


def log_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged ``.json`` log files as the table ``staged_logs``, leaving them in place."""
    return publish_staged_logs(open_stage(spark, data_dir, "stage_logs"))


def staged_log_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines by date and severity with a SQL query on ``staged_logs``."""
    log_external_table(spark, data_dir)
    return spark.sql(
        "SELECT log_date, sev, count(*) AS num_lines FROM staged_logs GROUP BY ALL"
    )


def csv_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line the two CSV loads would reject, with the rejection reason."""
    stages = open_stages(spark, data_dir, "stage_trips", "stage_trips_flat")
    return loads.validate_trip_stages(
        *stages, report=scratch_path(spark, "rejected-lines")
    )


def log_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which log files a load would skip and how many records would be dropped."""
    return loads.validate_log_files(open_stage(spark, data_dir, "stage_logs"))


def trips_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star-schema trips as gzip CSV files and read them back."""
    stage = export_csv(
        read_table(spark, data_dir, "trips"), scratch_path(spark, "trip-export")
    )
    return stage.scan(loads.TRIP_FILE_FORMAT).drop("file_path")


def flat_trips_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flat trips as gzip CSV files and reload them, aborting on any invalid line."""
    flat_trips = read_table(spark, data_dir, "trips_flat")
    stage = exports.export_flat_trips(
        flat_trips, scratch_path(spark, "flat-trip-export")
    )
    load_result = loads.load_flat_trips(
        stage, create_scratch_database(spark), on_error=OnError.ABORT
    )
    return load_result.table.read()


def log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log staging table as gzip JSON files and read them back."""
    records = read_table(spark, data_dir, "log_records")
    stage = exports.export_log_records(records, scratch_path(spark, "log-export"))
    return exports.read_log_export(stage)
