"""Export flat trips and the log staging table to stages, and read exports back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from stagelake.jobs.loads import FLAT_TRIP_FILE_FORMAT
from stagelake.operators.documents import parse_valid_documents
from stagelake.schemas import LOG_RECORDS_SCHEMA
from stagelake.sources.exports import export_csv, export_json
from stagelake.sources.stage import Stage


def export_flat_trips(flat_trips: DataFrame, location: str) -> Stage:
    """Write flat trips as gzip CSV files in the format their loader expects."""
    return export_csv(flat_trips, location, FLAT_TRIP_FILE_FORMAT)


def export_log_records(records: DataFrame, location: str) -> Stage:
    """Write a log staging table as gzip JSON files, quarantining rows with invalid JSON."""
    return export_json(
        records.select(*LOG_RECORDS_SCHEMA.fieldNames()), location, "log_json"
    )


def read_log_export(export_stage: Stage) -> DataFrame:
    """Read exported staging rows, adding each record's kind and job count."""
    lines_df, document = parse_valid_documents(export_stage.lines(), "line_text")
    # log_json is the last field on each line, so its raw text can be extracted without reserializing it.
    record_text = regexp_extract("line_text", r'(?s)^.*?"log_json":(.*)\}\z', 1)
    return lines_df.select(
        document.integer("id_json").alias("id_json"),
        document.time("dts_json").alias("dts_json"),
        record_text.alias("log_json"),
        document.text("log_json.k").alias("record_kind"),
        document.length("log_json.v.jobs").alias("num_jobs"),
    )
