"""Export tables to a stage as gzip files that this package's loaders can read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from stagelake.operators.documents import parse_json_column
from stagelake.operators.execution import spread
from stagelake.sources.formats import CsvFormat
from stagelake.sources.outlet import PublishTarget
from stagelake.sources.stage import Stage
from stagelake.sources.storage import INTERNAL_PREFIX, Folder

# Gzip files are not splittable, so limit their size.
LINES_PER_FILE = 1_000_000
QUARANTINE_FOLDER = f"{INTERNAL_PREFIX}_set_aside/rows"
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def export_csv(
    df: DataFrame, location: str, csv_format: CsvFormat | None = None
) -> Stage:
    """Write a DataFrame to a stage as headerless CSV, replacing any previous export."""
    lines_df = (csv_format or CsvFormat(df.schema)).render(spread(df))
    PublishTarget(df.sparkSession, location).publish(
        lambda output_dir: _write_lines(lines_df.write, output_dir),
        rename=lambda name: name.replace(".txt.", ".csv."),
    )
    return Stage(df.sparkSession, location)


def export_json(df: DataFrame, location: str, document_column: str) -> Stage:
    """Write one JSON object per row to a stage's ``records`` directory, replacing any previous export.

    The JSON text in ``document_column`` is embedded as a nested value, not encoded as a string. Rows
    with invalid JSON are quarantined instead of exported; see :func:`read_quarantined_rows`.
    """
    spark = df.sparkSession
    parsed_df, _, is_valid = parse_json_column(spread(df), document_column)
    other_columns = [name for name in df.columns if name != document_column]
    # Substitute the document for the placeholder in the trailing ``0}``. Line breaks are safe to
    # replace because valid JSON only allows them between tokens.
    template = to_json(
        struct(*other_columns, lit(0).alias(document_column)),
        MICROSECOND_TIMESTAMP_OPTIONS,
    )
    nested_json = concat(
        left(template, length(template) - 2),
        regexp_replace(document_column, r"[\r\n]", " "),
        lit("}"),
    )
    quarantine_json = to_json(struct(*df.columns), MICROSECOND_TIMESTAMP_OPTIONS)
    lines_df = parsed_df.select(
        when(is_valid, nested_json).otherwise(quarantine_json), is_valid.alias("valid")
    )

    def write_release(release_dir: str) -> None:
        _write_lines(
            lines_df.toDF("line_text", "valid").write.partitionBy("valid"), release_dir
        )
        folder = Folder(spark, release_dir)
        folder.make_folder(QUARANTINE_FOLDER)
        if folder.exists("valid=false"):
            folder.rename("valid=false", f"{QUARANTINE_FOLDER}/invalid_json")

    PublishTarget(spark, location).publish(
        write_release, rename=lambda name: name.replace("valid=true", "records")
    )
    return Stage(spark, location)


def read_quarantined_rows(stage: Stage) -> DataFrame:
    """Read the rows quarantined by :func:`export_json` as JSON objects in ``line_text``."""
    return (
        Stage(stage.spark, f"{stage.location}/{QUARANTINE_FOLDER}")
        .lines()
        .select("line_text")
    )


def _write_lines(writer: DataFrameWriter, output_dir: str) -> None:
    writer.option("maxRecordsPerFile", LINES_PER_FILE).text(
        output_dir, compression="gzip", lineSep="\n"
    )
