"""Dry-run validation: find what a load would reject, without loading rows or marking files as loaded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    make_valid_utf8,
    struct,
    when,
)

from stagelake.operators.numbering import with_line_numbers
from stagelake.sources.formats import BAD, ERROR_COLUMNS, ROW, FileFormat
from stagelake.sources.scratch import materialize
from stagelake.sources.stage import Stage


@dataclass(frozen=True)
class ValidationResult:
    """The result of a dry run: ``files`` has one row per file, and ``rejects`` one row per invalid line."""

    files: DataFrame
    rejects: DataFrame


def validate(
    stage: Stage, file_format: FileFormat, prefix: str = ""
) -> ValidationResult:
    """Validate staged files in a single pass, retaining invalid lines and only counting the rest."""
    parsed_df = file_format.parse(stage.lines(prefix, layout=file_format.layout))
    line_text = make_valid_utf8("line_text").alias("line_text")
    reject = when(col("outcome") == BAD, struct("position", *ERROR_COLUMNS, line_text))
    summary_df = materialize(
        parsed_df.groupBy("file_path", "split_start", reject.alias("reject")).agg(
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
            count_if(col("outcome") == ROW).alias("num_records"),
        ),
        "validation",
    )
    splits_df = summary_df.groupBy("file_path", "split_start").agg(
        F.min("first_position").alias("first_position"),
        (F.max("last_position") - F.min("first_position") + 1).alias("num_lines"),
        F.sum("num_records").alias("num_records"),
    )
    invalid_lines_df = summary_df.filter(isnotnull("reject")).select(
        "file_path", "split_start", "reject.*"
    )
    rejects_df = with_line_numbers(invalid_lines_df, splits_df).select(
        "file_path", "line_no", *ERROR_COLUMNS, "line_text"
    )
    reject_stats_df = rejects_df.groupBy("file_path").agg(
        count("*").alias("bad_lines"), F.min("line_no").alias("first_bad_line")
    )
    files_df = (
        splits_df.groupBy("file_path")
        .agg(
            F.sum("num_lines").alias("num_lines"),
            F.sum("num_records").alias("num_records"),
        )
        .join(reject_stats_df, "file_path", "left")
        .fillna(0, ["bad_lines"])
        .select("file_path", "num_lines", "bad_lines", "first_bad_line", "num_records")
    )
    return ValidationResult(files_df, rejects_df)
