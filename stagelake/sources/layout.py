"""Split files into raw records for parsing, handling line delimiters, headers and multiline values."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    is_valid_utf8,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from stagelake.operators.numbering import with_positions
from stagelake.operators.skew import with_exclusive_running_sum
from stagelake.sources.scratch import materialize
from stagelake.sources.shipping import ship_package

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
JSON_PIECE = rf"(?s)(?:{JSON_STRING}|[^ \t\r\n])++"
RUN_LENGTH = 16_384


@dataclass(frozen=True)
class RecordLayout:
    """Record boundary options. By default, each newline-terminated line is parsed independently."""

    line_end: str = "\n"
    header_lines: int = 0
    json_values: bool = False


def blank_header_lines(lines_df: DataFrame, header_lines: int) -> DataFrame:
    """Replace each file's header lines with empty strings, preserving line numbers without a shuffle.

    The input must come directly from a scan, so that each split's lines are contiguous and in order.
    """
    if not header_lines:
        return lines_df
    ship_package(lines_df.sparkSession)
    return lines_df.mapInArrow(
        partial(_blank_headers_in_batches, header_lines=header_lines),
        lines_df.schema.toNullable(),
    )


def json_values(lines_df: DataFrame) -> DataFrame:
    """Regroup lines into one row per top-level JSON value, regardless of the original line breaks.

    A JSON string cannot span lines, so each line can be split on whitespace independently. A running
    sum of bracket counts gives each fragment's nesting depth, and a new value starts at depth zero.
    Large files therefore remain splittable; only a single top-level value has to fit in a row.
    """
    order_columns = ["split_start", "run", "place"]
    flagged_df = lines_df.withColumn("is_utf8", is_valid_utf8("line_text"))
    fragments_df = flagged_df.select(
        "*", posexplode(regexp_extract_all("line_text", lit(JSON_PIECE), 0))
    )
    without_strings = regexp_replace("col", JSON_STRING, "")
    # Regex matching would mask invalid UTF-8, and concatenation could close an unterminated string.
    # Append a NUL character, which JSON forbids, so that these fragments still fail to parse.
    is_valid = col("is_utf8") & ~without_strings.contains('"')
    fragments_df = fragments_df.select(
        "file_path",
        "split_start",
        expr(f"position div {RUN_LENGTH}").alias("run"),
        struct("position", "pos").alias("place"),
        when(is_valid, col("col")).otherwise(concat("col", lit("\0"))).alias("piece"),
        (
            regexp_count(without_strings, lit(r"[\[{]"))
            - regexp_count(without_strings, lit(r"[\]}]"))
        ).alias("opened"),
    )
    depth_df = with_exclusive_running_sum(
        _materialize_fragments(fragments_df),
        "depth",
        "opened",
        ["file_path"],
        order_columns,
    )
    depth_df = _materialize_fragments(
        depth_df.withColumn("starts", (col("depth") <= 0).cast("int"))
    )
    value_no = col("earlier") + col("starts")
    return with_positions(
        with_exclusive_running_sum(
            depth_df, "earlier", "starts", ["file_path"], order_columns
        )
        .select(
            "file_path",
            value_no.alias("value_no"),
            struct("split_start", "place", "piece").alias("part"),
        )
        .withColumn("split_start", expr(f"value_no div {RUN_LENGTH}"))
        .repartition("file_path", "split_start")
        .groupBy("file_path", "split_start", "value_no")
        .agg(array_join(sort_array(collect_list("part")).piece, " ").alias("line_text"))
        .sortWithinPartitions("file_path", "value_no")
        .drop("value_no")
    )


def _materialize_fragments(fragments_df: DataFrame) -> DataFrame:
    """Materialize fragments with a merge hint so that the running sum's join does not broadcast them.

    They compress so well that Spark would underestimate their size. The running sum's window has
    already shuffled and sorted them as required for a sort-merge join.
    """
    return materialize(fragments_df, "pieces").hint("merge")


def _blank_headers_in_batches(
    batches: Iterator[pa.RecordBatch], header_lines: int
) -> Iterator[pa.RecordBatch]:
    current_file, remaining = None, 0
    for batch in batches:
        runs = pc.run_end_encode(
            pc.if_else(pc.equal(batch["split_start"], 0), batch["file_path"], None)
        )
        is_header = np.zeros(len(batch), bool)
        run_ends = runs.run_ends.to_pylist()
        for file_path, start, stop in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            if file_path != current_file:
                current_file = file_path
                remaining = header_lines if file_path else 0
            header_count = min(remaining, stop - start)
            is_header[start : start + header_count], remaining = (
                True,
                remaining - header_count,
            )
        column_index = batch.schema.get_field_index("line_text")
        yield batch.set_column(
            column_index, "line_text", pc.if_else(is_header, "", batch["line_text"])
        )
