"""File formats that parse text lines into typed records and report why a line was rejected.

Spark's CSV and JSON readers cannot distinguish a wrong field count from a cast failure, do not
support escapes outside quotes, and do not report which line failed. Files are therefore read as
lines and parsed with built-in expressions. ``parse`` keeps every line and adds:

* the format's record columns;
* ``outcome``: ``row`` for a record, ``bad`` for a rejected line, ``empty`` for a line without
  records;
* ``reason``, ``column_name`` and ``field_text``: error details for a rejected line.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    is_valid_utf8,
    isnull,
    lit,
    posexplode_outer,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from stagelake.functions.casts import sql_string, cast_text
from stagelake.operators.documents import parse_json_column
from stagelake.sources.layout import RecordLayout

ROW, BAD, EMPTY = "row", "bad", "empty"
ERROR_COLUMNS = ("reason", "column_name", "field_text")
# Metadata columns carried alongside the record columns during parsing and loading.
RESERVED_COLUMNS = {
    "file_path",
    "split_start",
    "position",
    "line_text",
    "load_no",
    "outcome",
    *ERROR_COLUMNS,
}


class FileFormat(Protocol):
    """File format interface used by loads, streams and scans."""

    @property
    def record_columns(self) -> list[str]:
        """The column names of a parsed record."""

    @property
    def layout(self) -> RecordLayout:
        """The layout used to split files into input lines for :meth:`parse`."""

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse ``line_text`` and add the record, outcome and error columns."""


def parse_valid_rows(lines_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return ``file_path`` and the parsed records, skipping invalid lines without rejecting their file."""
    parsed_df = file_format.parse(lines_df)
    return parsed_df.filter(col("outcome") == ROW).select(
        "file_path", *file_format.record_columns
    )


@dataclass(frozen=True)
class CsvFormat:
    """Delimited text whose fields map to a declared schema by position.

    A field that starts with the quote character is quoted, and embedded quotes are doubled. In
    unquoted fields the escape character makes the next character literal. A line is rejected as
    ``malformed`` if a quote or escape is unterminated or text follows a closing quote, and as
    ``unfit_value`` if a field cannot be cast to its column's type. Short lines are padded with nulls
    and extra fields are ignored, unless ``exact_field_count`` rejects them with reason ``field_count``.

    Lines end at ``record_delimiter``. The first ``skip_header`` lines of each file are treated as empty.
    """

    schema: StructType
    delimiter: str = ","
    quote: str = '"'
    escape: str = "\\"
    null_if: tuple[str, ...] = ("",)
    trim_space: bool = False
    exact_field_count: bool = False
    skip_header: int = 0
    record_delimiter: str = "\n"

    def __post_init__(self) -> None:
        special_chars = (self.delimiter, self.quote, self.escape)
        if (
            any(len(char) != 1 or char.isalnum() for char in special_chars)
            or len(set(special_chars)) != 3
        ):
            raise ValueError(
                "delimiter, quote and escape must be three different symbols"
            )
        if self.skip_header < 0 or not self.record_delimiter:
            raise ValueError(
                "skip_header cannot be negative, nor record_delimiter empty"
            )
        if conflicting_columns := RESERVED_COLUMNS.intersection(self.record_columns):
            raise ValueError(
                f"these column names are reserved: {', '.join(sorted(conflicting_columns))}"
            )

    @property
    def record_columns(self) -> list[str]:
        """The column names in the declared schema."""
        return self.schema.fieldNames()

    @property
    def layout(self) -> RecordLayout:
        """The layout with the configured record delimiter and header line count."""
        return RecordLayout(self.record_delimiter, self.skip_header)

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Split each line into fields, cast them, and report the first error in the line."""
        text_exprs = [self._text_sql(str(index)) for index in range(len(self.schema))]
        value_exprs, cast_failure_cases = [], []
        for index, (text_expr, field) in enumerate(zip(text_exprs, self.schema)):
            type_name = field.dataType.simpleString()
            has_value = self._is_given_sql(text_expr)
            value_exprs.append(
                f"if({has_value}, {cast_text(text_expr, type_name)}, NULL) AS `{field.name}`"
            )
            cast_failure_cases.append(
                f"WHEN `{field.name}` IS NULL AND {has_value} THEN {index}"
            )
        field_count_mismatch = (
            f"{self.exact_field_count} AND array_size(_fields) != {len(text_exprs)}"
        )
        reason_expr = f"""CASE WHEN line_text = '' THEN NULL
                          WHEN NOT is_valid_utf8(line_text) THEN 'invalid_utf8'
                          WHEN _fields IS NULL THEN 'malformed'
                          WHEN {field_count_mismatch} THEN 'field_count'
                          WHEN _unfit IS NOT NULL THEN 'unfit_value' END"""
        outcome_expr = f"""CASE WHEN line_text = '' THEN '{EMPTY}'
                           WHEN reason IS NULL THEN '{ROW}' ELSE '{BAD}' END"""
        column_names = ", ".join(map(sql_string, self.record_columns))
        # Inside a generator the casts are evaluated once, regardless of downstream filters. In a
        # projection they would also produce a generated method too large for the JVM to JIT-compile.
        record_expr = f"struct(_fields AS _fields, {', '.join(value_exprs)})"
        generator_expr = (
            f"inline(transform(array({self._fields_sql()}), _fields -> {record_expr}))"
        )
        return (
            lines_df.selectExpr("*", generator_expr)
            .selectExpr("*", f"CASE {' '.join(cast_failure_cases)} END AS _unfit")
            .selectExpr("*", f"{reason_expr} AS reason")
            .selectExpr(
                *(f"`{name}`" for name in (*lines_df.columns, *self.record_columns)),
                f"{outcome_expr} AS outcome",
                "reason",
                f"get(array({column_names}), _unfit) AS column_name",
                f"{self._text_sql('_unfit')} AS field_text",
            )
        )

    def render(self, df: DataFrame) -> DataFrame:
        """Serialize rows to lines that :meth:`parse` can read back.

        The round trip is lossy in three cases: line breaks in strings become spaces, and both empty
        strings and non-finite numbers are read back as null.
        """
        quote = sql_string(self.quote)
        null_marker = sql_string(self.null_if[0] if self.null_if else "")
        field_exprs = []
        for field in self.schema:
            column_ref = f"`{field.name}`"
            type_name = field.dataType.simpleString()
            text_expr = f"CAST({column_ref} AS STRING)"
            if type_name == "string":
                single_line_expr = (
                    f"replace(replace({column_ref}, '\\r', ' '), '\\n', ' ')"
                )
                text_expr = f"{quote} || replace({single_line_expr}, {quote}, {quote} || {quote}) || {quote}"
            elif type_name in ("double", "float"):
                text_expr = f"CASE WHEN abs({column_ref}) < double('Infinity') THEN {text_expr} END"
            field_exprs.append(f"coalesce({text_expr}, {null_marker})")
        return df.selectExpr(
            f"concat_ws({sql_string(self.delimiter)}, {', '.join(field_exprs)}) AS line_text"
        )

    def _fields_sql(self) -> str:
        """Build SQL that splits a line into unquoted, unescaped fields, or returns null if malformed.

        A single pass splits and validates the line. A sentinel field ``end`` is appended, and a
        malformed field consumes the rest of the line, so ``end`` is the last match only if the whole
        line is well formed.
        """
        d, q, e = (
            re.escape(char) for char in (self.delimiter, self.quote, self.escape)
        )
        field_pattern = f"{q}(?:[^{q}]++|{q}{q})*+{q}|(?!{q})(?:[^{d}{e}]++|{e}.)*+"
        field_or_remainder_pattern = sql_string(
            rf"(?s){d}(?:({field_pattern})(?={d}|\z)|.*)"
        )
        delimiter, quote, escape = map(
            sql_string, (self.delimiter, self.quote, self.escape)
        )
        line_with_sentinel = f"concat({delimiter}, line_text, {delimiter}, 'end')"
        unescape_expr = f"""
            CASE WHEN startswith(f, {quote})
                 THEN replace(substr(f, 2, length(f) - 2), {quote} || {quote}, {quote})
                 WHEN contains(f, {escape})
                 THEN regexp_replace(f, {sql_string(f"(?s){e}(.)")}, '$1')
                 ELSE f END"""
        return f"""
            CASE WHEN contains(line_text, {quote}) OR contains(line_text, {escape})
                 THEN transform(
                     array(regexp_extract_all({line_with_sentinel}, {field_or_remainder_pattern}, 1)),
                     raw -> CASE WHEN element_at(raw, -1) = 'end'
                         THEN transform(slice(raw, 1, array_size(raw) - 1), f -> {unescape_expr}) END)[0]
                 ELSE split(line_text, {sql_string(d)}) END"""

    def _text_sql(self, index_expr: str) -> str:
        return (
            f"trim(get(_fields, {index_expr}))"
            if self.trim_space
            else f"get(_fields, {index_expr})"
        )

    def _is_given_sql(self, text_expr: str) -> str:
        predicate = " AND ".join(
            f"{text_expr} != {sql_string(null_marker)}" for null_marker in self.null_if
        )
        return predicate or f"{text_expr} IS NOT NULL"


@dataclass(frozen=True)
class JsonFormat:
    """One strict JSON value per line, in valid UTF-8 and without duplicate keys.

    Each record is stored in ``column`` as a variant, which makes path queries on stored data fast,
    or as JSON text if ``as_text`` is set. With ``strip_outer_array``, a top-level array is exploded
    into one record per element, and ``element_no`` preserves their order. With ``multi_line``, a file
    is any sequence of whitespace-separated values, and each value is treated as one line.
    """

    column: str = "v"
    strip_outer_array: bool = False
    as_text: bool = False
    multi_line: bool = False

    @property
    def record_columns(self) -> list[str]:
        """A list containing only the document column name."""
        return [self.column]

    @property
    def layout(self) -> RecordLayout:
        """The layout that splits by line, or by top-level JSON value if ``multi_line`` is set."""
        return RecordLayout(json_values=self.multi_line)

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Validate each line and parse it into records."""
        parsed_df, document, is_valid = parse_json_column(lines_df, "line_text")
        record = col("line_text") if self.as_text else document.variant()
        is_empty = col("line_text") == ""
        passthrough_columns = lines_df.columns
        if self.strip_outer_array:
            parsed_df = parsed_df.withColumn(
                "_elements", when(is_valid, document.elements())
            )
            parsed_df = parsed_df.withColumns(
                {
                    "_is_valid": is_valid,
                    "_holds_nothing": is_empty | (array_size("_elements") == 0),
                    "_whole": when(isnull("_elements"), record),
                    # Avoid copying a large array's text to every exploded row.
                    "line_text": when(isnull("_elements"), col("line_text")),
                }
            )
            parsed_df = parsed_df.select(
                "*", posexplode_outer("_elements").alias("element_no", "_item")
            )
            element = to_json("_item") if self.as_text else col("_item")
            record = coalesce(col("_whole"), element)
            is_valid = col("_is_valid")
            is_empty = col("_holds_nothing")
            passthrough_columns = [*passthrough_columns, "element_no"]
        outcome = when(is_empty, EMPTY).when(is_valid, ROW).otherwise(BAD)
        reason = when(is_valid_utf8("line_text"), "invalid_json").otherwise(
            "invalid_utf8"
        )
        null_string = lit(None).cast("string")
        return parsed_df.select(
            *passthrough_columns,
            when(is_valid, record).alias(self.column),
            outcome.alias("outcome"),
            when(outcome == BAD, reason).alias("reason"),
            null_string.alias("column_name"),
            null_string.alias("field_text"),
        )
