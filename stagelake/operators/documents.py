"""Parse columns of JSON documents for path access, and flatten their arrays into rows."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode_outer,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import VariantType

from stagelake.functions.json_values import (
    WRAPPED_JSON_ROOT,
    Json,
    parse_json_array,
    has_valid_sentinel,
    parse_json_with_sentinel,
)
from stagelake.operators.execution import compute_once


def parse_json_column(df: DataFrame, column: str) -> tuple[DataFrame, Json, Column]:
    """Parse a JSON string column once. Return the DataFrame, a JSON accessor and a validity flag."""
    quoted_col = f"`{column}`"
    parsed_col = f"_parsed_{column}"
    return (
        compute_once(df, **{parsed_col: expr(parse_json_with_sentinel(quoted_col))}),
        Json(f"`{parsed_col}`", WRAPPED_JSON_ROOT),
        expr(has_valid_sentinel(f"`{parsed_col}`", quoted_col)),
    )


def parse_valid_documents(df: DataFrame, column: str) -> tuple[DataFrame, Json]:
    """Return the rows with a valid document in a variant or JSON string column, and a JSON accessor."""
    if is_variant_column(df, column):
        return df.filter(isnotnull(column)), Json(f"`{column}`")
    parsed_df, document, is_valid = parse_json_column(df, column)
    return parsed_df.filter(is_valid), document


def is_variant_column(df: DataFrame, column: str) -> bool:
    """Return whether the column is of ``VariantType``."""
    return isinstance(df.schema[column].dataType, VariantType)


def prefilter_json_text(df: DataFrame, column: str, *values: str | int) -> DataFrame:
    """Drop rows whose JSON string cannot contain any of the values, to avoid parsing them.

    False positives are possible, so the caller must still filter on the target path.
    """
    if is_variant_column(df, column):
        return df
    return df.filter(
        reduce(or_, (_may_contain_value(col(column), value) for value in values))
    )


def strip_outer_arrays(df: DataFrame, column: str) -> DataFrame:
    """Explode top-level JSON arrays into one row per element. Malformed arrays produce no rows.

    Other strings pass through, so they are parsed only once, by :func:`parse_valid_documents`.
    """
    elements = transform(
        expr(parse_json_array(f"`{column}`")), lambda item: to_json(item)
    )
    json_strings = when(col(column).rlike(r"^\s*\["), elements).otherwise(
        F.array(column)
    )
    return df.withColumn(column, explode(json_strings))


def flatten(df: DataFrame, array: Column, name: str) -> DataFrame:
    """Explode an array into the column ``name``, with each element's 0-based index in ``<name>_no``.

    Null and empty arrays produce no rows. Call again to flatten nested arrays.
    """
    index_col = f"{name}_no"
    # With plain posexplode, the optimizer adds a filter that evaluates the array two more times.
    exploded = df.select("*", posexplode_outer(array).alias(index_col, name))
    return exploded.filter(isnotnull(index_col)).withColumn(
        index_col, col(index_col).cast("bigint")
    )


def _may_contain_value(text: Column, value: str | int) -> Column:
    """Build a predicate that is false only if the JSON string contains no encoding of the value."""
    if isinstance(value, int):
        # Scientific notation may drop trailing zeros and put a decimal point in one half of the digits.
        digits = str(abs(value)).rstrip("0")
        middle = len(digits) // 2
        contains_either_half = text.contains(digits[: middle + 1]) | text.contains(
            digits[middle:]
        )
        return contains_either_half | text.contains("\\u")
    # Other strings may use short escape sequences, or represent a number, an array or an object.
    is_plain_text = (
        value[:1].isalpha() and value.isprintable() and not set(value) & set('"\\/')
    )
    if is_plain_text or value.isdecimal():
        return text.contains(value) | text.contains("\\u")
    return lit(True)
