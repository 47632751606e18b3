"""Strict JSON parsing and typed path access for variant values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, expr

from stagelake.functions.casts import (
    INTEGER_PATTERN,
    ISO_TIME_PATTERN,
    NUMBER_PATTERN,
    regex_extract_full_match,
    regex_full_match,
    sql_string,
)

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
FIRST_EPOCH_SECOND = -62_135_596_800
LAST_EPOCH_SECOND = 253_402_300_799


@dataclass(frozen=True)
class Json:
    """Typed accessor for the JSON value at ``root`` in the variant SQL expression ``source``.

    Paths look like ``city.coord.lat`` or ``v.jobs[0].query-id``; an empty path selects the value
    itself. Missing paths, JSON nulls and values incompatible with the requested type return null.
    """

    source: str
    root: str = "$"

    def variant(self, path: str = "") -> Column:
        """Extract the value as a variant, preserving JSON null as a variant null."""
        return self.cast(path, "variant")

    def text(self, path: str = "") -> Column:
        """Extract a string's content, or serialize any other value as JSON."""
        return self.cast(path, "string")

    def number(self, path: str = "") -> Column:
        """Extract a double from a number or numeric string."""
        return expr(self._from_spelling(path, NUMBER_PATTERN, "DOUBLE"))

    def integer(self, path: str = "") -> Column:
        """Extract a bigint from a number (truncating any fraction) or an integer string."""
        return expr(self.integer_sql(path))

    def integer_sql(self, path: str = "") -> str:
        """Return the SQL for :meth:`integer`, for use inside a lambda."""
        exact_integer = self._from_spelling(path, INTEGER_PATTERN, "BIGINT")
        is_number = regex_full_match(self._spelling(path), NUMBER_PATTERN)
        return f"coalesce({exact_integer}, CASE WHEN {is_number} THEN {self._get(path, 'bigint')} END)"

    def time(self, path: str = "") -> Column:
        """Extract a timestamp in years 1 to 9999 from whole epoch seconds or an ISO string."""
        variant_type = f"schema_of_variant({self._get(path, 'variant')})"
        iso_text = regex_extract_full_match(
            self._get(path, "string"), f"({ISO_TIME_PATTERN})"
        )
        seconds = f"try_cast({self._spelling(path)} AS DOUBLE)"
        clamped_seconds = f"least(greatest(rint({seconds}), {FIRST_EPOCH_SECOND}), {LAST_EPOCH_SECOND})"
        return expr(f"""
            CASE WHEN {variant_type} = 'STRING' THEN try_cast({iso_text} AS TIMESTAMP_NTZ)
                 WHEN {seconds} = {clamped_seconds}
                 THEN TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '1' SECOND * bigint({seconds})
            END""")

    def kind_sql(self, path: str = "") -> str:
        """Return SQL for the value's JSON type, which is null if the path is missing.

        The type is 'object', 'array', 'string', 'number', 'boolean' or 'null'.
        """
        scalar_types = "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"
        value = self._get(path, "variant")
        return f"""CASE WHEN {self._get(path, "struct<>")} IS NOT NULL THEN 'object'
                        WHEN {self._get(path, "array<struct<>>")} IS NOT NULL THEN 'array'
                        WHEN {value} IS NOT NULL
                        THEN coalesce(try_element_at({scalar_types}, schema_of_variant({value})), 'number') END"""

    def elements(self, path: str = "", element_type: str = "variant") -> Column:
        """Extract a JSON array with its elements cast to ``element_type``, or null for non-arrays."""
        return self.cast(path, f"array<{element_type}>")

    def length(self, path: str = "") -> Column:
        """Return the length of a JSON array, or null for non-arrays."""
        return array_size(self.elements(path, "struct<>")).cast("bigint")

    def unwrapped_elements(self, path: str = "") -> Column:
        """Extract the elements of a JSON array or of a string containing a valid JSON array."""
        return coalesce(
            self.elements(path), expr(parse_json_array(self._get(path, "string")))
        )

    def cast(self, path: str, type_name: str) -> Column:
        """Cast the value to a SQL type using Spark's lenient built-in rules."""
        return expr(self._get(path, type_name))

    def _get(self, path: str, type_name: str) -> str:
        full_path = (
            self.root + ("." if path and not path.startswith("[") else "") + path
        )
        return f"try_variant_get({self.source}, {sql_string(full_path)}, {sql_string(type_name)})"

    def _spelling(self, path: str) -> str:
        return f"to_json({self._get(path, 'variant')})"

    def _from_spelling(self, path: str, pattern: str, type_name: str) -> str:
        """Cast from the serialized JSON, because Spark's built-in cast also accepts ``true`` and ``" 1"``."""
        unquoted = regex_extract_full_match(self._spelling(path), f'"?({pattern})"?')
        return f"try_cast(nullif({unquoted}, '') AS {type_name})"


WRAPPED_JSON_ROOT = "$[0]"


def parse_json_with_sentinel(text: str) -> str:
    """Return SQL that parses a JSON string into the variant ``[value, sentinel]``.

    ``try_parse_json`` rejects invalid syntax and duplicate keys, but ignores trailing content after
    the first value. To detect it, the input is wrapped in an array with its own hash appended as a
    sentinel. The sentinel is the second element only if the input is exactly one value, so a single
    parse both validates and reads it.
    """
    return f"try_parse_json(concat('[', {text}, ',', CAST(xxhash64({text}) AS STRING), ']'))"


def has_valid_sentinel(wrapped: str, text: str) -> str:
    """Return SQL that checks whether ``text`` is exactly one strictly valid JSON value.

    ``wrapped`` is the result of :func:`parse_json_with_sentinel` for the same text.
    """
    sentinel = f"try_variant_get({wrapped}, '$[1]', 'bigint')"
    return f"({sentinel} <=> xxhash64({text}) AND is_valid_utf8({text}))"


def parse_json_array(text: str) -> str:
    """Return SQL that parses a valid JSON array into its elements and yields null for any other input."""
    wrapped = parse_json_with_sentinel(text)
    elements = f"try_variant_get({wrapped}, '{WRAPPED_JSON_ROOT}', 'array<variant>')"
    return f"CASE WHEN {has_valid_sentinel(wrapped, text)} THEN {elements} END"
