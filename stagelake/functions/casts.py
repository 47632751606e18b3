"""Strict string casts shared by the CSV and JSON readers.

Spark's built-in casts are lenient: they trim whitespace and accept ``NaN``, ``1d`` or a date without
a time. These casts require an exact format match and return null otherwise. The functions take and
return SQL strings, so a wide record can be passed to Spark as a few expressions instead of being
built through many Column API calls.
"""

from __future__ import annotations

INTEGER_PATTERN = r"[+-]?\d+"
NUMBER_PATTERN = r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
ISO_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
US_TIME_PATTERN = r"(\d\d)/(\d\d)/((?!0000)\d{4}) (\d\d:\d\d:\d\d)"


def sql_string(value: str) -> str:
    """Quote a Python string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def regex_full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    return f"({text} RLIKE {_whole(pattern)})"


def regex_extract_full_match(text: str, pattern: str) -> str:
    """Extract the first capture group of a full match, or an empty string if there is no match.

    Unlike a separate match and extract, this evaluates an expensive ``text`` expression only once.
    """
    return f"regexp_extract({text}, {_whole(pattern)}, 1)"


def _whole(pattern: str) -> str:
    return sql_string(rf"^{pattern}\z")


def text_as_integer(text: str) -> str:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return f"CASE WHEN {regex_full_match(text, INTEGER_PATTERN)} THEN try_cast({text} AS BIGINT) END"


def text_as_number(text: str) -> str:
    """Parse an integer with an optional fractional part and optional exponent as a double."""
    return f"CASE WHEN {regex_full_match(text, NUMBER_PATTERN)} THEN try_cast({text} AS DOUBLE) END"


def text_as_time(text: str) -> str:
    """Parse a valid ``timestamp_ntz`` from ISO (up to six fractional digits) or ``MM/dd/yyyy HH:mm:ss``."""
    iso_text = f"regexp_replace({text}, {sql_string(US_TIME_PATTERN)}, '$3-$1-$2 $4')"
    return f"""try_cast(
        CASE WHEN {regex_full_match(text, ISO_TIME_PATTERN)} THEN {text}
             WHEN {regex_full_match(text, US_TIME_PATTERN)} THEN {iso_text}
        END AS TIMESTAMP_NTZ)"""


_STRICT_CASTS = {
    "bigint": text_as_integer,
    "double": text_as_number,
    "timestamp_ntz": text_as_time,
}


def cast_text(text: str, type_name: str) -> str:
    """Cast to a SQL type using its strict cast if one is defined, falling back to ``try_cast``."""
    strict_cast = _STRICT_CASTS.get(type_name)
    return strict_cast(text) if strict_cast else f"try_cast({text} AS {type_name})"
