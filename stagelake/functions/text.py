"""String functions for pattern matching, counting and masking."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, like, lit, md5, regexp_count, replace


def matches_pattern(text: Column, pattern: Column) -> Column:
    """Apply ``LIKE`` without an escape character, so only ``%`` and ``_`` are special."""
    return like(text, replace(pattern, lit("\\"), lit("\\\\")))


def count_occurrences(text: Column, substring: str) -> Column:
    """Count non-overlapping occurrences of a literal substring."""
    return regexp_count(text, lit(re.escape(substring))).cast("bigint")


def pseudonymize(text: Column) -> Column:
    """Replace a string with a deterministic pseudonym, preserving nulls.

    The hash is unsalted and therefore vulnerable to dictionary attacks. It masks names while still
    allowing grouping, but must not be used to protect secrets.
    """
    return concat(lit("REDACTED ("), md5(text), lit(")"))
