"""Tests for the CSV and JSON file formats. Corrupt lines are synthetic."""

from __future__ import annotations

import itertools
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagelake.schemas import BIGINT, DOUBLE, STRING, WALL_CLOCK, columns
from stagelake.sources.formats import CsvFormat, JsonFormat
from tests.helpers import collect_row_counts, create_df, write_stage

THREE_STRINGS_SCHEMA = columns(a=STRING, b=STRING, c=STRING)
MIXED_TYPES_SCHEMA = columns(n=BIGINT, x=DOUBLE, ts=WALL_CLOCK, text=STRING)


def parse(spark, file_format, lines):
    return file_format.parse(create_df(spark, "line_text string", zip(lines)))


def reference_split_csv(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if state == "escaped":
            fields[-1], state = fields[-1] + char, "bare"
        elif state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1], state = fields[-1] + char, "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "closed":
            return None
        elif char == "\\":
            state = "escaped"
        elif state == "start" and char == '"':
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + char, "bare"
    return None if state in ("quoted", "escaped") else fields


def test_csv_parser_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(c) for n in range(1, 8) for c in itertools.product('a,"\\', repeat=n)
    ]
    expected = []
    for line in lines:
        fields = reference_split_csv(line)
        padded = [field or None for field in [*(fields or []), "", "", ""][:3]]
        expected.append((line, *padded, "malformed" if fields is None else None))
    parsed_df = parse(spark, CsvFormat(THREE_STRINGS_SCHEMA), lines)
    assert collect_row_counts(
        parsed_df, "line_text", "a", "b", "c", "reason"
    ) == collect_row_counts(expected)


def test_first_invalid_field_is_reported_unescaped(spark):
    parsed_df = parse(spark, CsvFormat(MIXED_TYPES_SCHEMA), ["1,2\\,5,never", "", "1"])
    assert collect_row_counts(
        parsed_df, "outcome", "reason", "column_name", "field_text"
    ) == collect_row_counts(
        [
            ("bad", "unfit_value", "x", "2,5"),
            ("empty", None, None, None),
            ("row", None, None, None),
        ]
    )


def test_long_fields_are_not_truncated(spark):
    line = '"' + 'a""' * 100_000 + '",' + "b\\," * 100_000
    (row,) = parse(spark, CsvFormat(THREE_STRINGS_SCHEMA), [line]).collect()
    assert (row.a, row.b) == ('a"' * 100_000, "b," * 100_000)


def test_custom_csv_dialects(spark):
    dialect = CsvFormat(
        MIXED_TYPES_SCHEMA,
        "|",
        "'",
        "^",
        null_if=("", "NULL"),
        trim_space=True,
        exact_field_count=True,
    )
    parsed_df = parse(
        spark, dialect, [" 1 |NULL||'it''s|'", "2|||a^|b", "3||", "4||||"]
    )
    assert collect_row_counts(parsed_df, "n", "text", "reason") == collect_row_counts(
        [
            (1, "it's|", None),
            (2, "a|b", None),
            (3, None, "field_count"),
            (4, None, "field_count"),
        ]
    )
    with pytest.raises(ValueError):
        CsvFormat(MIXED_TYPES_SCHEMA, delimiter='"')
    with pytest.raises(ValueError, match="position"):
        CsvFormat(columns(position=BIGINT))


ROW_STRATEGY = st.tuples(
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.floats(),
    st.none() | st.datetimes(),
    st.none() | st.text() | st.text(',"\\ \r\n'),
)


@settings(max_examples=15, deadline=None, database=None)
@given(rows=st.lists(ROW_STRATEGY, min_size=20, max_size=60))
def test_csv_render_and_parse_round_trip(spark, rows):
    expected = [
        (
            n,
            x if x is not None and math.isfinite(x) else None,
            ts,
            re.sub("[\r\n]", " ", t or "") or None,
        )
        for n, x, ts, t in rows
    ]
    csv_format = CsvFormat(MIXED_TYPES_SCHEMA)
    parsed_df = csv_format.parse(
        csv_format.render(create_df(spark, MIXED_TYPES_SCHEMA, rows))
    )
    assert collect_row_counts(
        parsed_df.filter("outcome = 'row'"), *MIXED_TYPES_SCHEMA.fieldNames()
    ) == collect_row_counts(expected)


def test_strip_outer_array_produces_one_record_per_element(spark):
    lines = ['[{"a":1},null,[2]]', "[]", "", "null", "[1"]
    parsed_df = parse(spark, JsonFormat(strip_outer_array=True, as_text=True), lines)
    assert collect_row_counts(
        parsed_df, "v", "element_no", "outcome"
    ) == collect_row_counts(
        [
            ('{"a":1}', 0, "row"),
            ("null", 1, "row"),
            ("[2]", 2, "row"),
            (None, None, "empty"),
            (None, None, "empty"),
            ("null", None, "row"),
            (None, None, "bad"),
        ]
    )


@pytest.mark.parametrize("file_format", [JsonFormat(), CsvFormat(THREE_STRINGS_SCHEMA)])
def test_lines_with_invalid_utf8_are_rejected(spark, tmp_path, file_format):
    stage = write_stage(spark, tmp_path, {"a.txt": b'"\xff"\n"\xc3\xa9"\n'})
    parsed_df = file_format.parse(stage.lines())
    assert collect_row_counts(parsed_df, "outcome", "reason") == collect_row_counts(
        [("bad", "invalid_utf8"), ("row", None)]
    )
