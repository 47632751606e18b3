"""Edge-case tests for column functions."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, expr, parse_json, unix_micros

from stagelake.functions import times
from stagelake.functions.geo import haversine_km
from stagelake.functions.sql import register_sql_functions
from stagelake.functions.text import count_occurrences, pseudonymize
from stagelake.operators.documents import prefilter_json_text, parse_valid_documents
from stagelake.operators.execution import setting
from tests.helpers import at, collect_row_counts, create_df


def evaluate(spark, schema, rows, *columns):
    return [
        tuple(row) for row in create_df(spark, schema, rows).select(*columns).collect()
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamp_ntz_functions_ignore_session_time_zone(spark, zone):
    dst_gap_time = at("2019-03-10 02:30:00.25")
    ts = col("ts")
    with setting(spark, "spark.sql.session.timeZone", zone):
        (result,) = evaluate(
            spark,
            "ts timestamp_ntz",
            [(dst_gap_time,)],
            times.hour_start(ts),
            times.time_of_day(ts),
            times.epoch_seconds(ts),
            unix_micros(times.to_instant(ts)),
            times.utc_now(),
        )
    assert result[:4] == (
        at("2019-03-10 02:00"),
        "02:30:00.250000",
        1552185000,
        1552185000_250000,
    )
    assert (
        abs(result[4].replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)).seconds
        < 600
    )


def test_hour_start_rounds_down_across_full_timestamp_range(spark):
    timestamps = [
        at("0001-01-01 00:59"),
        at("1969-12-31 23:59:59.5"),
        at("1969-12-31 23:00"),
        datetime.max,
    ]
    hours = evaluate(
        spark, "ts timestamp_ntz", zip([*timestamps, None]), times.hour_start(col("ts"))
    )
    assert hours == [
        *((ts.replace(minute=0, second=0, microsecond=0),) for ts in timestamps),
        (None,),
    ]


def test_dst_fall_back_maps_two_utc_hours_to_same_local_hour(spark):
    rows = [(at("2019-11-03 05:30"),), (at("2019-11-03 06:30"),)]
    local_times = evaluate(
        spark, "ts timestamp_ntz", rows, times.utc_to_local(col("ts"))
    )
    assert local_times == [(at("2019-11-03 01:30"),)] * 2


def test_seconds_between_counts_boundaries_including_pre_epoch(spark):
    rows = [
        (at("2019-01-01 00:00:00.9"), at("2019-01-01 00:00:01.1")),
        (at("1969-12-31 23:59:59.9"), at("1970-01-01 00:00:00.1")),
        (None, at("2019-01-01")),
    ]
    seconds = times.seconds_between(col("a"), col("b"))
    assert evaluate(spark, "a timestamp_ntz, b timestamp_ntz", rows, seconds) == [
        (1,),
        (1,),
        (None,),
    ]


def test_in_month_handles_year_boundary(spark):
    rows = [(at("2018-12-31 23:59:59.999999"),), (at("2019-01-01"),)]
    in_december = times.in_month(col("ts"), 2018, 12)
    assert evaluate(spark, "ts timestamp_ntz", rows, in_december) == [(True,), (False,)]


def test_time_slot_rejects_subsecond_interval(spark):
    with pytest.raises(ValueError):
        times.time_slot(col("ts"), timedelta(milliseconds=5))


def test_haversine_is_the_same_in_python_and_sql(spark):
    register_sql_functions(spark)
    rows = [
        (40.7, -74.0, 40.7, -74.0),
        (12.3, 10.0, -12.3, -170.0),
        (0.0, 0.0, 0.0, 1.0),
    ]
    distances = evaluate(
        spark,
        "a double, b double, c double, d double",
        [*rows, (None, 0.0, 1.0, 1.0)],
        haversine_km(*map(col, "abcd")),
        haversine_km(*map(col, "cdab")),
        expr("haversine_km(a, b, c, d)"),
    )
    for actual, expected_km in zip(
        distances, (0, 6371 * math.pi, 6371 * math.pi / 180)
    ):
        assert actual == pytest.approx((expected_km,) * 3)
    assert distances[3] == (None,) * 3


def test_pseudonymize_and_count_occurrences(spark):
    text = col("text")
    rows = [("},{a},{",), ("",), (None,)]
    assert evaluate(spark, "text string", rows, count_occurrences(text, "},{")) == [
        (2,),
        (0,),
        (None,),
    ]
    assert evaluate(spark, "text string", rows[1:], pseudonymize(text)) == [
        ("REDACTED (d41d8cd98f00b204e9800998ecf8427e)",),
        (None,),
    ]


# Each case is a JSON literal followed by its expected text, number, integer and timestamp conversions.
CONVERSION_CASES = [
    ("17", "17", 17.0, 17, at("1970-01-01 00:00:17")),
    ("-2.7", "-2.7", -2.7, -2, None),
    ("1e3", "1000.0", 1000.0, 1000, at("1970-01-01 00:16:40")),
    ('"+17"', "+17", 17.0, 17, None),
    ('"2.7"', "2.7", 2.7, None, None),
    ('" 17"', " 17", None, None, None),
    ('"17\\n"', "17\n", None, None, None),
    ('"NaN"', "NaN", None, None, None),
    ("true", "true", None, None, None),
    ("null", None, None, None, None),
    ("[1]", "[1]", None, None, None),
    ("9223372036854775808", "9223372036854775808", 2.0**63, None, None),
    (
        "253402300799",
        "253402300799",
        253402300799.0,
        253402300799,
        at("9999-12-31 23:59:59"),
    ),
    ("253402300800", "253402300800", 253402300800.0, 253402300800, None),
    (
        '"2019-03-10T02:30:00.5"',
        "2019-03-10T02:30:00.5",
        None,
        None,
        at("2019-03-10 02:30:00.5"),
    ),
    ('"0000-01-01 00:00:00"', "0000-01-01 00:00:00", None, None, None),
    ('"2019-02-30 00:00:00"', "2019-02-30 00:00:00", None, None, None),
]


@pytest.mark.parametrize("stored_as_variant", [False, True])
def test_json_values_convert_only_to_compatible_types(spark, stored_as_variant):
    df = create_df(
        spark,
        "spelling string, v string",
        [(r[0], f'{{"a-b":{r[0]}}}') for r in CONVERSION_CASES],
    )
    if stored_as_variant:
        df = df.withColumn("v", parse_json("v"))
    df, document = parse_valid_documents(df, "v")
    accessors = (document.text, document.number, document.integer, document.time)
    assert collect_row_counts(
        df.select("spelling", *(accessor("a-b") for accessor in accessors))
    ) == collect_row_counts(CONVERSION_CASES)


def test_valid_document_requires_exactly_one_json_value(spark):
    # The invalid inputs are synthetic.
    valid = ["null", " 1 ", '{"a":{"a":1}}', "[]\r"]
    invalid = [
        "",
        " ",
        "1 2",
        "1,2",
        "1]",
        '{"a":1} x',
        '{"a":1,"\\u0061":2}',
        "01",
        "[1,]",
        "NaN",
    ]
    valid_df, _ = parse_valid_documents(
        create_df(spark, "v string", zip([*valid, *invalid, None])), "v"
    )
    assert collect_row_counts(valid_df, "v") == collect_row_counts(zip(valid))


def test_json_prefilter_keeps_all_representations_of_a_value(spark):
    representations = [
        "1234500",
        '"1234500"',
        "1.2345e6",
        "1234.5E3",
        "12345e2",
        '"\\u0031234500"',
    ]
    df = create_df(spark, "v string", zip([*representations, "999"]))
    assert collect_row_counts(
        prefilter_json_text(df, "v", 1234500)
    ) == collect_row_counts(zip(representations))
    escaped_df = create_df(spark, "v string", [('"a\\/b"',)])
    assert prefilter_json_text(escaped_df, "v", "a/b").count() == 1
