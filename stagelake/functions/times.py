"""Date and time arithmetic on wall-clock (``timestamp_ntz``) columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` first convert their input to the session time
zone, which shifts timestamps that fall in a daylight saving gap. These functions avoid those
built-ins, so their results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    current_timestamp,
    day,
    expr,
    extract,
    floor,
    hour,
    lit,
    make_timestamp,
    minute,
    overlay,
    second,
    substring_index,
    trunc,
    unix_date,
    unix_micros,
)

US_EASTERN = "America/New_York"
EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def utc_now() -> Column:
    """Return the current UTC time as a ``timestamp_ntz``, constant across all rows of a query."""
    elapsed = lit(timedelta(microseconds=1)) * unix_micros(current_timestamp())
    return timestamp_ntz_literal(EPOCH) + elapsed


def to_instant(utc_ts: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a time-zone-aware ``timestamp``."""
    seconds = extract(lit("second"), utc_ts)
    components = (
        F.year(utc_ts),
        F.month(utc_ts),
        day(utc_ts),
        hour(utc_ts),
        minute(utc_ts),
        seconds,
    )
    return make_timestamp(*components, lit("UTC"))


def utc_to_local(utc_ts: Column, zone: str = US_EASTERN) -> Column:
    """Convert a UTC timestamp to local time in ``zone``, accounting for daylight saving."""
    return convert_timezone(lit("UTC"), lit(zone), utc_ts)


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp in years 1 to 9999 to the hour, preserving nulls.

    This is a plain scalar expression, so it works in join conditions, in filters and on multiple
    columns at once. Interval casts truncate toward zero, so the offset is measured from the
    minimum timestamp to keep it non-negative.
    """
    origin = timestamp_ntz_literal(datetime.min)
    return origin + (ts - origin).cast("interval hour")


def month_start(ts: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(ts.cast("date"), "month")


def time_of_day(ts: Column) -> Column:
    """Format the time of day as ``HH:mm:ss.SSSSSS``."""
    time_str = substring_index(ts.cast("string"), " ", -1)
    return overlay(lit("00:00:00.000000"), time_str, 1)


def epoch_seconds(ts: Column) -> Column:
    """Return wall-clock seconds since 1970-01-01 00:00:00, rounded down, with no time zone conversion."""
    hours = unix_date(ts.cast("date")).cast("bigint") * 24 + hour(ts)
    return (hours * 60 + minute(ts)) * 60 + second(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds after truncating both to whole seconds, so 0.9 to 1.1 gives 1."""
    return epoch_seconds(end) - epoch_seconds(start)


def time_slot(ts: Column, width: timedelta) -> Column:
    """Return the index of the timestamp's time bucket, with ``width`` truncated to whole seconds."""
    width_seconds = int(width.total_seconds())
    if width_seconds < 1:
        raise ValueError(f"a time slot lasts at least one second, not {width}")
    return floor(epoch_seconds(ts) / width_seconds)


def in_year(ts: Column, year: int) -> Column:
    """Check whether a timestamp is in a year. Unlike ``year(ts) = y``, this allows Parquet predicate pushdown."""
    return in_range(ts, datetime(year, 1, 1), datetime(year + 1, 1, 1))


def in_month(ts: Column, year: int, month: int) -> Column:
    """Check whether a timestamp is in a calendar month."""
    return in_range(
        ts, datetime(year, month, 1), datetime(year + month // 12, month % 12 + 1, 1)
    )


def in_range(ts: Column, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (ts >= timestamp_ntz_literal(start)) & (ts < timestamp_ntz_literal(end))
