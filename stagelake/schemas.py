"""Explicit schemas for the input tables. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
WALL_CLOCK = TimestampNTZType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


TRIPS_SCHEMA = columns(
    tripduration=BIGINT,
    starttime=WALL_CLOCK,
    stoptime=WALL_CLOCK,
    start_station_id=BIGINT,
    end_station_id=BIGINT,
    bikeid=BIGINT,
    usertype=STRING,
    birth_year=BIGINT,
    gender=BIGINT,
    program_id=BIGINT,
)

FLAT_TRIPS_SCHEMA = columns(
    tripduration=BIGINT,
    starttime=WALL_CLOCK,
    stoptime=WALL_CLOCK,
    start_station_id=BIGINT,
    start_station_name=STRING,
    start_station_latitude=DOUBLE,
    start_station_longitude=DOUBLE,
    end_station_id=BIGINT,
    end_station_name=STRING,
    end_station_latitude=DOUBLE,
    end_station_longitude=DOUBLE,
    bikeid=BIGINT,
    membership_type=STRING,
    usertype=STRING,
    birth_year=BIGINT,
    gender=BIGINT,
)

STATIONS_SCHEMA = columns(
    station_id=BIGINT,
    station_name=STRING,
    station_latitude=DOUBLE,
    station_longitude=DOUBLE,
)

PROGRAMS_SCHEMA = columns(program_id=BIGINT, program_name=STRING)

ENTITLEMENTS_SCHEMA = columns(
    account_name=STRING, account=STRING, program_filter=STRING
)

PACKED_STAGE_SCHEMA = columns(file_path=STRING, line_no=BIGINT, line_text=STRING)

WEATHER_SCHEMA = columns(file_path=STRING, v=VariantType(), t=WALL_CLOCK)

LOG_RECORDS_SCHEMA = columns(id_json=BIGINT, log_json=STRING, dts_json=WALL_CLOCK)

STATEMENT_HISTORY_SCHEMA = columns(
    query_id=STRING,
    query_text=STRING,
    start_time=WALL_CLOCK,
    user_name=STRING,
    session_id=STRING,
)

LINEAGE_SCHEMA = columns(file_path=STRING, load_no=BIGINT)


def with_lineage(schema: StructType) -> StructType:
    """Prepend the lineage columns populated at load time: source file and load number."""
    return StructType([*LINEAGE_SCHEMA, *schema])
