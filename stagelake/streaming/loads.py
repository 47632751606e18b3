"""Streaming ingestion from stages: each file is processed once, as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, month, pmod, struct, year
from pyspark.sql.streaming import StreamingQuery

from stagelake.functions.json_values import Json
from stagelake.functions.units import kelvin_to_celsius
from stagelake.jobs.loads import TRIP_FILE_FORMAT, WEATHER_FILE_FORMAT
from stagelake.jobs.views import LOG_TABLE_SUFFIX
from stagelake.operators.joins import with_keys, without_keys
from stagelake.operators.numbering import with_line_numbers
from stagelake.plans.logs import extract_line_headers
from stagelake.plans.weather import local_time
from stagelake.schemas import BIGINT, DOUBLE, STRING, TRIPS_SCHEMA, WALL_CLOCK, columns
from stagelake.sources.stage import Stage
from stagelake.streaming.runner import stream_into
from stagelake.tables.database import Table, TableState
from stagelake.tables.loading import OnError, land_lines
from stagelake.tables.partitions import PartitionedTable

CURRENT_WEATHER_SCHEMA = columns(
    city_id=BIGINT,
    observation_time=WALL_CLOCK,
    file_path=STRING,
    line_no=BIGINT,
    t=WALL_CLOCK,
    city_name=STRING,
    conditions=STRING,
    temp_c=DOUBLE,
    wind_speed=DOUBLE,
)


def stream_log_headers(
    stage: Stage, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Append the header columns of every valid line in arriving ``.json`` log files to a table."""
    headers_df = extract_line_headers(stage.stream_lines(LOG_TABLE_SUFFIX))

    def append_batch(state: TableState, batch_df: DataFrame) -> TableState:
        return state.with_folders([table.store(batch_df)])

    return stream_into(
        table.declare(headers_df.schema), headers_df, append_batch, interval
    )


def stream_distinct_trips(
    stage: Stage, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Load arriving trip files, quarantining invalid lines and deduplicating trips.

    A duplicate can arrive arbitrarily late, so streaming state would have to hold every trip. Instead,
    batches are deduplicated against the table itself: it is partitioned by start month, and a batch is
    compared only with the partitions that its trips fall in.
    """
    by_month = PartitionedTable(
        table, "month", year("starttime") * 100 + month("starttime")
    )

    def append_new_trips(state: TableState, batch_df: DataFrame) -> TableState:
        landing = land_lines(
            table,
            state,
            stage.batch_lines(batch_df),
            TRIP_FILE_FORMAT,
            OnError.CONTINUE,
        )
        trips_df = landing.records().select(*TRIPS_SCHEMA.fieldNames())
        # The start times of a small batch are broadcast, which avoids shuffling the existing partitions.
        start_times_df = trips_df.select("starttime").distinct()
        existing_df = with_keys(
            by_month.read(state, by_month.keys_of(trips_df)), start_times_df
        )
        return by_month.append(
            landing.noted_in(state), without_keys(trips_df.distinct(), existing_df)
        )

    return stream_into(
        table.declare(TRIPS_SCHEMA), stage.stream_lines(), append_new_trips, interval
    )


def stream_current_weather(
    stage: Stage, table: Table, interval: str | None = None, buckets: int = 8
) -> StreamingQuery:
    """Upsert each city's latest observation, breaking ties by the highest file path and line number.

    The table stores both tiebreakers, so the result does not depend on arrival order.
    """
    document = Json("v")
    derived_cols = {
        "city_id": document.integer("city.id"),
        "observation_time": document.time("time"),
        "t": local_time(document),
        "city_name": document.text("city.name"),
        "conditions": document.text("weather[0].main"),
        "temp_c": kelvin_to_celsius(document.number("main.temp")),
        "wind_speed": document.number("wind.speed"),
    }
    by_bucket = PartitionedTable(
        table, f"bucket_of_{buckets}", pmod(F.hash("city_id"), lit(buckets))
    )
    latest_record = F.max(struct(*CURRENT_WEATHER_SCHEMA.fieldNames())).alias("latest")

    def upsert_latest(state: TableState, batch_df: DataFrame) -> TableState:
        landing = land_lines(
            table,
            state,
            stage.batch_lines(batch_df),
            WEATHER_FILE_FORMAT,
            OnError.CONTINUE,
            derived_cols,
        )
        incoming_df = landing.records().dropna(subset=["city_id", "observation_time"])
        affected_buckets = by_bucket.keys_of(incoming_df)
        candidates_df = by_bucket.read(state, affected_buckets).unionByName(
            with_line_numbers(incoming_df, landing.splits()), allowMissingColumns=True
        )
        latest_df = (
            candidates_df.groupBy("city_id").agg(latest_record).select("latest.*")
        )
        return by_bucket.replace(landing.noted_in(state), affected_buckets, latest_df)

    return stream_into(
        table.declare(CURRENT_WEATHER_SCHEMA),
        stage.stream_lines(),
        upsert_latest,
        interval,
    )
