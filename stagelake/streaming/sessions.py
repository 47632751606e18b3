"""Sessionize user activity from a stream of log records, splitting on inactivity gaps."""

from __future__ import annotations

import sys
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from stagelake.operators.execution import cached, spread
from stagelake.operators.timelines import build_activity_spans, merge_spans
from stagelake.plans.logs import activity
from stagelake.schemas import BIGINT, LOG_RECORDS_SCHEMA, STRING, WALL_CLOCK, columns
from stagelake.streaming.runner import stream_folder, stream_into
from stagelake.tables.database import Table, TableState
from stagelake.tables.partitions import PartitionedTable

ACTIVITY_SESSIONS_SCHEMA = columns(
    user_name=STRING,
    start_time=WALL_CLOCK,
    end_time=WALL_CLOCK,
    num_records=BIGINT,
    queries=BIGINT,
)
USER = ["user_name"]
COUNTS = ["num_records", "queries"]


def stream_activity_sessions(
    records_folder: str,
    table: Table,
    interval: str | None = None,
    pause_minutes: int = 30,
) -> StreamingQuery:
    """Maintain a table of each user's sessions; a gap longer than ``pause_minutes`` starts a new one.

    A late record may extend a stored session or merge two, so no session is ever final, and
    ``session_window`` would have to keep them all in state. Instead, each batch is merged with the
    stored sessions. These are partitioned by the week they end in, and only the partitions that the
    batch falls in, or that contain a session it could merge with, are rewritten.
    """
    spark = table.database.spark
    max_gap = timedelta(minutes=pause_minutes)
    by_week = PartitionedTable(
        table, "week", expr("unix_date(CAST(end_time AS DATE)) div 7")
    )

    def merge_batch(state: TableState, batch_df: DataFrame) -> TableState:
        events_df = activity(spread(batch_df)).withColumn("num_records", lit(1))
        with cached(
            build_activity_spans(events_df, USER, "ts", max_gap, COUNTS)
        ) as spans_df:
            affected_weeks = _find_affected_weeks(by_week, state, spans_df, max_gap)
            sessions_df = merge_spans(
                by_week.read(state, affected_weeks).unionByName(spans_df),
                USER,
                max_gap,
                COUNTS,
            )
            return by_week.replace(state, affected_weeks, sessions_df)

    stream_df = stream_folder(spark, records_folder, LOG_RECORDS_SCHEMA)
    return stream_into(
        table.declare(ACTIVITY_SESSIONS_SCHEMA), stream_df, merge_batch, interval
    )


def _find_affected_weeks(
    by_week: PartitionedTable,
    state: TableState,
    spans_df: DataFrame,
    max_gap: timedelta,
) -> set[int]:
    """Return the week partition keys of the new spans and of stored sessions they may merge with."""
    batch_weeks = by_week.keys_of(spans_df)
    if not batch_weeks:
        return batch_weeks
    candidate_weeks = range(
        min(batch_weeks) - max_gap // timedelta(weeks=1) - 1, sys.maxsize
    )
    if by_week.folders(state, candidate_weeks) == by_week.folders(state, batch_weeks):
        return batch_weeks
    bounds_df = spans_df.groupBy(col("user_name").alias("active_user")).agg(
        (F.min("start_time") - lit(max_gap)).alias("since"),
        (F.max("end_time") + lit(max_gap)).alias("until"),
    )
    overlaps = expr(
        "user_name = active_user AND end_time >= since AND start_time <= until"
    )
    return batch_weeks | by_week.keys_of(
        by_week.read(state, candidate_weeks).join(bounds_df, overlaps, "left_semi")
    )
