"""Reports over the dashboard server's logs: sessions, elapsed time, cache misses and load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
)

from stagelake.functions.times import seconds_between
from stagelake.operators.documents import prefilter_json_text, parse_valid_documents
from stagelake.operators.ranking import top_per_group
from stagelake.operators.timelines import compute_peak_concurrency
from stagelake.plans import logs

SESSION_KEY = ("user_name", "sess")


def session_totals(rows: DataFrame) -> DataFrame:
    """Aggregate query counts or query facts into a start time, end time and query count per logged session."""
    query_count = F.sum("num_queries") if "num_queries" in rows.columns else count("*")
    return rows.groupBy(*SESSION_KEY).agg(
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
        query_count.alias("queries"),
    )


def with_duration(sessions: DataFrame) -> DataFrame:
    """Add a ``duration`` column, in whole seconds, after ``end_time``."""
    leading_cols = [*SESSION_KEY, "start_time", "end_time"]
    duration = seconds_between(col("start_time"), col("end_time")).alias("duration")
    return sessions.select(
        *leading_cols, duration, *(c for c in sessions.columns if c not in leading_cols)
    )


def rank_sessions_by_query_count(sessions: DataFrame) -> DataFrame:
    """Return session totals with their duration, sorted by descending query count."""
    return with_duration(sessions).orderBy(
        desc("queries"), *map(asc_nulls_last, SESSION_KEY)
    )


def get_process_queries(records: DataFrame, pid: str) -> DataFrame:
    """Return every query run by server process ``pid``, with its request, session and dashboard."""
    key_cols = ("id", "job_no", "query_no")
    request_cols = ("ts", "tid", "req", "sess", "user_name")
    facts = logs.query_facts(prefilter_json_text(records, "log_json", pid)).filter(
        col("pid") == pid
    )
    return facts.select(
        *key_cols, *request_cols, "dashboard", "sheet", "cache_hit", "query_text"
    )


def summarize_worksheet_performance(records: DataFrame) -> DataFrame:
    """Compute job, query and user counts, elapsed seconds and the cache hit rate per worksheet."""
    return (
        logs.jobs(records)
        .groupBy("site", "dashboard", "sheet")
        .agg(
            count("*").alias("num_jobs"),
            F.sum("num_queries").alias("num_queries"),
            count_distinct("user_name").alias("num_users"),
            F.sum("job_elapsed").alias("total_seconds"),
            F.max("job_elapsed").alias("max_seconds"),
            (F.sum(logs.count_cache_hits()) / F.sum("num_queries")).alias("hit_share"),
        )
    )


def get_top_cache_miss_queries(records: DataFrame, limit: int = 10) -> DataFrame:
    """Return the query texts with the most cache misses for each site."""
    query_stats = (
        logs.query_facts(records)
        .filter(isnotnull("query_text"))
        .groupBy("site", "query_text")
        .agg(
            count("*").alias("runs"),
            count_if(col("cache_hit") == "miss").alias("misses"),
            count_distinct("sess").alias("num_sessions"),
        )
        .filter(col("misses") > 0)
    )
    sort_cols = [desc("misses"), asc("query_text")]
    return top_per_group(query_stats, ["site"], sort_cols, limit).select(
        "site", "position", "query_text", "runs", "misses", "num_sessions"
    )


def peak_sessions(records: DataFrame) -> DataFrame:
    """Return each site's peak number of concurrent sessions and when it was first reached."""
    sessions = (
        logs.with_header_columns(*parse_valid_documents(records, "log_json"))
        .filter(col("sess") != logs.ANONYMOUS_USER)
        .groupBy("site", "sess")
        .agg(F.min("ts").alias("start_time"), F.max("ts").alias("end_time"))
        .filter(isnotnull("start_time"))
    )
    return compute_peak_concurrency(sessions, ["site"]).toDF(
        "site", "num_sessions", "peak_sessions", "peak_time"
    )
