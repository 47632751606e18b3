"""Queries over users' SQL statement history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dayname,
    lit,
    md5,
    regexp_count,
)

from stagelake.functions.times import time_of_day
from stagelake.operators.history import find_statements
from stagelake.sources.datasets import read_table


def history_last_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest delete in each user's last 100 statements, for use as a recovery point."""
    history = read_table(spark, data_dir, "query_history")
    return find_statements(history, "user_name", "delete", among_last=100, latest=True)


def history_first_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest update in each session's last five statements, for use as a restore point."""
    history = read_table(spark, data_dir, "query_history")
    return find_statements(history, "session_id", "update", among_last=5, latest=False)


def history_last_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest insert in each user's last 100 statements, which a restore would undo."""
    history = read_table(spark, data_dir, "query_history")
    return find_statements(history, "user_name", "insert", among_last=100, latest=True)


def statements_like(
    spark: SparkSession, data_dir: str, pattern: str = "delete%"
) -> DataFrame:
    """Return all statements whose text matches a ``LIKE`` pattern."""
    return read_table(spark, data_dir, "query_history").filter(
        col("query_text").like(pattern)
    )


def statements_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statements and active users per day of the week."""
    history = read_table(spark, data_dir, "query_history")
    return history.groupBy(dayname("start_time").alias("day_name")).agg(
        count("*").alias("num_statements"),
        count_distinct("user_name").alias("num_users"),
    )


def working_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest time of day at which each user ran a statement."""
    start_time_of_day = time_of_day(col("start_time"))
    history_by_user = read_table(spark, data_dir, "query_history").groupBy("user_name")
    return history_by_user.agg(
        F.min(start_time_of_day).alias("earliest"),
        F.max(start_time_of_day).alias("latest"),
    )


def statement_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs by the MD5 hash of each exact statement, so results can be shared without query text."""
    history = read_table(spark, data_dir, "query_history")
    return history.groupBy(md5("query_text").alias("fingerprint")).agg(
        count("*").alias("runs")
    )


def statement_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and lines in each statement."""
    return read_table(spark, data_dir, "query_history").select(
        "query_id",
        regexp_count("query_text", lit(r"\w+")).cast("bigint").alias("num_words"),
        (regexp_count("query_text", lit(r"\n")) + 1).cast("bigint").alias("num_lines"),
    )
