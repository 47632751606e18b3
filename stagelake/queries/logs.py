"""Fact tables, reports and ad hoc queries on the dashboard server's log staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    current_timestamp,
    expr,
    isnull,
    lit,
    row_number,
    to_json,
)

from stagelake.functions.json_values import Json
from stagelake.jobs import log_tables
from stagelake.operators.documents import parse_valid_documents
from stagelake.operators.profiling import profile_paths
from stagelake.plans import log_reports, logs
from stagelake.queries.workspace import create_scratch_database
from stagelake.sources.datasets import read_log_records, read_table

QUERY_PLACE = ("id", "job_no", "query_no")


def log_query_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the 25-column fact table, with one numbered row per query."""
    fact_table = create_scratch_database(spark).table("query_facts")
    return log_tables.rebuild_query_facts(read_log_records(spark, data_dir), fact_table)


def log_process_queries(
    spark: SparkSession, data_dir: str, pid: str = "13276"
) -> DataFrame:
    """Return all queries run by the given server process."""
    return log_reports.get_process_queries(read_log_records(spark, data_dir), pid)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start, end, duration and query count, ranked by descending query count."""
    query_counts = logs.count_queries_per_batch(read_log_records(spark, data_dir))
    return log_reports.rank_sessions_by_query_count(
        log_reports.session_totals(query_counts)
    )


def stored_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the session summary from the fact table and return it ranked by query count."""
    database = create_scratch_database(spark)
    fact_table = database.table("query_facts")
    session_table = database.table("sessions")
    log_tables.rebuild_query_facts(read_log_records(spark, data_dir), fact_table)
    log_tables.SESSION_SUMMARY.refresh(fact_table, session_table)
    return log_reports.rank_sessions_by_query_count(
        session_table.read().drop("merge_action")
    )


def session_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize earlier loads, merge in the latest load, and return each session with its merge action."""
    latest_load_df = read_table(spark, data_dir, "log_records").agg(
        F.max("dts_json").cast("string")
    )
    latest_load_ts = lit(latest_load_df.first()[0]).cast("timestamp_ntz")
    records = read_log_records(spark, data_dir)
    session_table = create_scratch_database(spark).table("sessions")
    log_tables.merge_new_log_loads(
        records.filter(col("dts_json") < latest_load_ts), session_table
    )
    return log_tables.merge_new_log_loads(records, session_table)


def log_staging_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parsed log records to a table and read back selected fields and their JSON types."""
    table = create_scratch_database(spark).table("log_records")
    record = Json("log_json")
    parsed_df = log_tables.store_parsed_records(
        read_log_records(spark, data_dir), table
    )
    type_column_paths = {"pid_kind": "pid", "user_kind": "user", "jobs_kind": "v.jobs"}
    return logs.with_header_columns(parsed_df, record).select(
        "id_json",
        "dts_json",
        to_json("log_json").alias("log_json"),
        "ts",
        "pid",
        "record_kind",
        *(
            expr(record.kind_sql(path)).alias(name)
            for name, path in type_column_paths.items()
        ),
    )


def log_job_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs whose query count would be wrong if derived from separators in the raw JSON."""
    return logs.miscounted_jobs(read_log_records(spark, data_dir))


def dashboard_time_and_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize elapsed time and cache hit rate per worksheet."""
    return log_reports.summarize_worksheet_performance(
        read_log_records(spark, data_dir)
    )


def most_missed_query_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten query texts with the most cache misses per site, as candidates for cache warming."""
    return log_reports.get_top_cache_miss_queries(read_log_records(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent sessions per site for server capacity planning."""
    return log_reports.peak_sessions(read_log_records(spark, data_dir))


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths in the log records by value type and frequency."""
    return profile_paths(read_log_records(spark, data_dir), "log_json")


def batch_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmodified staging rows that contain a batch summary."""
    records = read_log_records(spark, data_dir)
    return logs.parse_batch_records(records)[0].select(*records.columns)


def batch_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's elapsed time, total job time and job count, as logged."""
    batches, record = logs.parse_batch_records(read_log_records(spark, data_dir))
    return batches.select(
        "id_json",
        record.number("v.elapsed").alias("elapsed"),
        record.number("v.elapsed-sum").alias("elapsed_sum"),
        record.integer("v.job-count").alias("job_count"),
    )


def wrapped_job_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches missing from the fact table because their jobs array is encoded as a JSON string."""
    batches, record = logs.parse_batch_records(read_log_records(spark, data_dir))
    num_jobs = (
        array_size(record.unwrapped_elements("v.jobs")).cast("bigint").alias("num_jobs")
    )
    return (
        batches.filter(isnull(record.length("v.jobs")))
        .select("id_json", num_jobs)
        .dropna()
    )


def process_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by the integer, text and JSON representations of their process ID."""
    parsed_df, record = parse_valid_documents(
        read_log_records(spark, data_dir), "log_json"
    )
    return parsed_df.groupBy(
        record.integer("pid").alias("pid"),
        record.text("pid").alias("pid_text"),
        to_json(record.variant("pid")).alias("pid_json"),
    ).agg(count("*").alias("num_records"))


def record_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's event time, parsed from any of the server's formats, and its load time."""
    return logs.with_record_metadata(read_log_records(spark, data_dir)).select(
        "id_json", "ts", "dts_json"
    )


def records_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid records by date and record kind."""
    headers = logs.with_header_columns(
        *parse_valid_documents(read_log_records(spark, data_dir), "log_json")
    )
    return headers.groupBy("log_date", "record_kind").agg(
        count("*").alias("num_records")
    )


def log_load_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each previous load and add the current time as an audit timestamp."""
    records_by_load = read_table(spark, data_dir, "log_records").groupBy("dts_json")
    return records_by_load.agg(
        count("*").alias("num_records"), current_timestamp().alias("counted_at")
    )


def query_cache_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per query with its cache hit status."""
    return logs.query_facts(read_log_records(spark, data_dir)).select(
        *QUERY_PLACE, "cache_hit"
    )


def query_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per query, attributing each job's elapsed time to its last query only."""
    return logs.query_facts(read_log_records(spark, data_dir)).select(
        *QUERY_PLACE, "elapsed_query"
    )


def repeated_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the runs of each query text within its batch; runs after the first are redundant."""
    query_window = Window.partitionBy("id", "query_text").orderBy("job_no", "query_no")
    run_no = row_number().over(query_window).cast("bigint").alias("run_no")
    return logs.query_facts(read_log_records(spark, data_dir)).select(
        *QUERY_PLACE, run_no
    )
