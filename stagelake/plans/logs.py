"""Flatten the nested logs of a dashboard server into rows.

A ``qp-batch-summary`` record lists the jobs that one request ran, and each job lists its
queries. ``records`` always has a ``log_json`` column of JSON strings or variants. Flattening
needs no shuffle, because all rows of a record stay in the task that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    shiftright,
    struct,
    to_json,
    when,
)

from stagelake.functions.json_values import Json
from stagelake.functions.text import count_occurrences
from stagelake.functions.times import time_of_day
from stagelake.operators.documents import (
    flatten,
    prefilter_json_text,
    parse_valid_documents,
    parse_json_column,
    strip_outer_arrays,
)
from stagelake.operators.execution import compute_once
from stagelake.operators.skew import with_exclusive_running_sum

BATCH_KIND = "qp-batch-summary"
# Placeholder that the server logs for an unknown user or session.
ANONYMOUS_USER = "-"

# Map output column names to their JSON keys in the log.
HEADER_STRING_FIELDS = {
    "tid": "tid",
    "sev": "sev",
    "req": "req",
    "sess": "sess",
    "site": "site",
}
JOB_OWNER_FIELDS = {
    "dashboard": "owner-dashboard",
    "sheet": "owner-worksheet",
    "qptype": "owner-component",
}
JOB_SCHEMA = """struct<
    `query-id`: variant, elapsed: variant,
    `owner-dashboard`: string, `owner-worksheet`: string, `owner-component`: string,
    queries: array<struct<`cache-hit`: string, `protocol-id`: variant, `query-compiled`: string>>>"""

# Running query counts are computed within blocks of 2 ** ID_BLOCK_BITS record IDs, then across blocks.
ID_BLOCK_BITS = 20

HEADER_COLUMNS = ("ts", "log_date", "log_time", "pid", *HEADER_STRING_FIELDS)
FACT_COLUMNS = (
    "id",
    *HEADER_COLUMNS,
    "user_name",
    "record_kind",
    "elapsed",
    "elapsed_sum",
    "job_count",
    "query_id",
    "elapsed_query",
    *JOB_OWNER_FIELDS,
    "cache_hit",
    "query_subid",
    "query_uid",
    "protocol_id",
    "query_text",
)


def parse_staged_records(lines: DataFrame) -> DataFrame:
    """Extract records from staged lines, exploding a top-level array into one record per element."""
    return strip_outer_arrays(
        lines.select(col("line_text").alias("log_json")), "log_json"
    )


def parse_batch_records(records: DataFrame) -> tuple[DataFrame, Json]:
    """Return the valid batch records with header columns, and a JSON accessor for reading other paths."""
    parsed, record = parse_valid_documents(
        prefilter_json_text(records, "log_json", BATCH_KIND), "log_json"
    )
    return (
        with_header_columns(parsed.filter(record.text("k") == BATCH_KIND), record),
        record,
    )


def with_header_columns(df: DataFrame, record: Json) -> DataFrame:
    """Add the header columns common to all record kinds."""
    string_fields = {**HEADER_STRING_FIELDS, "user_name": "user", "record_kind": "k"}
    return df.withColumns(
        {
            "ts": record.time("ts"),
            "pid": record.integer("pid"),
            **{name: record.text(key) for name, key in string_fields.items()},
        }
    ).withColumns(
        {"log_date": col("ts").cast("date"), "log_time": time_of_day(col("ts"))}
    )


def with_record_metadata(records: DataFrame) -> DataFrame:
    """Add ``ts``, ``req`` and ``record_kind`` to a text staging table, with nulls for invalid records."""
    parsed, record, is_valid = parse_json_column(records, "log_json")
    metadata_cols = {
        "ts": record.time("ts"),
        "req": record.text("req"),
        "record_kind": record.text("k"),
    }
    return parsed.select(
        *records.columns,
        *(when(is_valid, column).alias(name) for name, column in metadata_cols.items()),
    )


def extract_line_headers(lines: DataFrame) -> DataFrame:
    """Return the read timestamp and header columns of each valid line; top-level arrays are not exploded."""
    headers = with_header_columns(*parse_valid_documents(lines, "line_text"))
    return headers.select(current_timestamp().alias("read_at"), *HEADER_COLUMNS).drop(
        "ts"
    )


def extract_first_jobs(records: DataFrame) -> DataFrame:
    """Return one row per batch record, with the owner fields of its first job."""
    batches, record = parse_batch_records(records)
    owner_cols = [
        record.text(f"v.jobs[0].{key}").alias(name)
        for name, key in JOB_OWNER_FIELDS.items()
    ]
    return batches.select("log_json", *HEADER_COLUMNS, *owner_cols)


def extract_compiled_queries(records: DataFrame) -> DataFrame:
    """Return one row per query of every job, also handling arrays encoded as JSON strings."""
    batches, record = parse_batch_records(records)
    job = Json("job")
    jobs = flatten(batches, record.unwrapped_elements("v.jobs"), "job").withColumns(
        {name: job.text(key) for name, key in JOB_OWNER_FIELDS.items()}
    )
    query_text = Json("query").text("query-compiled").alias("query_text")
    return flatten(jobs, job.unwrapped_elements("queries"), "query").select(
        "log_json", *HEADER_COLUMNS, *JOB_OWNER_FIELDS, query_text
    )


def jobs(records: DataFrame) -> DataFrame:
    """Return one row per job that has queries, with its record's columns and the ``queries`` array."""
    batches, record = parse_batch_records(records)
    enriched_batches = batches.withColumns(
        {
            "pid": record.text("pid"),
            "elapsed": record.number("v.elapsed"),
            "elapsed_sum": record.number("v.elapsed-sum"),
            "job_count": record.integer("v.job-count"),
            "_jobs": record.elements("v.jobs", JOB_SCHEMA),
        }
    )
    query_id = Json("job.`query-id`")
    return (
        flatten(enriched_batches, col("_jobs"), "job")
        .withColumns(
            {
                "query_id": query_id.integer(),
                "job_elapsed": Json("job.elapsed").number(),
                **{name: col(f"job.`{key}`") for name, key in JOB_OWNER_FIELDS.items()},
                "queries": col("job.queries"),
                "num_queries": expr("bigint(array_size(job.queries))"),
            }
        )
        .filter(col("num_queries") > 0)
    )


def count_cache_hits() -> Column:
    """Return an expression that counts the cache hits among the queries in a :func:`jobs` row."""
    return expr("num_queries - array_size(array_remove(queries.`cache-hit`, 'hit'))")


def query_facts(records: DataFrame) -> DataFrame:
    """Return one fact row per staged query, with its array positions but no ``query_uid`` or ``query_subid``.

    A job's elapsed time is assigned to its last query and the others get 0, to avoid double counting.
    """
    base_cols = [
        name for name in FACT_COLUMNS if name not in ("query_subid", "query_uid")
    ]
    return _explode_queries(jobs(records)).select(*base_cols, "job_no", "query_no")


def job_sizes(records: DataFrame) -> DataFrame:
    """Return each job's keys and query count, which :func:`build_facts_with_ids` uses to assign IDs."""
    return jobs(records).select("id_json", "job_no", "query_id", "num_queries")


def numbered_facts(
    records: DataFrame, sizes: DataFrame, first_uid: int = 1
) -> DataFrame:
    """Build query facts from a staging table with unique IDs and its materialized :func:`job_sizes`.

    ``query_uid`` is a gapless sequence ordered by record, job and query. ``query_subid`` is a 1-based
    sequence within each record and ``query_id``. Window functions run only over ``sizes``.
    """
    sizes_with_blocks = sizes.withColumns(
        {
            "block": shiftright("id_json", ID_BLOCK_BITS),
            "place": struct("id_json", "job_no"),
        }
    )
    offsets = with_exclusive_running_sum(
        sizes_with_blocks, "before", "num_queries", [], ["block", "place"]
    )
    query_id_window = Window.partitionBy("block", "id_json", "query_id").orderBy(
        "job_no"
    )
    offsets = offsets.select(
        "id_json",
        "job_no",
        "before",
        (F.sum("num_queries").over(query_id_window) - col("num_queries")).alias(
            "alike"
        ),
    )
    id_cols = {
        "query_uid": col("before") + col("query_no") + first_uid,
        "query_subid": col("alike") + col("query_no") + 1,
    }
    return (
        _explode_queries(jobs(records).join(offsets, ["id_json", "job_no"]))
        .withColumns(id_cols)
        .select(*FACT_COLUMNS)
    )


def miscounted_jobs(records: DataFrame) -> DataFrame:
    """Find jobs whose query count is wrong when inferred by counting ``},{`` in their compact JSON.

    A fact build that relies on that count never finds the job's last query and loses its elapsed time.
    """
    batches, record = parse_batch_records(records)
    job = Json("job")
    query_counts = flatten(batches, record.elements("v.jobs"), "job").select(
        col("id_json").alias("id"),
        "job_no",
        job.length("queries").alias("num_queries"),
        (count_occurrences(to_json("job"), "},{") + 1).alias("text_count"),
        job.number("elapsed").alias("job_elapsed"),
    )
    return query_counts.filter("num_queries > 0 AND num_queries != text_count")


def count_queries_per_batch(records: DataFrame) -> DataFrame:
    """Return one row per batch record that has queries, with its header columns and ``num_queries``."""
    batches, record = parse_batch_records(records)
    return compute_once(batches, num_queries=_count_queries(record)).filter(
        col("num_queries") > 0
    )


def activity(records: DataFrame) -> DataFrame:
    """Return ``user_name``, ``ts`` and the ``queries`` count of each record with a known user and timestamp."""
    parsed, record = parse_valid_documents(records, "log_json")
    query_count = when(col("record_kind") == BATCH_KIND, _count_queries(record))
    return (
        with_header_columns(parsed, record)
        .filter((col("user_name") != ANONYMOUS_USER) & isnotnull("ts"))
        .select("user_name", "ts", coalesce(query_count, lit(0)).alias("queries"))
    )


def _count_queries(record: Json) -> Column:
    job_array = record.elements("v.jobs", "struct<queries: array<struct<>>>")
    return array_size(F.flatten(array_compact(job_array["queries"]))).cast("bigint")


def _explode_queries(job_rows: DataFrame) -> DataFrame:
    is_last = col("query_no") == col("num_queries") - 1
    return flatten(job_rows, col("queries"), "query").withColumns(
        {
            "id": col("id_json"),
            "elapsed_query": when(is_last, col("job_elapsed")).otherwise(0.0),
            "cache_hit": col("query.`cache-hit`"),
            "protocol_id": Json("query.`protocol-id`").integer(),
            "query_text": col("query.`query-compiled`"),
        }
    )
