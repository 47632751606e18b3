"""DuckDB SQL for the fact tables, reports and ad hoc queries on the log staging table."""

from stagelake.queries import shared_sql
from stagelake.queries.shared_sql import (
    LOG_DOCUMENTS,
    elements,
    integer,
    number,
    owner_columns,
    text,
)

_HEADERS = shared_sql.headers(LOG_DOCUMENTS)
_BATCHES = shared_sql.select_batch_records(LOG_DOCUMENTS)
_QUERY_FACTS = f"""(
    SELECT * REPLACE ({text("doc", "pid")} AS pid), id_json AS id, {owner_columns("job")},
           {integer("job", "query-id")} AS query_id, {number("job", "elapsed")} AS job_elapsed,
           if(query_no + 1 = json_array_length(job, '$.queries'), job_elapsed, 0) AS elapsed_query,
           {text("query", "cache-hit")} AS cache_hit, {text("query", "query-compiled")} AS query_text
    FROM {shared_sql.facts(LOG_DOCUMENTS)})"""
_TIMING_COLUMNS = f"""{number("doc", "v.elapsed")} AS elapsed,
    {number("doc", "v.elapsed-sum")} AS elapsed_sum, {integer("doc", "v.job-count")} AS job_count"""

LOG_QUERY_FACTS = f"""
SELECT id, ts, log_date, log_time, pid, tid, sev, req, sess, site, user_name, record_kind,
       {_TIMING_COLUMNS}, query_id, elapsed_query, dashboard, sheet, qptype, cache_hit,
       row_number() OVER (PARTITION BY id, query_id ORDER BY job_no, query_no) AS query_subid,
       {integer("query", "protocol-id")} AS protocol_id, query_text
FROM {_QUERY_FACTS}"""

LOG_PROCESS_QUERIES = f"""
SELECT id, job_no, query_no, ts, tid, req, sess, user_name, dashboard, sheet, cache_hit, query_text
FROM {_QUERY_FACTS} WHERE pid = '13276'"""

SESSION_SUMMARY = STORED_SESSION_SUMMARY = shared_sql.sessions(LOG_DOCUMENTS)

SESSION_SUMMARY_REFRESH = shared_sql.sessions(
    f"(SELECT *, dts_json = (SELECT max(dts_json) FROM log_records) AS is_new FROM {LOG_DOCUMENTS})",
    """, CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
              ELSE 'unchanged' END AS merge_action""",
)

LOG_JOB_COUNT_AUDIT = f"""
SELECT id_json AS id, job_no, len({elements("job", "queries")}) AS num_queries,
       len(string_split(job::VARCHAR, '}},{{')) AS text_count,
       {number("job", "elapsed")} AS job_elapsed
FROM {shared_sql.jobs(LOG_DOCUMENTS)} WHERE num_queries > 0 AND num_queries != text_count"""

DASHBOARD_TIME_AND_CACHE = f"""
SELECT site, dashboard, sheet, count(*) FILTER (query_no = 0) AS num_jobs, count(*) AS num_queries,
       count(DISTINCT user_name) AS num_users,
       sum(job_elapsed) FILTER (query_no = 0) AS total_seconds, max(job_elapsed) AS max_seconds,
       count(*) FILTER (cache_hit = 'hit') / count(*) AS hit_share
FROM {_QUERY_FACTS} GROUP BY site, dashboard, sheet"""

MOST_MISSED_QUERY_TEXTS = f"""
SELECT site, row_number() OVER (PARTITION BY site ORDER BY misses DESC, query_text) AS position,
       query_text, runs, misses, num_sessions
FROM (SELECT site, query_text, count(*) AS runs, count(*) FILTER (cache_hit = 'miss') AS misses,
             count(DISTINCT sess) AS num_sessions
      FROM {_QUERY_FACTS} WHERE query_text IS NOT NULL GROUP BY site, query_text)
WHERE misses > 0 QUALIFY position <= 10"""

PEAK_CONCURRENT_SESSIONS = f"""
WITH sessions AS (
    SELECT site, sess, min(ts) AS opened, max(ts) AS closed
    FROM {_HEADERS} WHERE ts IS NOT NULL AND sess != '-' GROUP BY ALL),
levels AS (
    SELECT a.site, a.sess, a.opened, count(*) AS level
    FROM sessions a JOIN sessions b
      ON a.site IS NOT DISTINCT FROM b.site AND a.opened BETWEEN b.opened AND b.closed
    GROUP BY ALL)
SELECT site, count(*) AS num_sessions, max(level) AS peak_sessions,
       first(opened ORDER BY level DESC, opened) AS peak_time
FROM levels GROUP BY site"""

JSON_PATH_PROFILE = rf"""
SELECT replace(regexp_replace(fullkey, '\[\d+\]', '[]', 'g'), '"', '') AS json_path,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS value_kind,
       count(*) AS num_values, count(DISTINCT id_json) AS num_records
FROM {LOG_DOCUMENTS} AS documents, json_tree(documents.doc) GROUP BY ALL"""

BATCH_LOG_RECORDS = f"SELECT id_json, log_json, dts_json FROM {_BATCHES}"

BATCH_TIMINGS = f"SELECT id_json, {_TIMING_COLUMNS} FROM {_BATCHES}"

WRAPPED_JOB_LISTS = f"""
SELECT id_json, len({elements(f"TRY_CAST({text('doc', 'v.jobs')} AS JSON)", "")}) AS num_jobs
FROM {_BATCHES} WHERE json_type(doc, '$.v.jobs') = 'VARCHAR' AND num_jobs IS NOT NULL"""

PROCESS_ID_SPELLINGS = f"""
SELECT pid, {text("doc", "pid")} AS pid_text, json_extract(doc, '$.pid')::VARCHAR AS pid_json,
       count(*) AS num_records
FROM {_HEADERS} GROUP BY ALL"""

RECORD_TIMES = (
    f"SELECT id_json, ts, dts_json FROM {shared_sql.headers(shared_sql.LOG_ROWS)}"
)

RECORDS_PER_DAY = f"""
SELECT log_date, record_kind, count(*) AS num_records FROM {_HEADERS} GROUP BY ALL"""

LOG_LOAD_REGISTER = (
    "SELECT dts_json, count(*) AS num_records FROM log_records GROUP BY ALL"
)

QUERY_CACHE_RESULTS = f"SELECT id, job_no, query_no, cache_hit FROM {_QUERY_FACTS}"

QUERY_TIMES = f"SELECT id, job_no, query_no, elapsed_query FROM {_QUERY_FACTS}"

REPEATED_QUERIES = f"""
SELECT id, job_no, query_no,
       row_number() OVER (PARTITION BY id, query_text ORDER BY job_no, query_no) AS run_no
FROM {_QUERY_FACTS}"""

_JSON_TYPE_COLUMNS = ", ".join(
    f"""CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE replace(lower(json_type(doc, '$.{path}')), 'varchar', 'string') END AS {name}"""
    for name, path in {
        "pid_kind": "pid",
        "user_kind": "user",
        "jobs_kind": "v.jobs",
    }.items()
)

LOG_STAGING_PARSED = f"SELECT id_json, dts_json, log_json, ts, pid, record_kind, {_JSON_TYPE_COLUMNS} FROM {_HEADERS}"
