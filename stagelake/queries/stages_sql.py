"""DuckDB reference SQL for the staged file and export queries."""

from stagelake.queries import shared_sql
from stagelake.queries.shared_sql import (
    LOG_LINES,
    elements,
    headers,
    owner_columns,
    text,
    unnest_with_position,
)

_BATCHES = shared_sql.select_batch_records(shared_sql.STAGED_RECORDS)
_HEADER_COLUMNS = (
    "doc::VARCHAR AS log_json, ts, log_date, log_time, pid, tid, sev, req, sess, site"
)


def _parse_json_array(document: str, path: str) -> str:
    return elements(f"TRY_CAST({text(document, path)} AS JSON)", "")


def _select_exported_rows(table: str, *string_columns: str) -> str:
    normalized_columns = (
        rf"nullif(regexp_replace({name}, '[\r\n]', ' ', 'g'), '') AS {name}"
        for name in string_columns
    )
    return f"SELECT * REPLACE ({', '.join(normalized_columns)}) FROM {table}"


STAGE_LIST = " UNION ALL ".join(
    f"""SELECT '{name}' AS stage_name, file_path, count(*) AS num_lines,
               sum(strlen(line_text) + 1)::BIGINT AS text_bytes, file_path LIKE '%.gz' AS compressed
        FROM {name} GROUP BY file_path"""
    for name in ("stage_trips", "stage_trips_flat", "stage_weather", "stage_logs")
)

STAGED_TRIPS = f"SELECT * FROM {shared_sql.STAGED_TRIPS}"

STAGED_FLAT_TRIPS = f"SELECT * FROM {shared_sql.STAGED_FLAT_TRIPS}"

STAGED_WEATHER = f"SELECT file_path, city_id, time FROM {shared_sql.WEATHER_READINGS}"

STAGED_RECORD_KINDS = f"""
SELECT file_path, {text("doc", "k")} AS record_kind, count(*) AS num_records
FROM {shared_sql.STAGED_RECORDS} GROUP BY ALL"""

WEATHER_STAGE_SCAN = f"""
SELECT file_path, count(doc) AS num_documents,
       count(*) FILTER (doc IS NULL AND line_text != '') AS bad_lines,
       count(DISTINCT {shared_sql.integer("doc", "city.id")}) AS num_cities,
       min({shared_sql.time("doc", "time")}) AS first_time,
       max({shared_sql.time("doc", "time")}) AS last_time
FROM {shared_sql.WEATHER_LINES} WHERE starts_with(file_path, '2019/') GROUP BY file_path"""

LOG_FIRST_JOB = (
    f"SELECT {_HEADER_COLUMNS}, {owner_columns('doc', 'v.jobs[0].')} FROM {_BATCHES}"
)

_JOBS = unnest_with_position(_BATCHES, _parse_json_array("doc", "v.jobs"), "job")

LOG_QUERIES = f"""
SELECT {_HEADER_COLUMNS}, {owner_columns("job")}, {text("query", "query-compiled")} AS query_text
FROM {unnest_with_position(_JOBS, _parse_json_array("job", "queries"), "query")}"""

LOG_EXTERNAL_TABLE = f"""
SELECT log_date, log_time, pid, tid, sev, req, sess, site
FROM {headers(LOG_LINES)} WHERE doc IS NOT NULL AND ends_with(file_path, '.json')"""

STAGED_LOG_SEVERITIES = f"""
SELECT log_date, sev, count(*) AS num_lines FROM ({LOG_EXTERNAL_TABLE}) GROUP BY ALL"""

CSV_LOAD_VALIDATION = " UNION ALL ".join(
    f"""SELECT '{name}' AS stage_name, file_path, line_no, reason, column_name, field_text, line_text
        FROM {lines} WHERE reason IS NOT NULL"""
    for name, lines in (
        ("stage_trips", shared_sql.TRIP_LINES),
        ("stage_trips_flat", shared_sql.FLAT_TRIP_LINES),
    )
)

LOG_FILE_VALIDATION = f"""
SELECT file_path, if(bool_or(is_bad), 'skip', 'load') AS status, count(*) AS num_lines,
       count(*) FILTER (is_bad) AS bad_lines, min(line_no) FILTER (is_bad) AS first_bad_line,
       coalesce(sum(len(records)), 0)::BIGINT AS num_records
FROM {LOG_LINES} GROUP BY file_path"""

TRIPS_EXPORT = _select_exported_rows("trips", "usertype")

FLAT_TRIPS_EXPORT = _select_exported_rows(
    "trips_flat",
    "start_station_name",
    "end_station_name",
    "membership_type",
    "usertype",
)

LOG_EXPORT = f"""
SELECT id_json, dts_json, log_json, {text("doc", "k")} AS record_kind,
       len({elements("doc", "v.jobs")}) AS num_jobs
FROM {shared_sql.LOG_DOCUMENTS}"""
