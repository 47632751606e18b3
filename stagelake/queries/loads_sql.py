"""DuckDB SQL for the expected results of the load jobs and end-to-end pipelines."""

from stagelake.queries import shared_sql
from stagelake.queries.shared_sql import (
    LOADED_RECORDS,
    STAGED_FLAT_TRIPS,
    STAGED_TRIPS,
    TRIP_COLUMNS,
    TRIP_LINES,
    headers,
)
from stagelake.queries.weather_sql import WEATHER_OBSERVATIONS

_LOAD_NO = "if(starts_with(file_path, '2019/'), 1, 2)::BIGINT"

TRIPS_LOAD = f"SELECT * FROM {STAGED_TRIPS}"

RESENT_TRIP_FILES = f"""
SELECT file_path, count(*) AS num_rows, count(*) FILTER (place > 1) AS resent_rows
FROM (SELECT file_path, rank() OVER (PARTITION BY {TRIP_COLUMNS} ORDER BY file_path) AS place
      FROM {STAGED_TRIPS})
GROUP BY file_path"""

TRIP_LOAD_QUARANTINE = f"""
SELECT file_path, line_no, reason, column_name, field_text, line_text
FROM {TRIP_LINES} WHERE reason IS NOT NULL"""

FLAT_TRIPS_LOAD = f"SELECT * EXCLUDE (file_path) FROM {STAGED_FLAT_TRIPS}"

RIDE_DISTANCES_LOAD = f"""
SELECT bikeid, date_trunc('hour', starttime) AS start_hour, {shared_sql.DISTANCE_KM} AS distance_km
FROM {STAGED_FLAT_TRIPS}"""

FLAT_TRIPS_TRUNCATE_RELOAD = f"""
WITH loaded AS ({FLAT_TRIPS_LOAD})
SELECT step, if(step = 3, 'truncate', 'load') AS action,
       (SELECT count(DISTINCT file_path) FROM stage_trips_flat WHERE step IN (1, 4)) AS files_loaded,
       (SELECT count(*) FROM loaded WHERE step IN (1, 4)) AS rows_loaded,
       (SELECT count(*) FROM loaded WHERE step != 3) AS table_rows,
       (SELECT min(starttime) FROM loaded WHERE step != 3) AS first_start,
       (SELECT max(starttime) FROM loaded WHERE step != 3) AS last_start
FROM range(1, 5) AS steps(step)"""

RELOADED_WEATHER = f"""
SELECT 1::BIGINT AS load_no, file_path, 'loaded' AS status, count(doc) AS rows_loaded,
       count(*) FILTER (doc IS NULL AND line_text != '') AS bad_lines,
       count(*) FILTER (line_text = '') AS empty_lines
FROM {shared_sql.WEATHER_LINES} GROUP BY file_path"""

TRIPS_INCREMENTAL_LOAD = f"""
SELECT file_path, {_LOAD_NO} AS load_no, {TRIP_COLUMNS} FROM {STAGED_TRIPS}"""

TRIP_LOAD_RECORD = f"""
SELECT {_LOAD_NO} AS load_no, file_path, 'loaded' AS status,
       count(*) FILTER (is_good) AS rows_loaded, count(reason) AS bad_lines,
       count(*) FILTER (line_text = '') AS empty_lines
FROM {TRIP_LINES} GROUP BY file_path"""

CLEAN_TRIP_FILES_LOAD = f"""
SELECT file_path, {TRIP_COLUMNS} FROM {TRIP_LINES}
QUALIFY is_good AND count(reason) OVER (PARTITION BY file_path) = 0"""

TRIPS_LOAD_ALL_OR_NOTHING = f"""
SELECT regexp_extract(file_path, '^([^/]*)/', 1) AS folder,
       if(count(reason) = 0, 'loaded', 'failed') AS status, count(DISTINCT file_path) AS num_files,
       count(DISTINCT file_path) FILTER (reason IS NOT NULL) AS bad_files, count(reason) AS bad_lines,
       if(count(reason) = 0, count(*) FILTER (is_good), 0) AS rows_loaded
FROM {TRIP_LINES} GROUP BY folder"""

WEATHER_LOAD = (
    f"SELECT file_path, line_text AS v, t, city_id FROM {shared_sql.WEATHER_READINGS}"
)

LOADED_WEATHER_OBSERVATIONS = WEATHER_OBSERVATIONS

LOG_STAGING_LOAD = f"""
SELECT doc::VARCHAR AS log_json, file_path, record_kind, req FROM {headers(LOADED_RECORDS)}"""

LOG_STAGING_APPEND = f"""
SELECT id_json, false AS is_new, ts, req, record_kind FROM {headers(shared_sql.LOG_ROWS)}
UNION ALL
SELECT (SELECT coalesce(max(id_json), 0) FROM log_records)
       + row_number() OVER (ORDER BY file_path, line_no, record_no), true, ts, req, record_kind
FROM {headers(LOADED_RECORDS)}"""

TRIPS_STAGE_TO_REPORT = shared_sql.hourly_stats(
    shared_sql.with_stations(STAGED_TRIPS), "start_station_id < 200"
)

FLAT_STAGE_TO_CONDITIONS = shared_sql.conditions_report(STAGED_FLAT_TRIPS)

LOG_STAGE_TO_SESSIONS = shared_sql.sessions(LOADED_RECORDS)

WEATHER_DEV_PROMOTION = f"""
WITH sizes (object_name, kind, row_count) AS (
    SELECT 'trips', 'star', count(*) FROM trips
    UNION ALL SELECT 'stations', 'star', count(*) FROM stations
    UNION ALL SELECT 'programs', 'star', count(*) FROM programs
    UNION ALL SELECT 'weather', 'weather', count(doc) FROM {shared_sql.WEATHER_LINES}
    UNION ALL SELECT 'trips_weather', 'view', count(*) FROM {shared_sql.ENRICHED_TRIPS}),
places (phase, database_name, kinds) AS (VALUES
    ('cloned', 'prod', ['star']), ('cloned', 'dev', ['star']),
    ('loaded', 'prod', ['star']), ('loaded', 'dev', ['star', 'weather']),
    ('promoted', 'prod', ['star', 'weather', 'view']))
SELECT phase, database_name, object_name, row_count
FROM places JOIN sizes ON list_contains(kinds, kind)"""
