"""DuckDB SQL equivalents of the table change and recovery queries."""

from stagelake.queries.shared_sql import (
    CLEANED_TRIPS,
    ENRICHED_TRIPS,
    WEATHER_READINGS,
    TRIP_COLUMNS,
    enrich_trips,
)

_CURRENT_TRIPS = f"(SELECT * FROM {CLEANED_TRIPS} UNION ALL SELECT * FROM trips_added)"


def _rides_per_program(
    label_column: str, cleaned_label: str, original_label: str
) -> str:
    return f"""
        SELECT {label_column}, program_name, count(*) AS num_trips
        FROM (SELECT '{cleaned_label}' AS {label_column}, program_name FROM {enrich_trips(CLEANED_TRIPS)}
              UNION ALL SELECT '{original_label}', program_name FROM {ENRICHED_TRIPS})
        GROUP BY ALL"""


RIDE_DAYS_TABLE = """
SELECT bikeid::VARCHAR AS bike, starttime::DATE AS ride_date, tripduration::DOUBLE AS seconds
FROM trips"""

ENRICHED_TRIPS_TABLE = f"SELECT * FROM {ENRICHED_TRIPS}"

TRIPS_WITH_ADDITIONS = "SELECT * FROM trips UNION ALL SELECT * FROM trips_added"

TRIPS_WITH_PLAUSIBLE_BIRTHS = """
SELECT * REPLACE (if(birth_year >= 1900, birth_year, NULL) AS birth_year) FROM trips"""

TRIPS_AFTER_CLEANUP = f"SELECT * FROM {CLEANED_TRIPS}"

TRIPS_BEFORE_CLEANUP = RESTORED_TRIPS = "SELECT * FROM trips"

DELETED_TRIPS_RESTORE = _rides_per_program("phase", "deleted", "restored")

CLEANUP_IN_CLONED_DATABASE = _rides_per_program("database_name", "dev", "prod")

DELETED_TRIPS_RECOVER = (
    f"FROM {_CURRENT_TRIPS} UNION ALL (FROM trips EXCEPT FROM {_CURRENT_TRIPS})"
)

RECOVERED_TRIP_COPIES = (
    f"FROM {_CURRENT_TRIPS} UNION ALL (FROM trips EXCEPT ALL FROM {_CURRENT_TRIPS})"
)

SNAPSHOT_COMPARE = f"""
SELECT *, (SELECT count(*) FROM {_CURRENT_TRIPS}) AS current_table_state
FROM (SELECT 1::BIGINT AS statement_no, 'delete' AS action, count(*) AS earlier_table_state FROM trips
      UNION ALL SELECT 2, 'insert', count(*) FROM {CLEANED_TRIPS})"""

TRIPS_CHANGE_FEED = f"""
SELECT {TRIP_COLUMNS}, count(*) FILTER (state = 1) AS copies_before,
       count(*) FILTER (state = 2) AS copies_after,
       if(copies_after > copies_before, 'insert', 'delete') AS change_type
FROM (SELECT *, 1 AS state FROM trips UNION ALL SELECT *, 2 FROM {_CURRENT_TRIPS})
GROUP BY {TRIP_COLUMNS} HAVING copies_before != copies_after"""

PROGRAM_SUMMARY_REFRESH = f"""
SELECT program_id, date_trunc('month', starttime)::DATE AS start_month, count(*) AS num_trips,
       sum(tripduration)::BIGINT AS total_seconds, min(starttime) AS first_start,
       max(starttime) AS last_start
FROM {_CURRENT_TRIPS} GROUP BY ALL"""

STATIONS_UPSERT = """
WITH sightings (station_id, name, latitude, longitude, seen) AS (
    SELECT COLUMNS('^start_station'), starttime FROM trips_flat
    UNION ALL SELECT COLUMNS('^end_station'), stoptime FROM trips_flat),
chosen AS (
    SELECT station_id, name, latitude, longitude FROM sightings
    WHERE station_id IS NOT NULL AND name IS NOT NULL AND seen IS NOT NULL
      AND latitude != 0 AND longitude != 0
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY seen DESC, name, latitude, longitude) = 1)
SELECT *, 'kept' AS merge_action FROM stations ANTI JOIN chosen USING (station_id)
UNION ALL
SELECT *, if(station_id IN (SELECT station_id FROM stations), 'replaced', 'inserted') FROM chosen"""

TABLE_UNDROP = f"""
WITH stored (table_name, row_count, first_time, last_time) AS (
    SELECT 'trips', count(*), min(starttime), max(starttime) FROM trips
    UNION ALL SELECT 'weather', count(*), min(time), max(time) FROM {WEATHER_READINGS})
SELECT unnest(['stored', 'undropped']) AS phase, table_name, true AS readable,
       row_count, first_time, last_time
FROM stored
UNION ALL SELECT 'dropped', table_name, false, NULL, NULL, NULL FROM stored"""

FLAT_TRIPS_TO_STAR = f"""
WITH listed AS (
    SELECT program_name, min(program_id) AS program_id FROM programs WHERE program_id IS NOT NULL GROUP BY 1),
added AS (
    SELECT membership_type AS program_name,
           (SELECT coalesce(max(program_id), 0) FROM programs) + row_number() OVER (ORDER BY membership_type)
    FROM (SELECT DISTINCT membership_type FROM trips_flat WHERE membership_type IS NOT NULL)
    ANTI JOIN listed ON listed.program_name = membership_type)
SELECT *, false AS from_flat FROM trips
UNION ALL
SELECT {TRIP_COLUMNS}, true
FROM trips_flat LEFT JOIN (FROM listed UNION ALL FROM added) ON program_name = membership_type"""
