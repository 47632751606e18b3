"""Shared DuckDB SQL fragments used to compute the expected query results.

They reimplement the CSV and JSON parsing rules independently on a different engine, so a bug in
the Spark code is unlikely to be repeated here.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from stagelake import schemas

_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\d{{4}}-\d\d-\d\d[ T]{_TIME_PATTERN}(\.\d{{1,6}})?"
_US_TIMESTAMP_PATTERN = rf"\d\d/\d\d/\d{{4}} {_TIME_PATTERN}"
_CSV_FIELD_PATTERN = r'"(?:[^"]|"")*"|(?:(?:[^",\\]|\\.)(?:[^,\\]|\\.)*)?'


def _strict_cast(value: str, pattern: str, type_name: str) -> str:
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN TRY_CAST({value} AS {type_name}) END"


def _json_path(path: str) -> str:
    return f"'$.{path}'" if path else "'$'"


def text(document: str, path: str) -> str:
    """Extract the value at a JSON path as a string."""
    return f"json_extract_string({document}, {_json_path(path)})"


def number(document: str, path: str) -> str:
    """Extract the value at a JSON path as a double."""
    return _strict_cast(text(document, path), _NUMBER_PATTERN, "DOUBLE")


def integer(document: str, path: str) -> str:
    """Extract the value at a JSON path as an integer."""
    return f"""CASE WHEN json_type({document}, {_json_path(path)}) = 'DOUBLE'
        THEN TRY_CAST(trunc({number(document, path)}) AS BIGINT)
        ELSE {_strict_cast(text(document, path), _INTEGER_PATTERN, "BIGINT")} END"""


def time(document: str, path: str) -> str:
    """Extract the value at a JSON path as a UTC timestamp."""
    epoch_seconds = number(document, path)
    return f"""CASE WHEN json_type({document}, {_json_path(path)}) = 'VARCHAR'
        THEN {_strict_cast(text(document, path), _ISO_TIMESTAMP_PATTERN, "TIMESTAMP")}
        WHEN {epoch_seconds} BETWEEN -62135596800 AND 253402300799 AND {epoch_seconds} % 1 = 0
        THEN make_timestamp(CAST({epoch_seconds} AS BIGINT) * 1000000) END"""


def elements(document: str, path: str) -> str:
    """Extract the array at a JSON path as a list, or null if the value is not an array."""
    return f"""CASE WHEN json_type({document}, {_json_path(path)}) = 'ARRAY'
        THEN json_extract({document}, {_json_path(path)[:-1]}[*]') END"""


def to_eastern_time(utc_timestamp: str) -> str:
    """Convert a UTC timestamp to US Eastern local time."""
    return f"timezone('America/New_York', timezone('UTC', {utc_timestamp}))"


def parse_json_lines(table: str, column: str = "line_text") -> str:
    """Parse a JSON column into ``doc``, which is null for malformed JSON or duplicate keys."""
    return f"""(
        SELECT * EXCLUDE (parsed),
               CASE WHEN (SELECT count(*) = count(DISTINCT fullkey) FROM json_tree(parsed))
                    THEN parsed END AS doc
        FROM (SELECT *, CASE WHEN json_valid({column}) THEN {column}::JSON END AS parsed
              FROM {table}))"""


def parse_csv_lines(table: str, schema: StructType) -> str:
    """Parse staged CSV lines into typed columns, with ``reason`` and error details for invalid lines."""
    typed_columns, error_cases = [], []
    for position, field in enumerate(schema, start=1):
        raw = f"fields[{position}]"
        us_timestamp = f"try_strptime({raw}, '%m/%d/%Y %H:%M:%S')"
        casts = {
            "string": raw,
            "bigint": _strict_cast(raw, _INTEGER_PATTERN, "BIGINT"),
            "double": _strict_cast(raw, _NUMBER_PATTERN, "DOUBLE"),
            "timestamp_ntz": f"""CASE WHEN regexp_full_match({raw}, '{_US_TIMESTAMP_PATTERN}') THEN {us_timestamp}
                ELSE {_strict_cast(raw, _ISO_TIMESTAMP_PATTERN, "TIMESTAMP")} END""",
        }
        typed_columns.append(f"{casts[field.dataType.simpleString()]} AS {field.name}")
        error_cases.append(
            f"WHEN {field.name} IS NULL AND {raw} IS NOT NULL THEN ['{field.name}', {raw}]"
        )
    return rf"""(
        WITH split AS (
            SELECT *, CASE WHEN regexp_full_match(',' || line_text, '(?s)(?:,(?:{_CSV_FIELD_PATTERN}))+')
                THEN list_transform(
                    regexp_extract_all(',' || line_text, '(?s),({_CSV_FIELD_PATTERN})', 1),
                    lambda f: nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"')
                                          ELSE regexp_replace(f, '(?s)\\(.)', '\1', 'g') END, ''))
                END AS fields
            FROM {table}),
        typed AS (SELECT *, {", ".join(typed_columns)} FROM split),
        checked AS (SELECT *, CASE {" ".join(error_cases)} END AS fault FROM typed)
        SELECT *, fault[1] AS column_name, fault[2] AS field_text,
               CASE WHEN fields IS NULL THEN 'malformed'
                    WHEN fault IS NOT NULL THEN 'unfit_value' END AS reason,
               reason IS NULL AND line_text != '' AS is_good
        FROM checked)"""


def names(schema: StructType) -> str:
    """Return a schema's column names as a select list."""
    return ", ".join(schema.fieldNames())


def with_stations(trips: str) -> str:
    """Join trips to their start and end stations."""
    return f"""(
        SELECT t.*, a.station_name AS start_station_name,
               a.station_latitude AS start_station_latitude,
               a.station_longitude AS start_station_longitude,
               b.station_name AS end_station_name, b.station_latitude AS end_station_latitude,
               b.station_longitude AS end_station_longitude
        FROM {trips} AS t, stations AS a, stations AS b
        WHERE a.station_id = t.start_station_id AND b.station_id = t.end_station_id)"""


def enrich_trips(trips: str) -> str:
    """Enrich trips with station and program attributes."""
    return f"""(
        SELECT * EXCLUDE (start_station_id, end_station_id, program_id, bikeid, usertype,
                          birth_year, gender, program_name),
               bikeid, usertype, birth_year, gender, program_name
        FROM {with_stations(trips)} JOIN programs USING (program_id))"""


def hourly_stats(trips_with_coordinates: str, condition: str = "true") -> str:
    """Compute the trip count, average duration in minutes and average distance by start hour."""
    return f"""
        SELECT date_trunc('hour', starttime) AS start_hour, count(*) AS num_trips,
               avg(tripduration) / 60 AS avg_duration_mins, avg({DISTANCE_KM}) AS avg_distance_km
        FROM {trips_with_coordinates} WHERE {condition} GROUP BY ALL"""


def headers(documents: str) -> str:
    """Add the header columns common to all log record kinds."""
    string_columns = ", ".join(
        f"{text('doc', key)} AS {key}" for key in ("tid", "sev", "req", "sess", "site")
    )
    return f"""(
        SELECT *, {time("doc", "ts")} AS ts, ts::DATE AS log_date,
               strftime(ts, '%H:%M:%S.%f') AS log_time, {integer("doc", "pid")} AS pid, {string_columns},
               {text("doc", "user")} AS user_name, {text("doc", "k")} AS record_kind
        FROM {documents})"""


def unnest_with_position(relation: str, array: str, alias: str) -> str:
    """Unnest a list into one row per element, named ``alias``, with its zero-based position."""
    return f"""(
        SELECT * EXCLUDE (items), unnest(items) AS {alias}, unnest(range(len(items))) AS {alias}_no
        FROM (SELECT *, {array} AS items FROM {relation}))"""


def select_batch_records(documents: str) -> str:
    """Select the batch summary log records, with their header columns."""
    return (
        f"(SELECT * FROM {headers(documents)} WHERE record_kind = 'qp-batch-summary')"
    )


def jobs(documents: str) -> str:
    """Unnest batch records into one row per job."""
    return unnest_with_position(
        select_batch_records(documents), elements("doc", "v.jobs"), "job"
    )


def facts(documents: str) -> str:
    """Unnest batch records into one row per query."""
    return unnest_with_position(jobs(documents), elements("job", "queries"), "query")


def owner_columns(job: str, prefix: str = "") -> str:
    """Return a job's three owner columns as a select list."""
    return f"""{text(job, prefix + "owner-dashboard")} AS dashboard,
        {text(job, prefix + "owner-worksheet")} AS sheet,
        {text(job, prefix + "owner-component")} AS qptype"""


def sessions(documents: str, extra_columns: str = "") -> str:
    """Summarize the logged sessions that have at least one query."""
    return f"""
        SELECT user_name, sess, min(ts) AS start_time, max(ts) AS end_time,
               date_diff('second', min(ts), max(ts)) AS duration, count(*) AS queries {extra_columns}
        FROM {facts(documents)} GROUP BY user_name, sess"""


def conditions_report(flat_trips: str) -> str:
    """Join trips to weather observations from the same hour and count the pairs by condition."""
    return f"""
        SELECT conditions, count(*) AS num_trips
        FROM {flat_trips} AS rides JOIN {CITY_READINGS} AS seen
          ON time_bucket(INTERVAL 1 HOUR, rides.starttime) = time_bucket(INTERVAL 1 HOUR, seen.time)
        WHERE conditions IS NOT NULL GROUP BY conditions"""


def restricted(trips: str, extra_columns: str = "") -> str:
    """Apply row filters and column masking to enriched trips for every entitled account."""
    masked_columns = ", ".join(
        f"CASE WHEN is_publisher THEN {name} ELSE 'REDACTED (' || md5({name}) || ')' END AS {name}"
        for name in ("start_station_name", "end_station_name")
    )
    return f"""
        SELECT account AS acct, program_name, date_trunc('hour', starttime) AS starttime_hr,
               {masked_columns} {extra_columns}
        FROM {trips} JOIN (
            SELECT *, bool_or(account_name = 'Publisher Account')
                      OVER (PARTITION BY account) AS is_publisher
            FROM entitlements WHERE account IS NOT NULL) ON program_name LIKE program_filter"""


DISTANCE_KM = """2 * 6371 * asin(sqrt(
    sin(radians(end_station_latitude - start_station_latitude) / 2) ** 2
    + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
    * sin(radians(end_station_longitude - start_station_longitude) / 2) ** 2))"""

TRIP_COLUMNS = names(schemas.TRIPS_SCHEMA)
FLAT_TRIP_COLUMNS = names(schemas.FLAT_TRIPS_SCHEMA)
TRIP_LINES = parse_csv_lines("stage_trips", schemas.TRIPS_SCHEMA)
FLAT_TRIP_LINES = parse_csv_lines("stage_trips_flat", schemas.FLAT_TRIPS_SCHEMA)
STAGED_TRIPS = f"(SELECT file_path, {TRIP_COLUMNS} FROM {TRIP_LINES} WHERE is_good)"
STAGED_FLAT_TRIPS = (
    f"(SELECT file_path, {FLAT_TRIP_COLUMNS} FROM {FLAT_TRIP_LINES} WHERE is_good)"
)

ENRICHED_TRIPS = enrich_trips("trips")
UNNAMED_PROGRAMS = "(SELECT program_id FROM programs WHERE program_name IS NULL)"
CLEANED_TRIPS = f"(SELECT * FROM trips ANTI JOIN {UNNAMED_PROGRAMS} USING (program_id))"

WEATHER_LINES = parse_json_lines("stage_weather")
WEATHER_READINGS = f"""(
    SELECT *, {integer("doc", "city.id")} AS city_id, {text("doc", "city.name")} AS city,
           {time("doc", "time")} AS time, {to_eastern_time("time")} AS t,
           {text("doc", "weather[0].main")} AS conditions, {number("doc", "main.temp")} AS kelvin,
           {number("doc", "main.temp_min")} AS kelvin_min,
           {number("doc", "main.temp_max")} AS kelvin_max,
           {number("doc", "wind.deg")} AS wind_dir, {number("doc", "wind.speed")} AS wind_speed
    FROM {WEATHER_LINES} WHERE doc IS NOT NULL)"""
CITY_READINGS = f"(SELECT * FROM {WEATHER_READINGS} WHERE city_id = 5128638)"

LOG_ROWS = parse_json_lines("log_records", "log_json")
LOG_DOCUMENTS = f"(SELECT * FROM {LOG_ROWS} WHERE doc IS NOT NULL)"
LOG_LINES = f"""(
    SELECT *, doc IS NULL AND line_text != '' AS is_bad,
           bool_or(is_bad) OVER (PARTITION BY file_path) AS in_bad_file,
           CASE WHEN doc IS NOT NULL THEN coalesce({elements("doc", "")}, [doc]) END AS records
    FROM {parse_json_lines("stage_logs")})"""
STAGED_RECORDS = f"""(
    SELECT file_path, line_no, record_no, in_bad_file, record AS doc
    FROM {unnest_with_position(LOG_LINES, "records", "record")})"""
LOADED_RECORDS = f"(SELECT * FROM {STAGED_RECORDS} WHERE NOT in_bad_file)"
