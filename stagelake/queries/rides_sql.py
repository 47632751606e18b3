"""DuckDB reference SQL for the ad hoc trip queries."""

from stagelake.queries.shared_sql import (
    DISTANCE_KM,
    ENRICHED_TRIPS,
    TRIP_COLUMNS,
    UNNAMED_PROGRAMS,
    with_stations,
)

_ROUTE_COUNTS = "(SELECT start_station_id, end_station_id, count(*) AS num_trips FROM trips GROUP BY ALL)"
_ORDER_BY_DURATION_DESC = f"ORDER BY tripduration DESC NULLS LAST, {TRIP_COLUMNS}"

TRIPS_WITH_MINUTES_AND_AGE = """
SELECT *, tripduration / 60 AS minutes, year(starttime) - birth_year AS rider_age FROM trips"""

FALSE_STARTS = (
    "SELECT * FROM trips WHERE start_station_id = end_station_id AND tripduration < 300"
)

UNRETURNED_RIDES = """
SELECT * FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NULL"""

LONG_DISTANCE_RIDES = f"""
SELECT starttime, start_station_id, end_station_id, {DISTANCE_KM} AS distance_km
FROM trips_flat WHERE distance_km > 4"""

DURATION_MISMATCHES = """
SELECT bikeid, starttime, tripduration, date_diff('second', starttime, stoptime) AS clock_seconds
FROM trips WHERE clock_seconds != tripduration"""

TABLE_SIZES = """
SELECT (SELECT count(*) FROM trips) AS num_trips, (SELECT count(*) FROM stations) AS num_stations,
       (SELECT count(*) FROM programs) AS num_programs"""

ENRICHED_TRIP_COUNT = f"SELECT count(*) AS num_trips FROM {ENRICHED_TRIPS}"

FILLED_TRIP_COLUMNS = "SELECT count(COLUMNS(*)) FROM trips"

BUSIEST_STATION_BY_DAY = """
SELECT start_station_id, starttime::DATE AS start_date, count(*) AS num_trips
FROM trips
WHERE start_station_id = (SELECT start_station_id FROM trips WHERE start_station_id IS NOT NULL
                          GROUP BY start_station_id ORDER BY count(*) DESC, start_station_id LIMIT 1)
GROUP BY ALL"""

BUSY_DAYS = """
SELECT *, avg(num_trips) OVER (PARTITION BY year(start_date)) AS usual_trips
FROM (SELECT starttime::DATE AS start_date, count(*) AS num_trips FROM trips GROUP BY ALL)
QUALIFY num_trips > usual_trips"""

PROGRAM_REACH = f"""
SELECT program_name, count(DISTINCT start_station_name) AS num_stations
FROM {ENRICHED_TRIPS} GROUP BY ALL"""

DEPARTURES_PER_STATION = """
SELECT station_id, station_name, count(*) AS departures
FROM trips JOIN stations ON station_id = start_station_id GROUP BY ALL"""

ROUTES_PER_PROGRAM = f"""
SELECT program_name, start_station_name, end_station_name, count(*) AS num_trips
FROM {ENRICHED_TRIPS} GROUP BY ALL"""

TRIPS_WITH_PROGRAM_NAMES = "SELECT * FROM trips LEFT JOIN programs USING (program_id)"

TRIPS_OF_UNNAMED_PROGRAMS = (
    f"SELECT * FROM trips SEMI JOIN {UNNAMED_PROGRAMS} USING (program_id)"
)

STATION_LOOKUP_COVERAGE = """
SELECT start_listed, end_listed, count(*) AS num_trips
FROM (SELECT EXISTS (FROM stations WHERE station_id = start_station_id) AS start_listed,
             EXISTS (FROM stations WHERE station_id = end_station_id) AS end_listed FROM trips)
GROUP BY ALL"""

RIDES_PER_RIDER_GROUP = """
SELECT usertype, floor(birth_year / 10)::BIGINT * 10 AS birth_decade, count(*) AS num_trips
FROM trips GROUP BY ALL"""

MEAN_RIDE_BY_USER_TYPE = f"""
SELECT usertype, avg(tripduration) / 60 AS avg_duration_mins, avg({DISTANCE_KM}) AS avg_distance_km
FROM trips_flat GROUP BY ALL"""

BIKE_SERVICE_SPANS = """
SELECT bikeid, min(starttime) AS first_start, max(starttime) AS last_start,
       min(tripduration) AS shortest_seconds, max(tripduration) AS longest_seconds
FROM trips GROUP BY ALL"""

GENDER_BY_USER_TYPE = """
SELECT usertype, count(*) FILTER (gender = 0) AS gender_0, count(*) FILTER (gender = 1) AS gender_1,
       count(*) FILTER (gender = 2) AS gender_2
FROM trips GROUP BY usertype"""

RIDE_SHAPES = """
SELECT usertype, if(start_station_id = end_station_id, 'round trip', 'one way') AS shape,
       count(*) AS num_trips
FROM trips GROUP BY ALL"""

PEAK_HOUR_PER_MONTH = """
SELECT * FROM (
    SELECT date_trunc('month', starttime)::DATE AS start_month,
           date_trunc('hour', starttime) AS peak_hour, count(*) AS num_trips
    FROM trips WHERE starttime IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY start_month ORDER BY num_trips DESC, peak_hour) = 1"""

RIDES_PER_YEAR = """
SELECT year(starttime) AS trip_year, count(*) AS num_trips FROM trips GROUP BY ALL"""

ROUTE_LENGTHS = f"""
SELECT start_station_id, end_station_id, num_trips, {DISTANCE_KM} AS distance_km
FROM {with_stations(_ROUTE_COUNTS)}"""

ROUTE_LABELS = """
SELECT start_station_name || ' to ' || end_station_name AS route, count(*) AS num_trips
FROM trips_flat GROUP BY ALL"""

TRIPS_LONGEST_FIRST = f"SELECT * FROM trips {_ORDER_BY_DURATION_DESC}"

LONGEST_RIDES = f"""
SELECT row_number() OVER ({_ORDER_BY_DURATION_DESC}) AS position, * FROM trips QUALIFY position <= 20"""

UNSEEN_ADDED_TRIPS = "SELECT * FROM trips_added EXCEPT SELECT * FROM trips"
