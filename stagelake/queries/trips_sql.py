"""Standard trip reports in DuckDB SQL."""

from stagelake.queries.shared_sql import ENRICHED_TRIPS, hourly_stats, with_stations

HOURLY_TRIP_STATS = hourly_stats("trips_flat")

HOURLY_TRIP_STATS_STAR = hourly_stats(with_stations("trips"), "start_station_id < 200")

TRIPS_BY_MONTH = """
SELECT strftime(starttime, '%b') AS month_name, count(*) AS num_trips FROM trips_flat GROUP BY ALL"""

TRIPS_BY_WEEKDAY = """
SELECT strftime(starttime, '%a') AS day_name, count(*) AS num_trips FROM trips_flat GROUP BY ALL"""

TOP_STATIONS = """
SELECT row_number() OVER (ORDER BY rides DESC, station NULLS LAST) AS position, station, rides
FROM (SELECT start_station_name AS station, count(*) AS rides FROM trips_flat GROUP BY ALL)
QUALIFY position <= 20"""

TRIPS_ENRICHED = f"SELECT * FROM {ENRICHED_TRIPS}"

TRIPS_BY_PROGRAM = (
    f"SELECT program_name, count(*) AS num_trips FROM {ENRICHED_TRIPS} GROUP BY ALL"
)

RIDER_CUBE = f"""
SELECT grouping(trip_year, program_name, usertype, gender) AS rolled_up,
       trip_year, program_name, usertype, gender, count(*) AS num_trips,
       count(DISTINCT bikeid) AS num_bikes, avg(tripduration) / 60 AS avg_duration_mins
FROM (SELECT *, year(starttime) AS trip_year FROM {ENRICHED_TRIPS})
GROUP BY CUBE (trip_year, program_name, usertype, gender) HAVING count(*) > 0"""

TRIP_QUALITY_REPORT = """
WITH checked AS (
    SELECT *, t AS whole_row,
           (SELECT count(*) FROM stations WHERE station_id = start_station_id) AS starts,
           (SELECT count(*) FROM stations WHERE station_id = end_station_id) AS ends,
           (SELECT count(*) FROM programs p WHERE p.program_id = t.program_id) AS listed,
           (SELECT count(program_name) FROM programs p WHERE p.program_id = t.program_id) AS named
    FROM trips t)
SELECT year(starttime) AS trip_year, count(*) AS num_trips,
       count(*) - count(DISTINCT whole_row) AS repeated_rows,
       count(*) FILTER (starts = 0 OR ends = 0) AS no_station,
       count(*) FILTER (listed = 0) AS no_program,
       count(*) FILTER (named < listed) AS unnamed_program,
       count(*) FILTER (starts > 1 OR ends > 1 OR listed > 1) AS ambiguous_lookup,
       count(*) FILTER (coalesce(tripduration, 0) <= 0) AS bad_duration,
       count(*) FILTER (stoptime < starttime) AS stops_before_start
FROM checked GROUP BY trip_year"""
