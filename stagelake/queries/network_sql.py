"""DuckDB queries for the station network reports that can be expressed in SQL."""

_TRIPS_WITH_ROUTE = "(SELECT * FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL)"

STATION_DAILY_FLOW = """
WITH leaving AS (
    SELECT start_station_id AS station_id, starttime::DATE AS flow_date, count(*) AS n
    FROM trips GROUP BY ALL),
coming AS (
    SELECT end_station_id AS station_id, stoptime::DATE AS flow_date, count(*) AS n
    FROM trips GROUP BY ALL)
SELECT station_id, flow_date, coalesce(leaving.n, 0) AS departures,
       coalesce(coming.n, 0) AS arrivals, arrivals - departures AS net_flow,
       (sum(net_flow) OVER (PARTITION BY station_id ORDER BY flow_date))::BIGINT AS running_net
FROM leaving FULL JOIN coming USING (station_id, flow_date)
WHERE station_id IS NOT NULL AND flow_date IS NOT NULL"""

TOP_ROUTES_BY_MONTH = f"""
SELECT start_month,
       row_number() OVER (PARTITION BY start_month
                          ORDER BY num_trips DESC, start_station_id, end_station_id) AS position,
       start_station_id, end_station_id, num_trips,
       num_trips / sum(num_trips) OVER (PARTITION BY start_month) AS trip_share, avg_duration_mins
FROM (SELECT date_trunc('month', starttime)::DATE AS start_month, start_station_id, end_station_id,
             count(*) AS num_trips, avg(tripduration) / 60 AS avg_duration_mins
      FROM {_TRIPS_WITH_ROUTE} WHERE starttime IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10"""

APPROX_FREQUENT_ROUTES = f"""
SELECT start_station_id, end_station_id, count(*) AS approx_trips
FROM {_TRIPS_WITH_ROUTE} GROUP BY ALL HAVING count(*) * 1000 >= (SELECT count(*) FROM {_TRIPS_WITH_ROUTE})"""

BIKE_RELOCATIONS = """
WITH rides AS (
    SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id
    FROM trips WHERE bikeid IS NOT NULL AND starttime IS NOT NULL),
steps AS (
    SELECT *, lag(end_station_id) OVER (
        PARTITION BY bikeid ORDER BY starttime, stoptime, start_station_id, end_station_id) AS left_at
    FROM rides)
SELECT left_at AS from_station_id, start_station_id AS to_station_id, count(*) AS num_moves,
       count(DISTINCT bikeid) AS num_bikes, max(starttime) AS last_move
FROM steps WHERE left_at != start_station_id GROUP BY ALL"""

STATION_NEIGHBOURHOODS = """
WITH RECURSIVE routes AS (
    SELECT start_station_id AS a, end_station_id AS b, count(*) AS n
    FROM trips WHERE start_station_id != end_station_id GROUP BY ALL),
links AS (SELECT a, first(b ORDER BY n DESC, b) AS b FROM routes GROUP BY a),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (
    SELECT a AS station_id, a AS other FROM (SELECT a FROM routes UNION SELECT b FROM routes)
    UNION SELECT station_id, b FROM reach JOIN both_ways ON a = other)
SELECT station_id, b AS main_destination, min(other) AS neighbourhood_id,
       count(*) AS neighbourhood_size
FROM reach LEFT JOIN links ON a = station_id GROUP BY ALL"""

OVERLAPPING_RIDES = """
SELECT *, lag(stoptime) OVER (
    PARTITION BY bikeid ORDER BY starttime, stoptime, start_station_id, end_station_id) AS previous_stop
FROM (SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id
      FROM trips WHERE bikeid IS NOT NULL)
QUALIFY starttime < previous_stop"""

FLEET_PEAKS = """
WITH rides AS (
    SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id
    FROM trips WHERE starttime <= stoptime),
touched AS (
    SELECT *, unnest(generate_series(date_trunc('month', starttime), stoptime, INTERVAL 1 MONTH)) AS first_day
    FROM rides),
steps AS (
    SELECT first_day::DATE AS start_month, unnest([1, -1]) AS step,
           unnest([greatest(starttime, first_day), least(stoptime, first_day + INTERVAL 1 MONTH)]) AS instant
    FROM touched),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY start_month ORDER BY instant, step DESC) AS level FROM steps)
SELECT start_month, count(*) // 2 AS num_rides, max(level)::BIGINT AS peak_rides,
       first(instant ORDER BY level DESC, instant) AS peak_time
FROM levels GROUP BY start_month"""

STATION_VERSIONS = """
WITH sightings (station_id, station_name, station_latitude, station_longitude, seen) AS (
    SELECT COLUMNS('^start_station'), starttime FROM trips_flat
    UNION ALL SELECT COLUMNS('^end_station'), stoptime FROM trips_flat),
instants AS (
    SELECT *, (station_name, station_latitude, station_longitude) AS looks
    FROM sightings WHERE COLUMNS(*) IS NOT NULL AND station_latitude != 0 AND station_longitude != 0
    QUALIFY row_number() OVER (PARTITION BY station_id, seen ORDER BY looks) = 1),
changes AS (
    SELECT * FROM instants QUALIFY looks IS DISTINCT FROM lag(looks) OVER (PARTITION BY station_id ORDER BY seen))
SELECT * EXCLUDE (seen, looks), seen AS valid_from,
       lead(seen) OVER (PARTITION BY station_id ORDER BY seen) AS valid_to
FROM changes"""

TRIPS_STATIONS_AS_OF = f"""
WITH versions AS (
    SELECT *, if(valid_from = min(valid_from) OVER (PARTITION BY station_id), TIMESTAMP '0001-01-01', valid_from)
              AS since
    FROM ({STATION_VERSIONS}))
SELECT starttime, stoptime, start_station_id, end_station_id, bikeid,
       a.station_name AS start_station_name, a.station_latitude AS start_station_latitude,
       a.station_longitude AS start_station_longitude, b.station_name AS end_station_name,
       b.station_latitude AS end_station_latitude, b.station_longitude AS end_station_longitude
FROM trips ASOF LEFT JOIN versions AS a ON a.station_id = start_station_id AND starttime >= a.since
ASOF LEFT JOIN versions AS b ON b.station_id = end_station_id AND stoptime >= b.since"""
