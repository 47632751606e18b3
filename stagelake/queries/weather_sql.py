"""Standard weather views and reports in DuckDB SQL."""

from stagelake.queries.shared_sql import (
    CITY_READINGS,
    ENRICHED_TRIPS,
    WEATHER_READINGS,
    conditions_report,
    elements,
    integer,
    number,
    text,
    unnest_with_position,
)

WEATHER_OBSERVATIONS = f"""
SELECT time AS observation_time, city_id, city AS city_name,
       {text("doc", "city.country")} AS country, {number("doc", "city.coord.lat")} AS city_lat,
       {number("doc", "city.coord.lon")} AS city_lon, {integer("doc", "clouds.all")} AS clouds,
       kelvin - 273.15 AS temp_avg, kelvin_min - 273.15 AS temp_min, kelvin_max - 273.15 AS temp_max,
       conditions AS weather, {text("doc", "weather[0].description")} AS weather_desc,
       {text("doc", "weather[0].icon")} AS weather_icon, wind_dir, wind_speed
FROM {CITY_READINGS}"""

WEATHER_IN_MONTH = f"{WEATHER_OBSERVATIONS} WHERE strftime(time, '%Y-%m') = '2018-01'"

WEATHER_BY_CONDITION = f"""
SELECT line_text AS v, t, city, conditions FROM {WEATHER_READINGS}
WHERE city = 'New York' AND conditions = 'Snow'"""

CONDITION_FREQUENCY_BY_CITY = f"""
SELECT {text("listed", "main")} AS conditions,
       count(*) FILTER (city = 'New York') AS nyc_freq,
       count(*) FILTER (city = 'Seattle') AS seattle_freq,
       count(*) FILTER (city = 'San Francisco') AS san_fran_freq,
       count(*) FILTER (city = 'Miami') AS miami_freq,
       count(*) FILTER (city = 'Washington, D. C.') AS wash_freq
FROM (SELECT city, listed FROM {unnest_with_position(WEATHER_READINGS, elements("doc", "weather"), "listed")}
      WHERE year(t) = 2019)
GROUP BY conditions HAVING nyc_freq + seattle_freq + san_fran_freq + miami_freq + wash_freq > 0"""

HOURLY_WEATHER = f"""
SELECT observation_time, temp_avg_c, temp_min_c, temp_max_c, temp_avg_c * 9 / 5 + 32 AS temp_avg_f,
       temp_min_c * 9 / 5 + 32 AS temp_min_f, temp_max_c * 9 / 5 + 32 AS temp_max_f,
       wind_dir, wind_speed
FROM (SELECT date_trunc('hour', t) AS observation_time, avg(kelvin) - 273.15 AS temp_avg_c,
             min(kelvin_min) - 273.15 AS temp_min_c, max(kelvin_max) - 273.15 AS temp_max_c,
             avg(wind_dir) AS wind_dir, avg(wind_speed) AS wind_speed
      FROM {CITY_READINGS} GROUP BY ALL)"""


def with_weather(enriched_trips: str) -> str:
    """Build SQL that truncates enriched trip times to the hour and left joins weather on the start hour."""
    return f"""
        SELECT * FROM (
            SELECT date_trunc('hour', starttime) AS starttime,
                   date_trunc('hour', stoptime) AS stoptime, * EXCLUDE (starttime, stoptime)
            FROM {enriched_trips})
        LEFT JOIN ({HOURLY_WEATHER}) ON observation_time = starttime"""


TRIPS_WEATHER = with_weather(ENRICHED_TRIPS)

WEATHER_COVERAGE_GAPS = f"""
WITH hours AS (
    SELECT DISTINCT city_id, date_trunc('hour', time) AS seen
    FROM {WEATHER_READINGS} WHERE city_id IS NOT NULL AND time IS NOT NULL),
gaps AS (
    SELECT *, lag(seen) OVER (PARTITION BY city_id ORDER BY seen) + INTERVAL 1 HOUR AS gap_start,
           coalesce(date_diff('hour', gap_start, seen), 0) AS missing
    FROM hours)
SELECT city_id, min(seen) AS first_hour, max(seen) AS last_hour, count(*) AS observed_hours,
       count(*) FILTER (missing > 0) AS num_gaps, sum(missing)::BIGINT AS missing_hours,
       max(missing) AS longest_gap_hours,
       first(gap_start ORDER BY missing DESC, seen) FILTER (missing > 0) AS longest_gap_start
FROM gaps GROUP BY city_id"""

WEATHER_CORRECTIONS = f"""
WITH versions AS (
    SELECT city_id, time, kelvin, kelvin_min, kelvin_max, wind_dir, wind_speed, {number("doc", "clouds.all")},
           list_transform({elements("doc", "weather")},
                          lambda c: [{text("c", "main")}, {text("c", "description")}, {text("c", "icon")}]),
           count(*) AS copies
    FROM {WEATHER_READINGS} WHERE city_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL),
compared AS (SELECT *, count(*) OVER (PARTITION BY city_id, time) AS rivals FROM versions)
SELECT city_id, count(DISTINCT time) AS num_instants,
       count(DISTINCT time) FILTER (copies > 1) AS resent_instants,
       count(DISTINCT time) FILTER (rivals > 1) AS corrected_instants,
       (sum(copies) - num_instants)::BIGINT AS surplus_documents
FROM compared GROUP BY city_id"""

TRIPS_BY_CONDITION = conditions_report("trips_flat")

HOURLY_CONDITIONS_AND_TRIPS = f"""
SELECT * FROM (
    SELECT date_trunc('hour', time) AS start_hour, conditions, count(*) AS num_observations
    FROM {CITY_READINGS} GROUP BY ALL)
JOIN (SELECT date_trunc('hour', starttime) AS start_hour, count(*) AS num_trips
      FROM trips_flat GROUP BY ALL) USING (start_hour)"""

RIDERSHIP_BY_TEMPERATURE = f"""
WITH hours AS (
    SELECT date_trunc('hour', t) AS observed,
           floor(round(avg(kelvin) - 273.15, 6) / 5)::BIGINT * 5 AS band_c
    FROM {CITY_READINGS} WHERE t IS NOT NULL AND kelvin IS NOT NULL GROUP BY ALL)
SELECT band_c, count(DISTINCT observed) AS num_hours, count(starttime) AS num_trips,
       num_trips / num_hours AS trips_per_hour
FROM hours LEFT JOIN trips ON date_trunc('hour', starttime) = observed GROUP BY band_c"""

WET_WEATHER_EFFECT = f"""
WITH observed AS (
    SELECT date_trunc('hour', t) AS seen,
           count(*) FILTER (conditions IN ('Drizzle', 'Rain', 'Snow', 'Thunderstorm')) * 2
           > count(*) AS is_wet
    FROM {CITY_READINGS} WHERE t IS NOT NULL AND conditions IS NOT NULL GROUP BY seen),
hours AS (
    SELECT seen, is_wet, [year(seen), quarter(seen), hour(seen), isodow(seen) // 6] AS kind,
           count(starttime) AS rides
    FROM observed LEFT JOIN trips ON date_trunc('hour', starttime) = seen GROUP BY ALL),
dry AS (SELECT kind, avg(rides) AS usual FROM hours WHERE NOT is_wet GROUP BY kind)
SELECT quarter(seen) AS quarter, count(*) AS wet_hours, sum(rides)::BIGINT AS wet_trips,
       sum(usual) AS trips_if_dry
FROM hours JOIN dry USING (kind) WHERE is_wet GROUP BY ALL"""

TRIP_LATEST_WEATHER = f"""
WITH chosen AS (
    SELECT t, conditions, kelvin FROM {CITY_READINGS} WHERE t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t ORDER BY file_path DESC, line_no DESC) = 1),
nearest AS (
    SELECT *, starttime - t <= INTERVAL 3 HOUR AS is_fresh
    FROM trips ASOF LEFT JOIN chosen ON starttime >= t)
SELECT starttime, start_station_id, bikeid, if(is_fresh, t, NULL) AS observation_time,
       if(is_fresh, conditions, NULL) AS conditions, if(is_fresh, kelvin - 273.15, NULL) AS temp_c
FROM nearest"""

RIDE_WEATHER_CHANGES = f"""
WITH hours AS (
    SELECT observed, first(conditions ORDER BY votes DESC, conditions) AS conditions
    FROM (SELECT date_trunc('hour', t) AS observed, conditions, count(*) AS votes
          FROM {CITY_READINGS} WHERE conditions IS NOT NULL GROUP BY ALL)
    GROUP BY observed)
SELECT a.conditions AS start_conditions, b.conditions AS stop_conditions, count(*) AS num_trips,
       count(*) FILTER (date_trunc('hour', starttime) != date_trunc('hour', stoptime)) AS crossing_trips
FROM trips LEFT JOIN hours AS a ON a.observed = date_trunc('hour', starttime)
LEFT JOIN hours AS b ON b.observed = date_trunc('hour', stoptime)
GROUP BY ALL"""
