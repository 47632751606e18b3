"""DuckDB SQL equivalents of the city weather queries."""

from stagelake.queries.shared_sql import (
    WEATHER_READINGS,
    elements,
    text,
    unnest_with_position,
)

COMPARED_CITY_READINGS = f"""
SELECT city, time, kelvin - 273.15 AS temp_c FROM {WEATHER_READINGS}
WHERE city IN ('New York', 'Seattle', 'San Francisco', 'Miami', 'Washington, D. C.')"""

LISTED_CONDITIONS = f"""
SELECT city_id, time, listed_no AS condition_no, {text("listed", "main")} AS conditions,
       {text("listed", "description")} AS description
FROM {unnest_with_position(WEATHER_READINGS, elements("doc", "weather"), "listed")}"""

CONDITION_PAIRS = f"""
SELECT conditions AS first_condition, {text("doc", "weather[1].main")} AS second_condition,
       count(*) AS num_documents
FROM {WEATHER_READINGS} GROUP BY ALL"""

DOCUMENTS_BY_UTC_OFFSET = f"""
SELECT t::DATE AS local_date, epoch(t - time) / 3600 AS offset_hours, count(*) AS num_documents
FROM {WEATHER_READINGS} WHERE time IS NOT NULL GROUP BY ALL"""

TEMPERATURE_RANGES = f"""
SELECT city_id, time, kelvin_max - kelvin_min AS width_c,
       (kelvin_min + kelvin_max) / 2 - 273.15 AS middle_c
FROM {WEATHER_READINGS}"""

MONTHLY_CLIMATE = f"""
SELECT city_id, strftime(time, '%b') AS month_name, avg(kelvin) - 273.15 AS temp_avg_c
FROM {WEATHER_READINGS} GROUP BY ALL"""

FROST_READINGS = f"""
SELECT city_id, count(*) AS num_readings, min(kelvin) - 273.15 AS lowest_c
FROM {WEATHER_READINGS} WHERE kelvin < 273.15 GROUP BY ALL"""

FAHRENHEIT_EXTREMES = f"""
SELECT city_id, (min(kelvin) - 273.15) * 9 / 5 + 32 AS lowest_f,
       (max(kelvin) - 273.15) * 9 / 5 + 32 AS highest_f
FROM {WEATHER_READINGS} GROUP BY ALL"""
