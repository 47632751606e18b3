"""DuckDB reference SQL for the data sharing queries."""

from stagelake.queries.shared_sql import (
    CLEANED_TRIPS,
    ENRICHED_TRIPS,
    enrich_trips,
    restricted,
)
from stagelake.queries.weather_sql import TRIPS_WEATHER, with_weather

_WEATHER_COLUMNS = ", temp_avg_c, temp_avg_f, wind_speed"

SECURE_TRIPS_WEATHER = (
    f"{restricted(f'({TRIPS_WEATHER})', _WEATHER_COLUMNS)} WHERE account = 'ACC1042'"
)

ENTITLED_TRIPS = f"""
SELECT * FROM {ENRICHED_TRIPS}
WHERE EXISTS (FROM entitlements WHERE account = 'ACC1042' AND program_name LIKE program_filter)"""

DEPARTURES_AS_ACCOUNTS_SEE_THEM = f"""
SELECT acct, start_station_name, count(*) AS num_trips
FROM ({restricted(ENRICHED_TRIPS)}) GROUP BY ALL"""

SHARE_EXPOSURE = f"""
SELECT acct, count(*) AS num_rows, count(*) FILTER (alike = 1) AS lone_rows,
       count(*) FILTER (alike < 5) AS uncrowded_rows
FROM (SELECT acct, count(*) OVER (PARTITION BY shared) AS alike FROM ({restricted(ENRICHED_TRIPS)}) shared)
GROUP BY acct"""

TRIPS_BY_PROGRAM_ACCOUNT = f"""
SELECT program_name, acct, count(*) AS num_trips FROM ({restricted(ENRICHED_TRIPS)}) GROUP BY ALL"""

MEMBERSHIPS_PER_RULE = """
SELECT * FROM (SELECT membership_type, count(*) AS num_trips FROM trips_flat GROUP BY ALL)
JOIN entitlements ON membership_type LIKE program_filter"""

ENTITLEMENT_AUDIT = """
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS rule_no FROM entitlements),
covers AS (
    SELECT account, program_filter, program_id,
           count(DISTINCT rule_no) OVER (PARTITION BY account, program_id) > 1 AS is_overlap
    FROM numbered JOIN programs ON program_name LIKE program_filter AND program_id IS NOT NULL),
rules AS (SELECT account, program_filter, count(*) AS copies FROM entitlements GROUP BY ALL)
SELECT r.account, r.program_filter, copies, count(DISTINCT c.program_id) AS num_programs,
       count(t.program_id) AS num_trips, count(t.program_id) FILTER (is_overlap) AS overlap_trips
FROM rules r
LEFT JOIN (SELECT DISTINCT * FROM covers) c
  ON c.account IS NOT DISTINCT FROM r.account AND c.program_filter = r.program_filter
LEFT JOIN trips t ON t.program_id = c.program_id
GROUP BY r.account, r.program_filter, copies"""

SHARE_PUBLISH = restricted(
    f"({with_weather(enrich_trips(CLEANED_TRIPS))})", _WEATHER_COLUMNS
)

SHARE_REPORT = f"SELECT program_name, acct, count(*) AS num_trips FROM ({SHARE_PUBLISH}) GROUP BY ALL"

SHARE_LIFECYCLE = f"""
WITH consumers AS (
    SELECT account AS acct, bool_or(account_name = 'Harbor Housing') AS is_revoked FROM entitlements
    WHERE account_name IN ('Harbor Housing', 'Ridge Housing') AND account IS NOT NULL GROUP BY account),
extracts AS (SELECT * FROM ({SHARE_PUBLISH}) JOIN consumers USING (acct)),
found AS (
    SELECT 'open' AS phase, * FROM ({TRIPS_WEATHER}), consumers
    UNION ALL BY NAME SELECT 'cleaned' AS phase, * FROM ({with_weather(enrich_trips(CLEANED_TRIPS))}), consumers
    UNION ALL BY NAME SELECT 'restricted' AS phase, * FROM extracts
    UNION ALL BY NAME SELECT 'revoked' AS phase, * FROM extracts WHERE NOT is_revoked)
SELECT phase, acct, program_name, count(*) AS num_trips, count(temp_avg_c) AS trips_with_temp,
       min(start_station_name) AS first_station
FROM found GROUP BY ALL"""
