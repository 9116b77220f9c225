"""DuckDB reference queries that tests use to validate the output of the warehouse jobs."""

from tripstrata.sources.crosscheck_sql import (
    STUDY_WINDOW_FILTER,
    RIDESHARE_COLUMNS,
    SHARED_COLUMNS,
    TRIPS_CTE,
    YELLOW_SILVER_COLUMNS,
    rounded_percentage_sql,
)

WITH_MARTS = f"""{TRIPS_CTE}, trips_by_year AS (
    SELECT year, count(*) AS count FROM study_trips WHERE mode = 'yellow' GROUP BY ALL
), trips_by_period AS (
    SELECT year, month, mode, count(*) AS count FROM study_trips GROUP BY ALL
), trips_by_hour AS (
    SELECT hour, mode, count(*) AS count FROM study_trips GROUP BY ALL
), trips_by_zone AS (
    SELECT "Borough", mode, count(*) AS count FROM located_trips GROUP BY ALL
), yearly_shares AS (
    SELECT year, mode, count(*) AS trips,
        {rounded_percentage_sql("count(*)", "sum(count(*)) OVER (PARTITION BY year)")} AS pct
    FROM study_trips GROUP BY year, mode
), mode_shift_yoy AS (
    SELECT *, round(pct - lag(pct) OVER (PARTITION BY mode ORDER BY year), 1) AS change_vs_prev_pts FROM yearly_shares
)"""

_WITH_NEWEST_EDITIONS = f"""{TRIPS_CTE}, editions AS (
    SELECT 1 AS revision, * FROM reported
    UNION ALL BY NAME SELECT revision, {RIDESHARE_COLUMNS} FROM rideshare_reissued WHERE revision >= 2
), newest_editions AS (
    SELECT * FROM editions QUALIFY revision = max(revision) OVER (PARTITION BY mode, file_month)
)"""

BUILD_SILVER_YELLOW = (
    f"{TRIPS_CTE} SELECT {YELLOW_SILVER_COLUMNS} FROM study_trips WHERE mode = 'yellow'"
)

BUILD_SILVER_RIDESHARE = (
    f"{TRIPS_CTE} SELECT {SHARED_COLUMNS} FROM study_trips WHERE mode = 'rideshare'"
)

TRIPS_BY_YEAR = f"{WITH_MARTS} SELECT * FROM trips_by_year"

TRIPS_BY_PERIOD = f"{WITH_MARTS} SELECT * FROM trips_by_period"

TRIPS_BY_HOUR = f"{WITH_MARTS} SELECT * FROM trips_by_hour"

TRIPS_BY_ZONE = f"{WITH_MARTS} SELECT * FROM trips_by_zone"

MODE_SHIFT_YOY = f"{WITH_MARTS} SELECT * FROM mode_shift_yoy"

CROSS_MODE_MARTS = f"""{WITH_MARTS}
SELECT mart, year, month, hour, "Borough", mode, coalesce(trips, count) AS trips, pct, change_vs_prev_pts
FROM (
    SELECT 'trips_by_period' AS mart, * FROM trips_by_period
    UNION ALL BY NAME SELECT 'trips_by_hour' AS mart, * FROM trips_by_hour
    UNION ALL BY NAME SELECT 'trips_by_zone' AS mart, * FROM trips_by_zone
    UNION ALL BY NAME SELECT 'mode_shift_yoy' AS mart, * FROM mode_shift_yoy
)
"""

BUILD_ALL = f"""{WITH_MARTS}
SELECT table_name, row_count, coalesce(trips, 0)::BIGINT AS trips
FROM (
    SELECT 'yellow' AS table_name, count(*) AS row_count, count(*) AS trips FROM study_trips WHERE mode = 'yellow'
    UNION ALL SELECT 'fhvhv', count(*), count(*) FROM study_trips WHERE mode = 'rideshare'
    UNION ALL SELECT 'trips_by_year', count(*), sum(count) FROM trips_by_year
    UNION ALL SELECT 'trips_by_period', count(*), sum(count) FROM trips_by_period
    UNION ALL SELECT 'trips_by_hour', count(*), sum(count) FROM trips_by_hour
    UNION ALL SELECT 'trips_by_zone', count(*), sum(count) FROM trips_by_zone
    UNION ALL SELECT 'mode_shift_yoy', count(*), sum(trips) FROM mode_shift_yoy
)
"""

SILVER_PARTITIONED_BY_YEAR = f"""{TRIPS_CTE}
SELECT mode, year, count(*) AS trips, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM study_trips GROUP BY ALL
"""

REPLACE_REISSUED_MONTHS = f"""{_WITH_NEWEST_EDITIONS}
SELECT file_month, revision, {SHARED_COLUMNS} FROM newest_editions WHERE mode = 'rideshare' AND {STUDY_WINDOW_FILTER}
"""

MERGE_PERIOD_MART = f"""{_WITH_NEWEST_EDITIONS}, both_states AS (
    SELECT pickup_datetime, mode, false AS is_after FROM study_trips
    UNION ALL SELECT pickup_datetime, mode, true FROM newest_editions WHERE {STUDY_WINDOW_FILTER}
), counts AS (
    SELECT year(pickup_datetime)::INTEGER AS year, month(pickup_datetime)::INTEGER AS month, mode,
        count(*) FILTER (NOT is_after) AS count_before, count(*) FILTER (is_after) AS count_after
    FROM both_states GROUP BY ALL
)
SELECT *, CASE WHEN count_before = 0 THEN 'inserted' WHEN count_after = 0 THEN 'deleted'
    WHEN count_before = count_after THEN 'unchanged' ELSE 'updated' END AS action
FROM counts
"""

TRIPS_WITH_ZONES = f"""{TRIPS_CTE}
SELECT {SHARED_COLUMNS}, mode, origin.borough AS pu_borough, origin.zone_name AS pu_zone_name,
    destination.borough AS do_borough, destination.zone_name AS do_zone_name
FROM study_trips
LEFT JOIN taxi_zones origin ON pu_location_id = origin.locationid
LEFT JOIN taxi_zones destination ON do_location_id = destination.locationid
"""
