"""DuckDB reference queries that tests use to verify the exploration views."""

from tripstrata.sources.crosscheck_sql import (
    STUDY_WINDOW_FILTER,
    SHARED_COLUMNS,
    TRIPS_CTE,
    YELLOW_SILVER_COLUMNS,
)

PROFILE_DATASET = " UNION ALL ".join(f"""
    SELECT '{table}' AS dataset, (cid + 1)::INTEGER AS position, name AS column_name,
        CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(type) END AS data_type,
        (SELECT count(*) FROM {table}) AS row_count
    FROM pragma_table_info('{table}')
    """ for table in ("yellow_older", "yellow_newer", "rideshare_trips"))

INGEST_SCHEMA_DRIFT = (
    "SELECT * FROM yellow_older UNION ALL BY NAME SELECT * FROM yellow_newer"
)

SCAN_PARQUET_GLOB = "SELECT * FROM rideshare_trips"

SCAN_PARQUET_PATHS = " UNION ALL ".join(
    f"""
    SELECT '{service}' AS service, string_agg(name, ', ' ORDER BY name) AS column_names,
        (SELECT count(*) FROM {table}) AS row_count
    FROM pragma_table_info('{table}')
    """
    for service, table in [
        ("yellow", "yellow_older"),
        ("yellow", "yellow_newer"),
        ("fhvhv", "rideshare_trips"),
    ]
)

PROJECT_COLUMNS = f"SELECT tpep_pickup_datetime, trip_distance, total_amount, pulocationid FROM ({INGEST_SCHEMA_DRIFT})"

LONG_TRIPS = f"""{TRIPS_CTE}
SELECT trip_distance, total_amount FROM reported
WHERE mode = 'yellow' AND trip_distance > 10 AND NOT isnan(trip_distance)
"""

ROW_COUNT = f"""{TRIPS_CTE}
SELECT 'yellow' AS service, count(*) AS row_count FROM reported WHERE mode = 'yellow'
UNION ALL SELECT 'fhvhv', count(*) FROM rideshare_trips
"""

RAW_YEAR_COUNTS = f"""{TRIPS_CTE}
SELECT year(pickup_datetime)::INTEGER AS year, count(*) AS count FROM reported WHERE mode = 'yellow' GROUP BY ALL
"""

RAW_STUDY_YEAR_COUNTS = (
    f"SELECT * FROM ({RAW_YEAR_COUNTS}) WHERE year IN (2019, 2020, 2025)"
)

CONFORM_YELLOW = f"{TRIPS_CTE} SELECT {YELLOW_SILVER_COLUMNS}, file_month FROM reported WHERE mode = 'yellow'"

CONFORM_RIDESHARE = f"{TRIPS_CTE} SELECT {SHARED_COLUMNS}, file_month FROM reported WHERE mode = 'rideshare'"

ZONE_LOOKUP_CSV = f"""{TRIPS_CTE}
SELECT TRY_CAST(locationid AS INTEGER) AS location_id, borough AS "Borough", zone_name, service_zone,
    (SELECT count(*) FROM study_trips WHERE pu_location_id = locationid) AS trips
FROM taxi_zones
"""

UNION_BY_NAME = f"{TRIPS_CTE} SELECT mode, file_month, {SHARED_COLUMNS} FROM reported"

FILTER_STUDY_YEARS = (
    f"{UNION_BY_NAME} WHERE year(pickup_datetime) IN (2019, 2020, 2025)"
)

FILTER_SINCE = f"{UNION_BY_NAME} WHERE pickup_datetime >= TIMESTAMP '2019-02-01'"

STUDY_WINDOW = f"{UNION_BY_NAME} WHERE {STUDY_WINDOW_FILTER}"

TRIPS_WITH_MODE = f"{TRIPS_CTE} SELECT {SHARED_COLUMNS}, mode FROM study_trips"

CALENDAR_PARTS = f"{TRIPS_CTE} SELECT mode, pickup_datetime, year, month, day, weekday, hour FROM study_trips"

JOIN_ZONES = f'{TRIPS_CTE} SELECT mode, pickup_datetime, pu_location_id, "Borough" FROM located_trips'

SORTED_HEAD = f"""{TRIPS_CTE}
SELECT (row_number() OVER (ORDER BY pickup_datetime, mode, pu_location_id NULLS FIRST))::INTEGER AS position,
    pickup_datetime, mode, pu_location_id
FROM study_trips QUALIFY position <= 100
"""

TRIPS_BY_YEAR_MODE = (
    f"{TRIPS_CTE} SELECT year, mode, count(*) AS trips FROM study_trips GROUP BY ALL"
)

PARQUET_ROUNDTRIP = f"{TRIPS_CTE} SELECT day, pu_location_id, mode, count(*) AS trips FROM study_trips GROUP BY ALL"
