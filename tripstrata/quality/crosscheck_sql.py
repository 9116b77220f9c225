"""DuckDB reference queries that the tests use to verify the audit results."""

from tripstrata.sources.crosscheck_sql import (
    STUDY_WINDOW_FILTER,
    RIDESHARE_COLUMNS,
    SHARED_COLUMNS,
    TRIPS_CTE,
)

_WINDOW_EXCLUSIONS = """
    WHEN pickup_datetime IS NULL THEN 'null_timestamp'
    WHEN year(pickup_datetime) NOT IN (2019, 2020, 2025) THEN 'other_year'
    WHEN pickup_datetime < TIMESTAMP '2019-02-01' THEN 'before_start'
"""

TIMESTAMP_AUDIT = f"""{TRIPS_CTE}
SELECT mode, CASE {_WINDOW_EXCLUSIONS} ELSE 'kept' END AS status, year(pickup_datetime)::INTEGER AS year,
    count(*) AS count
FROM reported GROUP BY ALL
"""

LATE_TRIP_AUDIT = f"""{TRIPS_CTE}
SELECT mode, file_month, date_diff('month', date_trunc('month', pickup_datetime), file_month)::INTEGER AS months_late,
    count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY mode, file_month) AS pct
FROM reported GROUP BY 1, 2, 3
"""

COLUMN_QUALITY_BY_FILE = f"""{TRIPS_CTE}, readings AS (
    SELECT mode, file_month, unnest(['distance', 'fare', 'tip']) AS measure,
        unnest([trip_distance, fare_amount, tip_amount]) AS reading
    FROM reported
)
SELECT mode, file_month, measure, count(*) AS row_count, count(*) - count(usable) AS missing,
    count(*) FILTER (usable < 0) AS negatives, count(*) FILTER (usable = 0) AS zeros,
    min(usable) AS min_value, max(usable) AS max_value, avg(usable) AS mean_value
FROM (SELECT *, CASE WHEN isfinite(reading) THEN reading END AS usable FROM readings)
GROUP BY ALL
"""

FILE_VALUE_DRIFT = f"""{TRIPS_CTE}, readings AS (
    SELECT mode, file_month, unnest(['distance', 'fare', 'minutes']) AS measure,
        unnest([trip_distance, fare_amount, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000]) AS v
    FROM reported
), files AS (
    SELECT mode, file_month, measure, list(floor(8 * ln(v))) AS cells
    FROM readings WHERE v > 0 AND isfinite(v) GROUP BY ALL
), pairs AS (
    SELECT *, lag(file_month) OVER in_order AS previous_file, lag(cells) OVER in_order AS old_cells FROM files
    WINDOW in_order AS (PARTITION BY mode, measure ORDER BY file_month) QUALIFY previous_file IS NOT NULL
), gaps AS (
    SELECT mode, file_month, measure, previous_file, len(cells) AS n, len(old_cells) AS m,
        abs(len([c FOR c IN cells IF c <= edge]) / n - len([c FOR c IN old_cells IF c <= edge]) / m) AS gap
    FROM (SELECT *, unnest(list_distinct(cells || old_cells)) AS edge FROM pairs)
)
SELECT mode, file_month, measure, previous_file, n, max(gap) AS shift,
    max(gap) > 0.05 + 1.95 * sqrt(1 / n + 1 / m) AS has_drifted
FROM gaps GROUP BY mode, file_month, measure, previous_file, n, m
"""

METER_VENDOR_AUDIT = f"""{TRIPS_CTE}
SELECT year, vendorid AS vendor, count(*) AS trips,
    100 * count(*) FILTER (store_and_fwd_flag = 'Y') / trips AS sent_late_pct,
    100 * (trips - count(passenger_count)) / trips AS no_passenger_count_pct,
    100 * (trips - count(*) FILTER (trip_distance > 0 AND trip_distance <= 100)) / trips AS bad_distance_pct,
    100 * (trips - count(*) FILTER (minutes BETWEEN 1 AND 180)) / trips AS bad_duration_pct,
    100 * (trips - count(*) FILTER (fare_amount > 0 AND fare_amount <= 500)) / trips AS bad_fare_pct
FROM study_trips WHERE mode = 'yellow' GROUP BY 1, 2
"""

DUPLICATE_TRIP_AUDIT = f"""{TRIPS_CTE}
SELECT mode, {SHARED_COLUMNS}, count(*) AS copies, count(DISTINCT file_month)::INTEGER AS files,
    min(file_month) AS first_file
FROM study_trips GROUP BY ALL HAVING count(*) > 1
"""

UNMATCHED_ZONE_AUDIT = f"""{TRIPS_CTE}, trip_ends AS (
    SELECT mode, 'pickup' AS trip_end, pu_location_id AS location_id, pickup_datetime FROM study_trips
    UNION ALL SELECT mode, 'dropoff', do_location_id, pickup_datetime FROM study_trips
)
SELECT mode, trip_end, location_id, count(*) AS trips, min(pickup_datetime) AS first_pickup,
    max(pickup_datetime) AS last_pickup
FROM trip_ends WHERE NOT EXISTS (SELECT 1 FROM taxi_zones WHERE locationid = location_id)
GROUP BY ALL
"""

NET_FARE_REVERSALS = f"""{TRIPS_CTE}, numbered AS (
    SELECT year, month, fare_amount,
        (pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_distance) AS trip,
        row_number() OVER (PARTITION BY trip, fare_amount) AS nth
    FROM study_trips WHERE mode = 'yellow'
), months AS (
    SELECT t.year, t.month, count(*) AS trips, count(charge.nth) AS reversed_pairs,
        count(*) FILTER (t.fare_amount < 0 AND isfinite(t.fare_amount) AND charge.nth IS NULL) AS unpaired_negatives
    FROM numbered t
    LEFT JOIN (SELECT * FROM numbered WHERE fare_amount > 0 AND isfinite(fare_amount)) charge
        ON t.trip IS NOT DISTINCT FROM charge.trip AND t.fare_amount = -charge.fare_amount AND t.nth = charge.nth
    GROUP BY ALL
)
SELECT *, trips - 2 * reversed_pairs AS net_trips FROM months
"""

ROUTE_FARE_OUTLIERS = f"""{TRIPS_CTE}
SELECT mode, pickup_datetime, pu_location_id, do_location_id, fare_amount,
    count(*) OVER same_route AS peers, median(fare_amount) OVER same_route AS median_fare
FROM study_trips
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND fare_amount > 0 AND isfinite(fare_amount)
WINDOW same_route AS (PARTITION BY mode, year, pu_location_id, do_location_id)
QUALIFY peers >= 5 AND fare_amount > 4 * median_fare
"""

QUARANTINE_BAD_TRIPS = f"""{TRIPS_CTE}, checked AS (
    SELECT mode, file_month, {SHARED_COLUMNS},
        CASE {_WINDOW_EXCLUSIONS}
            WHEN dropoff_datetime IS NULL OR dropoff_datetime < pickup_datetime THEN 'bad_dropoff'
            WHEN origin.locationid IS NULL OR destination.locationid IS NULL THEN 'unknown_zone'
            WHEN trip_distance IS NULL OR trip_distance < 0 OR NOT isfinite(trip_distance) THEN 'bad_distance'
            WHEN fare_amount IS NULL OR fare_amount < 0 OR NOT isfinite(fare_amount) THEN 'bad_fare'
        END AS reason
    FROM reported
    LEFT JOIN taxi_zones origin ON pu_location_id = origin.locationid
    LEFT JOIN taxi_zones destination ON do_location_id = destination.locationid
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

RECONCILE_LAYERS = f"""{TRIPS_CTE}, totals AS (
    SELECT mode, count(file_month) AS raw_rows, count(*) FILTER ({STUDY_WINDOW_FILTER}) AS kept,
        count(locationid) FILTER ({STUDY_WINDOW_FILTER}) AS located
    FROM modes LEFT JOIN reported USING (mode) LEFT JOIN taxi_zones ON pu_location_id = locationid
    GROUP BY mode
)
SELECT mode, raw_rows, raw_rows - kept AS dropped_rows, kept AS silver_rows, kept AS period_trips, kept AS hour_trips,
    kept AS shift_trips, located AS zone_trips, kept - located AS unmatched_trips, true AS balanced
FROM totals
"""

_JOURNEY = (
    "pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_distance"
)

REISSUE_CHANGES = f"""
WITH editions AS (
    SELECT 1 AS revision, {RIDESHARE_COLUMNS} FROM rideshare_trips
    UNION ALL SELECT revision, {RIDESHARE_COLUMNS} FROM rideshare_reissued WHERE revision >= 2
), steps AS (
    SELECT file_month, lag(revision) OVER (PARTITION BY file_month ORDER BY revision) AS old_revision,
        revision AS new_revision
    FROM (SELECT DISTINCT file_month, revision FROM editions) QUALIFY old_revision IS NOT NULL
), old_rows AS (
    SELECT steps.*, {SHARED_COLUMNS} FROM steps JOIN editions USING (file_month) WHERE revision = old_revision
), new_rows AS (
    SELECT steps.*, {SHARED_COLUMNS} FROM steps JOIN editions USING (file_month) WHERE revision = new_revision
), gone AS (
    SELECT file_month, old_revision, new_revision, {_JOURNEY} FROM (FROM old_rows EXCEPT ALL FROM new_rows)
), come AS (
    SELECT file_month, old_revision, new_revision, {_JOURNEY} FROM (FROM new_rows EXCEPT ALL FROM old_rows)
)
SELECT file_month, old_revision, new_revision,
    count(*) FILTER (fate = 'unchanged') AS unchanged, count(*) FILTER (fate = 'corrected') AS corrected,
    count(*) FILTER (fate = 'removed') AS removed, count(*) FILTER (fate = 'added') AS added
FROM (
    SELECT *, 'unchanged' AS fate FROM (FROM old_rows INTERSECT ALL FROM new_rows)
    UNION ALL BY NAME SELECT *, 'corrected' AS fate FROM (FROM gone INTERSECT ALL FROM come)
    UNION ALL BY NAME SELECT *, 'removed' AS fate FROM (FROM gone EXCEPT ALL FROM come)
    UNION ALL BY NAME SELECT *, 'added' AS fate FROM (FROM come EXCEPT ALL FROM gone)
)
GROUP BY ALL
"""
