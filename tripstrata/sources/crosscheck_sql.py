"""DuckDB SQL views over the snapshot, shared by each package's ``crosscheck_sql`` module.

These reference queries define each report's expected output and favor simplicity over scalability. They are run only
by the tests, which compare their results with those of the Spark jobs.
"""

_YELLOW_COLUMNS = """
    'yellow' AS mode, file_month, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    TRY_CAST(pulocationid AS INTEGER) AS pu_location_id, TRY_CAST(dolocationid AS INTEGER) AS do_location_id,
    trip_distance, fare_amount, tip_amount, passenger_count::DOUBLE AS passenger_count,
    TRY_CAST(payment_type AS INTEGER) AS payment_type, total_amount,
    vendorid, store_and_fwd_flag, tolls_amount AS tolls, congestion_surcharge
"""

RIDESHARE_COLUMNS = """
    'rideshare' AS mode, file_month, pickup_datetime, dropoff_datetime,
    TRY_CAST(pulocationid AS INTEGER) AS pu_location_id, TRY_CAST(dolocationid AS INTEGER) AS do_location_id,
    trip_miles AS trip_distance, base_passenger_fare AS fare_amount, tips AS tip_amount,
    hvfhs_license_num, dispatching_base_num, request_datetime, driver_pay, shared_request_flag, tolls,
    congestion_surcharge
"""

SHARED_COLUMNS = "pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_distance, fare_amount, tip_amount"

YELLOW_SILVER_COLUMNS = """
    pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pu_location_id, do_location_id, payment_type,
    fare_amount, tip_amount, total_amount
"""

STUDY_WINDOW_FILTER = "(year(pickup_datetime) IN (2019, 2020, 2025) AND pickup_datetime >= TIMESTAMP '2019-02-01')"

TRIPS_CTE = f"""
WITH reported AS (
    SELECT {_YELLOW_COLUMNS} FROM yellow_older
    UNION ALL BY NAME SELECT {_YELLOW_COLUMNS} FROM yellow_newer
    UNION ALL BY NAME SELECT {RIDESHARE_COLUMNS} FROM rideshare_trips
), study_trips AS (
    SELECT *, year(pickup_datetime)::INTEGER AS year, month(pickup_datetime)::INTEGER AS month,
        pickup_datetime::DATE AS day, isodow(pickup_datetime)::INTEGER AS weekday,
        hour(pickup_datetime)::INTEGER AS hour,
        (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000 AS minutes
    FROM reported WHERE {STUDY_WINDOW_FILTER}
), located_trips AS (
    SELECT study_trips.*, borough AS "Borough", service_zone
    FROM study_trips JOIN taxi_zones ON pu_location_id = locationid
), modes AS (
    SELECT unnest(['yellow', 'rideshare']) AS mode
), study_days AS (
    SELECT pickup_datetime::DATE AS day
    FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) AS calendar(pickup_datetime)
    WHERE {STUDY_WINDOW_FILTER}
)"""


def rounded_percentage_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half up to one decimal, using integer arithmetic to keep ties exact."""
    return f"((2000 * {numerator} + {denominator}) // (2 * {denominator}))::DOUBLE / 10"
