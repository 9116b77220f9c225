"""DuckDB SQL reference queries that the tests use to validate the report outputs."""

from tripstrata.sources.crosscheck_sql import TRIPS_CTE, rounded_percentage_sql


def _share_within_sql(keys: str) -> str:
    return f"100 * count(*) / sum(count(*)) OVER (PARTITION BY {keys})"


def _published_share_within_sql(keys: str) -> str:
    return rounded_percentage_sql(
        "count(*)", f"sum(count(*)) OVER (PARTITION BY {keys})"
    )


_HAS_ROUTE = "pu_location_id IS NOT NULL AND do_location_id IS NOT NULL"
_HAS_FARE = "fare_amount > 0 AND isfinite(fare_amount)"
_HAS_DISTANCE = "trip_distance > 0 AND trip_distance <= 100"
_BOTH_ZONES = """
    JOIN taxi_zones origin ON pu_location_id = origin.locationid
    JOIN taxi_zones destination ON do_location_id = destination.locationid
"""
_WITH_DAILY = f"""{TRIPS_CTE}, daily AS (
    SELECT mode, day, count(pickup_datetime) AS trips
    FROM (SELECT unnest(['yellow', 'rideshare']) AS mode, day FROM study_days) LEFT JOIN study_trips USING (mode, day)
    GROUP BY ALL
)"""

MONTHLY_AVERAGE = f"""{TRIPS_CTE}
SELECT year, mode, count(DISTINCT month)::INTEGER AS months, count(*) / count(DISTINCT month) AS avg_trips
FROM study_trips GROUP BY ALL
"""

RECOVERY_VS_BASELINE = f"""
WITH averages AS ({MONTHLY_AVERAGE})
SELECT this.year, this.mode, 100 * this.avg_trips / base.avg_trips AS recovery_pct
FROM averages this LEFT JOIN averages base ON base.mode = this.mode AND base.year = 2019
"""

MONTHLY_RECOVERY = f"""{TRIPS_CTE}, monthly AS (
    SELECT year, month, mode, count(*) AS trips, {_share_within_sql("year, month")} AS share_pct
    FROM study_trips GROUP BY 1, 2, 3
)
SELECT this.*, base.trips AS baseline_trips, 100 * this.trips / base.trips AS recovery_pct
FROM monthly this LEFT JOIN monthly base ON base.mode = this.mode AND base.month = this.month AND base.year = 2019
"""

ZONE_RECOVERY = f"""{TRIPS_CTE}, counts AS (
    SELECT TRY_CAST(locationid AS INTEGER) AS location_id, listed.mode, borough, zone_name,
        count(*) FILTER (year = 2019) AS trips_2019, count(*) FILTER (year = 2020) AS trips_2020,
        count(*) FILTER (year = 2025) AS trips_2025
    FROM (SELECT *, unnest(['yellow', 'rideshare']) AS mode FROM taxi_zones) listed
    LEFT JOIN study_trips ON pu_location_id = locationid AND study_trips.mode = listed.mode
    GROUP BY locationid, listed.mode, borough, zone_name
)
SELECT *, 100 * (trips_2025 / 12) / (nullif(trips_2019, 0) / 11) AS recovery_pct,
    (rank() OVER (PARTITION BY mode ORDER BY trips_2025 DESC))::INTEGER AS rank_2025
FROM counts
"""

MODE_SHARE = f"""{TRIPS_CTE}
SELECT year, mode, count(*) AS trips, {_published_share_within_sql("year")} AS pct FROM study_trips GROUP BY 1, 2
"""

SHARE_VS_BASELINE = f"""
WITH shares AS ({MODE_SHARE})
SELECT this.year, this.mode, this.pct, round(this.pct - base.pct, 1) AS change_vs_base_pts
FROM shares this LEFT JOIN shares base ON base.mode = this.mode AND base.year = 2019
"""

SHARE_SHIFT_DECOMPOSITION = f"""{TRIPS_CTE}, observed AS (
    SELECT pu_location_id,
        avg((mode = 'rideshare')::INTEGER) FILTER (year = 2019) AS s0,
        avg((mode = 'rideshare')::INTEGER) FILTER (year = 2025) AS s1,
        count(*) FILTER (year = 2019) / (SELECT greatest(count(*), 1) FROM study_trips WHERE year = 2019) AS w0,
        count(*) FILTER (year = 2025) / (SELECT greatest(count(*), 1) FROM study_trips WHERE year = 2025) AS w1
    FROM study_trips WHERE year IN (2019, 2025) GROUP BY pu_location_id
)
SELECT pu_location_id, 100 * (coalesce(s1, s0) - coalesce(s0, s1)) * (w0 + w1) / 2 AS within_pts,
    100 * (w1 - w0) * (coalesce(s0, s1) + coalesce(s1, s0)) / 2 AS mix_pts
FROM observed
"""

DISTANCE_BAND_SHARE = f"""{TRIPS_CTE}, banded AS (
    SELECT year, mode, CASE
        WHEN trip_distance IS NULL OR trip_distance <= 0 OR NOT isfinite(trip_distance) THEN 'unknown'
        WHEN trip_distance > 10 THEN 'over_10' WHEN trip_distance > 5 THEN '5_to_10'
        WHEN trip_distance > 2 THEN '2_to_5' WHEN trip_distance > 1 THEN '1_to_2' ELSE 'up_to_1' END AS band
    FROM study_trips
)
SELECT year, band, mode, count(*) AS trips, {_share_within_sql("year, band")} AS pct FROM banded GROUP BY 1, 2, 3
"""

_TIDIED = "nullif(translate(trim({}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')"
_OPERATOR = _TIDIED.format("hvfhs_license_num")

OPERATOR_SHARE = f"""{TRIPS_CTE}
SELECT year, month, {_OPERATOR} AS operator, count(*) AS trips, {_share_within_sql("year, month")} AS pct
FROM study_trips WHERE mode = 'rideshare' GROUP BY 1, 2, 3
"""

OPERATOR_TAKE_RATE = f"""{TRIPS_CTE}
SELECT year, {_OPERATOR} AS operator, count(*) AS trips,
    100 - 100 * sum(driver_pay) / sum(fare_amount) AS take_rate_pct, 60 * sum(driver_pay) / sum(minutes) AS pay_per_hour
FROM study_trips
WHERE fare_amount > 0 AND fare_amount <= 500 AND minutes BETWEEN 1 AND 180 AND driver_pay >= 0 AND isfinite(driver_pay)
GROUP BY 1, 2
"""

BASE_TURNOVER = f"""{TRIPS_CTE}, sent AS (
    SELECT year, month, make_date(year, month, 1) AS period, {_TIDIED.format("dispatching_base_num")} AS base,
        count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
    FROM study_trips WHERE base IS NOT NULL GROUP BY 1, 2, 3, 4
), careers AS (
    SELECT base, min(period) AS entered, max(period) AS gone FROM sent GROUP BY base
)
SELECT year, month, count(*) AS bases,
    sum((period = entered)::INT) FILTER (period - INTERVAL 1 MONTH IN (FROM sent SELECT period))::BIGINT AS first_seen,
    sum((period = gone)::INTEGER) FILTER (period + INTERVAL 1 MONTH IN (FROM sent SELECT period))::BIGINT AS last_seen,
    1 / sum(share * share) AS effective_bases
FROM sent JOIN careers USING (base) GROUP BY ALL
"""

PICKUP_WAIT_TIMES = f"""{TRIPS_CTE}, waits AS (
    SELECT year, "Borough", (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 60000000 AS wait,
        row_number() OVER (PARTITION BY year, "Borough" ORDER BY wait) AS position,
        count(*) OVER (PARTITION BY year, "Borough") AS trips
    FROM located_trips WHERE wait > 0 AND wait <= 180
)
SELECT year, "Borough", trips, min(wait) FILTER (2 * position >= trips) AS p50_minutes,
    min(wait) FILTER (10 * position >= 9 * trips) AS p90_minutes
FROM waits GROUP BY 1, 2, 3
"""

SHARED_RIDE_REQUESTS = f"""{TRIPS_CTE}, rides AS (
    SELECT *, shared_request_flag IS NOT DISTINCT FROM 'Y' AS shared,
        fare_amount > 0 AND fare_amount <= 500 AND {_HAS_DISTANCE} AS priced
    FROM study_trips WHERE mode = 'rideshare'
)
SELECT year, month, count(*) AS trips, 100 * count(*) FILTER (shared) / count(*) AS shared_pct,
    sum(fare_amount) FILTER (priced AND shared) / sum(trip_distance) FILTER (priced AND shared) AS shared_fare_per_mile,
    sum(fare_amount) FILTER (priced AND NOT shared) / sum(trip_distance) FILTER (priced AND NOT shared)
        AS solo_fare_per_mile
FROM rides GROUP BY 1, 2
"""

SERVICE_ZONE_SHIFT = f"""{TRIPS_CTE}, shares AS (
    SELECT service_zone, year, mode, count(*) AS trips, {_published_share_within_sql("service_zone, year")} AS pct
    FROM located_trips GROUP BY 1, 2, 3
)
SELECT *, round(pct - lag(pct) OVER (PARTITION BY service_zone, mode ORDER BY year), 1) AS change_vs_prev_pts
FROM shares
"""

BOROUGH_MIX = f"""{TRIPS_CTE}
SELECT mode, "Borough", {_published_share_within_sql("mode")} AS pct FROM located_trips GROUP BY 1, 2
"""

BOROUGH_MODE_SHARE = f"""{TRIPS_CTE}
SELECT "Borough", mode, {_published_share_within_sql("Borough")} AS pct FROM located_trips GROUP BY 1, 2
"""

BOROUGH_MODE_SHIFT = f"""{TRIPS_CTE}, shares AS (
    SELECT "Borough", year, mode, count(*) AS trips, {_published_share_within_sql("Borough, year")} AS pct
    FROM located_trips GROUP BY 1, 2, 3
)
SELECT *, round(pct - lag(pct) OVER (PARTITION BY "Borough", mode ORDER BY year), 1) AS change_vs_prev_pts FROM shares
"""

TRIP_VOLUME_CUBE = f"""{TRIPS_CTE}
SELECT grouping(year, hour, "Borough", mode)::INTEGER AS rolled_up, year, hour, "Borough", mode, count(*) AS trips
FROM located_trips GROUP BY CUBE (year, hour, "Borough", mode) HAVING count(*) > 0
"""

BOROUGH_FLOWS = f"""{TRIPS_CTE}
SELECT year, mode, origin.borough AS pu_borough, destination.borough AS do_borough, count(*) AS trips,
    {_share_within_sql("year, mode, origin.borough")} AS pct_of_origin
FROM study_trips {_BOTH_ZONES} GROUP BY 1, 2, 3, 4
"""

TOP_ROUTES = f"""{TRIPS_CTE}
SELECT year, mode,
    (row_number() OVER (PARTITION BY year, mode ORDER BY count(*) DESC, pu_location_id, do_location_id))::INTEGER
        AS position,
    pu_location_id, do_location_id, origin.zone_name AS pu_zone_name, destination.zone_name AS do_zone_name,
    count(*) AS trips
FROM study_trips {_BOTH_ZONES} GROUP BY 1, 2, 4, 5, 6, 7 QUALIFY position <= 20
"""

ZONE_NET_FLOW = f"""{TRIPS_CTE}, finished AS (
    SELECT * FROM study_trips WHERE {_HAS_ROUTE} AND dropoff_datetime IS NOT NULL
), leaving AS (
    SELECT mode, pu_location_id AS location_id, hour, count(*) AS n FROM finished GROUP BY ALL
), arriving AS (
    SELECT mode, do_location_id AS location_id, hour(dropoff_datetime)::INTEGER AS hour, count(*) AS n
    FROM finished GROUP BY 1, 2, 3
)
SELECT mode, location_id, hour, coalesce(leaving.n, 0) AS departures, coalesce(arriving.n, 0) AS arrivals,
    arrivals - departures AS net_inflow
FROM leaving FULL JOIN arriving USING (mode, location_id, hour)
"""

PEAK_HOURS = f"""{TRIPS_CTE}
SELECT mode, first(hour ORDER BY n DESC, hour) AS peak_hour, first(hour ORDER BY n, hour) AS trough_hour
FROM (SELECT mode, hour, count(*) AS n FROM study_trips GROUP BY ALL) GROUP BY mode
"""

HOURLY_MODE_RATIO = f"""{TRIPS_CTE}
SELECT hour, count(*) FILTER (mode = 'rideshare') / nullif(count(*) FILTER (mode = 'yellow'), 0) AS ratio
FROM study_trips GROUP BY hour
"""

WEEKDAY_HOUR_PROFILE = f"""{TRIPS_CTE}
SELECT year, mode, weekday, hour, count(*) AS trips,
    count(*) / (SELECT count(*) FROM study_days d WHERE year(d.day) = t.year AND isodow(d.day) = t.weekday)
        AS avg_trips,
    {_share_within_sql("year, mode")} AS pct
FROM study_trips t GROUP BY 1, 2, 3, 4
"""

HOURLY_SHAPE_CHANGE = f"""{TRIPS_CTE}, hourly AS (
    SELECT mode, pu_location_id, hour, count(*) FILTER (year = 2019) AS n0, count(*) FILTER (year = 2025) AS n1
    FROM study_trips WHERE pu_location_id IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT mode, pu_location_id, sum(n0)::BIGINT AS trips_2019, sum(n1)::BIGINT AS trips_2025 FROM hourly GROUP BY ALL
)
SELECT mode, pu_location_id, trips_2019, trips_2025, sum(abs(n1 / trips_2025 - n0 / trips_2019)) / 2 AS shape_distance,
    first(hour ORDER BY n0 DESC, hour) AS peak_hour_2019, first(hour ORDER BY n1 DESC, hour) AS peak_hour_2025
FROM hourly JOIN totals USING (mode, pu_location_id) WHERE trips_2019 > 0 AND trips_2025 > 0 GROUP BY 1, 2, 3, 4
"""

DAILY_TRIPS_ROLLING = f"""{_WITH_DAILY}
SELECT this.mode, this.day, this.trips, avg(earlier.trips) FILTER (this.day - earlier.day < 7) AS avg_7d,
    (sum(earlier.trips) FILTER (year(earlier.day) = year(this.day)))::BIGINT AS year_to_date
FROM daily this JOIN daily earlier ON earlier.mode = this.mode AND earlier.day <= this.day
GROUP BY 1, 2, 3
"""

UNUSUAL_VOLUME_DAYS = f"""{_WITH_DAILY}, compared AS (
    SELECT this.mode, this.day, this.trips, median(peer.trips) AS expected
    FROM daily this JOIN daily peer ON peer.mode = this.mode AND abs(peer.day - this.day) IN (7, 14, 21, 28)
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN trips = 0 THEN 'empty' WHEN trips < expected / 2 THEN 'low' WHEN trips > 2 * expected THEN 'high'
    ELSE 'normal' END AS status
FROM compared
"""

COLLAPSE_AND_REBOUND = f"""{TRIPS_CTE}, series AS (
    SELECT "Borough", mode, 7 * count(*) / 334 AS baseline_week FROM located_trips WHERE year = 2019 GROUP BY ALL
), counted_on AS (
    SELECT "Borough", mode, day + unnest(range(7))::INTEGER AS day FROM located_trips
), weeks AS (
    SELECT s."Borough", s.mode, s.baseline_week, s.day, count(c.day) AS week
    FROM (SELECT *, unnest((SELECT list(day) FROM study_days WHERE year(day) > 2019)) AS day FROM series) s
    LEFT JOIN counted_on c ON c."Borough" IS NOT DISTINCT FROM s."Borough" AND c.mode = s.mode AND c.day = s.day
    GROUP BY ALL
), troughs AS (
    SELECT *, first_value(day) OVER lowest AS trough_day, first_value(week) OVER lowest AS trough_week FROM weeks
    WINDOW lowest AS (PARTITION BY "Borough", mode ORDER BY year(day), week, day)
)
SELECT "Borough", mode, baseline_week, trough_day, trough_week,
    min(day) FILTER (day > trough_day AND 2 * week >= baseline_week) AS rebound_day
FROM troughs GROUP BY 1, 2, 3, 4, 5
"""

SPEED_BY_HOUR = f"""{TRIPS_CTE}, ranked AS (
    SELECT year, "Borough", hour, trip_distance, minutes,
        row_number() OVER (PARTITION BY year, "Borough", hour ORDER BY minutes) AS nth,
        count(*) OVER (PARTITION BY year, "Borough", hour) AS n
    FROM located_trips WHERE {_HAS_DISTANCE} AND minutes BETWEEN 1 AND 180
)
SELECT year, "Borough", hour, count(*) AS trips, sum(trip_distance) / (sum(minutes) / 60) AS mph,
    min(minutes) FILTER (2 * nth >= n) AS p50_minutes, min(minutes) FILTER (10 * nth >= 9 * n) AS p90_minutes
FROM ranked GROUP BY 1, 2, 3
"""

PEAK_CONCURRENT_TRIPS = f"""{TRIPS_CTE}, steps AS (
    SELECT mode, unnest([pickup_datetime, dropoff_datetime, dropoff_datetime::DATE::TIMESTAMP]) AS instant,
        unnest([1, -1, 0]) AS step
    FROM study_trips WHERE minutes > 0 AND minutes <= 1440
), levels AS (
    SELECT mode, instant, (sum(step) OVER (PARTITION BY mode ORDER BY instant))::BIGINT AS under_way FROM steps
)
SELECT mode, instant::DATE AS day, max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels WHERE under_way > 0 GROUP BY 1, 2
"""

FARES_BY_PERIOD = f"""{TRIPS_CTE}
SELECT year, month, mode, count(*) AS trips, sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance, sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM study_trips WHERE {_HAS_FARE} AND {_HAS_DISTANCE} GROUP BY ALL
"""

PAYMENT_AND_TIP_MIX = f"""{TRIPS_CTE}
SELECT year, mode, payment_type, count(*) AS trips, {_share_within_sql("year, mode")} AS share_pct,
    100 * count(*) FILTER (tip_amount > 0) / count(*) AS tipped_pct,
    100 * sum(tip_amount) / sum(fare_amount) AS tip_rate_pct
FROM study_trips WHERE {_HAS_FARE} AND tip_amount >= 0 AND isfinite(tip_amount) GROUP BY 1, 2, 3
"""

PASSENGER_COUNT_MIX = f"""{TRIPS_CTE}
SELECT year, passenger_count, count(*) AS trips, {_share_within_sql("year")} AS pct
FROM study_trips WHERE mode = 'yellow' GROUP BY 1, 2
"""

ROUTE_FARE_GAP = f"""{TRIPS_CTE}, priced AS (
    SELECT * FROM study_trips WHERE {_HAS_ROUTE} AND {_HAS_FARE}
), quotes AS (
    SELECT pu_location_id, do_location_id, pickup_datetime, avg(fare_amount) AS fare
    FROM priced WHERE mode = 'rideshare' GROUP BY ALL
), compared AS (
    SELECT year, month, fare_amount,
        CASE WHEN q.pickup_datetime >= y.pickup_datetime - INTERVAL 24 HOUR THEN q.fare END AS rival_fare
    FROM (SELECT * FROM priced WHERE mode = 'yellow') y
    ASOF LEFT JOIN quotes q ON q.pu_location_id = y.pu_location_id AND q.do_location_id = y.do_location_id
        AND y.pickup_datetime >= q.pickup_datetime
)
SELECT year, month, count(*) AS yellow_trips, count(rival_fare) AS matched_trips,
    avg(fare_amount) FILTER (rival_fare IS NOT NULL) AS avg_yellow_fare, avg(rival_fare) AS avg_rideshare_fare
FROM compared GROUP BY ALL
"""

FARE_PRICE_INDEX = f"""{TRIPS_CTE}, routes AS (
    SELECT year, mode, pu_location_id, do_location_id, count(*) AS q, avg(fare_amount) AS p
    FROM study_trips WHERE {_HAS_ROUTE} AND fare_amount > 0 AND fare_amount <= 500 GROUP BY ALL
), baseline AS (
    SELECT mode, pu_location_id, do_location_id, q AS q0, p AS p0 FROM routes WHERE year = 2019
), years AS (
    SELECT year, mode, sum(q)::BIGINT AS trips, sum(q * p) / sum(q) AS avg_fare,
        100 * coalesce(sum(q) FILTER (q0 > 0), 0) / sum(q) AS matched_pct,
        100 * sqrt(sum(q0 * p) / sum(q0 * p0) * sum(q * p) FILTER (q0 > 0) / sum(q * p0)) AS price_index
    FROM routes LEFT JOIN baseline USING (mode, pu_location_id, do_location_id) GROUP BY ALL
)
SELECT this.*, 100 * this.avg_fare / base.avg_fare AS fare_index, 100 * fare_index / this.price_index AS mix_index
FROM years this LEFT JOIN years base ON base.mode = this.mode AND base.year = 2019
"""

CHARGES_BEYOND_FARE = f"""{TRIPS_CTE}, charges AS (
    SELECT year, mode, fare_amount, unnest(['tip', 'tolls', 'congestion']) AS charge,
        unnest([if(mode = 'rideshare' OR payment_type = 1, tip_amount, NULL), tolls, congestion_surcharge]) AS stated
    FROM study_trips WHERE fare_amount > 0 AND fare_amount <= 500
)
SELECT year, mode, charge, count(*) AS trips, 100 * count(amount) / count(*) AS charged_pct, avg(amount) AS avg_amount,
    100 * coalesce(sum(amount), 0) / sum(fare_amount) AS pct_of_fares
FROM (SELECT *, CASE WHEN stated > 0 AND stated <= 500 THEN stated END AS amount FROM charges)
WHERE stated BETWEEN 0 AND 500 GROUP BY ALL
"""

APPROX_HEAVY_ROUTES = f"""{TRIPS_CTE}
SELECT year, mode, pu_location_id, do_location_id, count(*) AS est_trips,
    (sum(count(*)) OVER (PARTITION BY year, mode))::BIGINT AS total_trips
FROM study_trips WHERE {_HAS_ROUTE} GROUP BY 1, 2, 3, 4 QUALIFY est_trips >= 0.0015::DOUBLE * total_trips
"""
