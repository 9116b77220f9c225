"""Test reports against hand-computed results for ten synthetic trips.

Edge cases: no rideshare baseline year, no yellow trips in 2020, hourly ties, a null borough and an unmatched zone.
"""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.compare import assert_rows_equal
from tests.rows import Trip, write_snapshot
from tripstrata.catalog import REPORTS

Y, R = "yellow", "rideshare"
COMMUTE = Trip("2019-02-04 08:00", tip=2.0)
YELLOW_TRIPS = [
    COMMUTE,
    replace(COMMUTE, file="2019-03"),
    Trip("2019-03-04 18:00", 5, 1, miles=1.0, fare=20.0, payment=2, passengers=2),
    Trip(
        "2025-02-03 18:00",
        miles=4.0,
        fare=30.0,
        tip=6.0,
        tolls=3.0,
        passengers=None,
        sent_late="Y",
    ),
    Trip("2019-01-15"),
    Trip(None, file="2019-02"),
    Trip("2058-01-01", file="2019-02"),
]
RIDESHARE_TRIPS = [
    Trip("2020-12-07 08:00"),
    Trip("2025-02-03 08:00", fare=20.0, licence=" rs1", shared="Y", wait=2),
    Trip("2025-02-03 23:55", origin=999, licence="RS2", base="B2"),
]

THIRD = 100 / 3
MARCH = date(2019, 3, 1)
LATE_NIGHT = datetime(2025, 2, 3, 23, 55)
MONDAYS = date(2019, 2, 4), date(2019, 2, 11), date(2019, 3, 4)
ALL = "true"
IN_2019 = "year = 2019"
IN_MARCH = "file_month = '2019-03-01'"
ON_MONDAYS = f"mode = 'yellow' AND day IN {tuple(map(str, MONDAYS))}"


def expected_share_shift(area):
    yearly_shifts = [
        (2019, Y, 2, 100, None),
        (2020, R, 1, 100, None),
        (2025, Y, 1, 50, -50),
        (2025, R, 1, 50, -50),
    ]
    return [(area, *shift) for shift in yearly_shifts] + [(None, 2019, Y, 1, 100, None)]


# Report name -> (filter condition, expected rows).
EXPECTED = {
    "monthly_average": (
        ALL,
        [(2019, Y, 2, 1.5), (2025, Y, 1, 1), (2020, R, 1, 1), (2025, R, 1, 2)],
    ),
    "recovery_vs_baseline": (
        ALL,
        [(2019, Y, 100), (2025, Y, 2 * THIRD), (2020, R, None), (2025, R, None)],
    ),
    "monthly_recovery": (
        "month = 2",
        [
            (2019, 2, Y, 2, 100, 2, 100),
            (2025, 2, Y, 1, THIRD, 2, 50),
            (2025, 2, R, 2, 2 * THIRD, None, None),
        ],
    ),
    "zone_recovery": (
        "borough = 'Harbour'",
        [
            (1, Y, "Harbour", "Quay", 2, 0, 1, 100 * (1 / 12) / (2 / 11), 1),
            (1, R, "Harbour", "Quay", 0, 1, 1, None, 1),
            *(
                (8, mode, "Harbour", "Never visited", 0, 0, 0, None, 2)
                for mode in (Y, R)
            ),
        ],
    ),
    "mode_share": (
        ALL,
        [(2019, Y, 3, 100), (2020, R, 1, 100), (2025, Y, 1, 33.3), (2025, R, 2, 66.7)],
    ),
    "share_vs_baseline": (
        ALL,
        [
            (2019, Y, 100, 0),
            (2025, Y, 33.3, -66.7),
            (2020, R, 100, None),
            (2025, R, 66.7, None),
        ],
    ),
    "share_shift_decomposition": (ALL, [(1, THIRD, 0), (5, 0, 0), (999, 0, THIRD)]),
    "distance_band_share": (
        IN_2019,
        [(2019, "1_to_2", Y, 2, 100), (2019, "up_to_1", Y, 1, 100)],
    ),
    "service_zone_shift": (ALL, expected_share_shift("Core")),
    "borough_mode_shift": (ALL, expected_share_shift("Harbour")),
    "borough_mix": (ALL, [(Y, "Harbour", 75), (Y, None, 25), (R, "Harbour", 100)]),
    "borough_mode_share": (
        ALL,
        [("Harbour", Y, 60), ("Harbour", R, 40), (None, Y, 100)],
    ),
    "trip_volume_cube": (
        "rolled_up IN (13, 15)",
        [
            (13, None, None, "Harbour", None, 5),
            (13, None, None, None, None, 1),
            (15, None, None, None, None, 6),
        ],
    ),
    "peak_hours": (ALL, [(Y, 8, 8), (R, 8, 23)]),
    "hourly_mode_ratio": (ALL, [(8, 1), (18, 0), (23, None)]),
    "weekday_hour_profile": (
        IN_2019,
        [(2019, Y, 1, 8, 2, 2 / 48, 2 * THIRD), (2019, Y, 1, 18, 1, 1 / 48, THIRD)],
    ),
    "hourly_shape_change": (ALL, [(Y, 1, 2, 1, 1, 8, 18)]),
    "daily_trips_rolling": (
        ON_MONDAYS,
        list(zip([Y] * 3, MONDAYS, [2, 0, 1], [2 / 4, 0, 1 / 7], [2, 2, 3])),
    ),
    "unusual_volume_days": (
        ON_MONDAYS,
        list(zip([Y] * 3, MONDAYS, [2, 0, 1], [0] * 3, ["high", "empty", "high"])),
    ),
    "collapse_and_rebound": (
        ALL,
        [
            ("Harbour", Y, 14 / 334, date(2020, 1, 1), 0, date(2025, 2, 3)),
            (None, Y, 7 / 334, date(2020, 1, 1), 0, None),
        ],
    ),
    "borough_flows": (
        IN_2019,
        [(2019, Y, "Harbour", "Uplands", 2, 100), (2019, Y, None, "Harbour", 1, 100)],
    ),
    "top_routes": (
        IN_2019,
        [
            (2019, Y, 1, 1, 2, "Quay", 'Mill, "Old" side', 2),
            (2019, Y, 2, 5, 1, "Côte Süd", "Quay", 1),
        ],
    ),
    "zone_net_flow": (
        "mode = 'rideshare'",
        [
            (R, 1, 8, 2, 0, -2),
            (R, 2, 8, 0, 2, 2),
            (R, 999, 23, 1, 0, -1),
            (R, 2, 0, 0, 1, 1),
        ],
    ),
    "fares_by_period": (
        "year = 2025",
        [(2025, 2, Y, 1, 30, 30, 4, 7.5), (2025, 2, R, 2, 30, 15, 2, 7.5)],
    ),
    "payment_and_tip_mix": (
        IN_2019,
        [(2019, Y, 1, 2, 2 * THIRD, 100, 20), (2019, Y, 2, 1, THIRD, 0, 0)],
    ),
    "passenger_count_mix": (
        ALL,
        [(2019, 1, 2, 2 * THIRD), (2019, 2, 1, THIRD), (2025, None, 1, 100)],
    ),
    "route_fare_gap": (
        ALL,
        [
            (2019, 2, 2, 0, None, None),
            (2019, 3, 1, 0, None, None),
            (2025, 2, 1, 1, 30, 20),
        ],
    ),
    "charges_beyond_fare": (
        "mode = 'yellow' AND charged_pct > 0",
        [
            (2019, Y, "tip", 2, 100, 2, 20),
            (2025, Y, "tip", 1, 100, 6, 20),
            (2025, Y, "tolls", 1, 100, 3, 10),
        ],
    ),
    "operator_share": (
        ALL,
        [(2020, 12, "RS1", 1, 100), (2025, 2, "RS1", 1, 50), (2025, 2, "RS2", 1, 50)],
    ),
    "operator_take_rate": (
        ALL,
        [(2020, "RS1", 1, 30, 42), (2025, "RS1", 1, 65, 42), (2025, "RS2", 1, 30, 42)],
    ),
    "base_turnover": (ALL, [(2020, 12, 1, None, None, 1), (2025, 2, 2, None, None, 2)]),
    "pickup_wait_times": (
        ALL,
        [(2020, "Harbour", 1, 5, 5), (2025, "Harbour", 1, 2, 2)],
    ),
    "shared_ride_requests": (ALL, [(2020, 12, 1, 0, None, 5), (2025, 2, 2, 50, 10, 5)]),
    "approx_heavy_routes": (IN_2019, [(2019, Y, 1, 2, 2, 3), (2019, Y, 5, 1, 1, 3)]),
    "timestamp_audit": (
        "status <> 'kept' OR year = 2019",
        [
            (Y, "kept", 2019, 3),
            (Y, "before_start", 2019, 1),
            (Y, "null_timestamp", None, 1),
            (Y, "other_year", 2058, 1),
        ],
    ),
    "late_trip_audit": (IN_MARCH, [(Y, MARCH, 0, 1, 50), (Y, MARCH, 1, 1, 50)]),
    "column_quality_by_file": (
        f"{IN_MARCH} AND measure <> 'fare'",
        [
            (Y, MARCH, "distance", 2, 0, 0, 0, 1, 2, 1.5),
            (Y, MARCH, "tip", 2, 0, 0, 1, 0, 2, 1),
        ],
    ),
    "duplicate_trip_audit": (
        ALL,
        [
            (
                Y,
                COMMUTE.pickup_time,
                COMMUTE.dropoff_time,
                1,
                2,
                2,
                10,
                2,
                2,
                2,
                date(2019, 2, 1),
            )
        ],
    ),
    "unmatched_zone_audit": (ALL, [(R, "pickup", 999, 1, LATE_NIGHT, LATE_NIGHT)]),
    "meter_vendor_audit": (
        ALL,
        [(2019, 1, 3, 0, 0, 0, 0, 0), (2025, 1, 1, 100, 100, 0, 0, 0)],
    ),
}


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("by-hand"), YELLOW_TRIPS, RIDESHARE_TRIPS
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, snapshot, name):
    condition, expected = EXPECTED[name]
    assert_rows_equal(REPORTS[name](spark, snapshot).filter(condition), expected)


def test_base_turnover_excludes_continuously_active_base(spark, tmp_path):
    active_base_trips = [
        Trip(f"{month}-01")
        for month in ("2020-10", "2020-11", "2020-12", "2025-01", "2025-02")
    ]
    other_trips = [
        Trip("2020-11-05", base="brief"),
        Trip("2020-10-05", base="gone"),
        Trip("2020-12-05", base="gone"),
    ]
    turnover_df = REPORTS["base_turnover"](
        spark, write_snapshot(tmp_path, rideshare=active_base_trips + other_trips)
    )
    expected = [(10, None, 0), (11, 1, 1), (12, 0, None), (1, None, 0), (2, 0, None)]
    assert_rows_equal(turnover_df.select("month", "first_seen", "last_seen"), expected)


def test_tip_rate_is_unaffected_by_shift_from_cash_to_card(spark, tmp_path):
    card_trips = [
        Trip(f"{year}-05-01", tip=tip)
        for year in (2019, 2025, 2025)
        for tip in (0.0, 2.0)
    ]
    data_dir = write_snapshot(
        tmp_path, card_trips + [Trip("2019-05-01", payment=2)] * 2
    )
    tips_df = REPORTS["charges_beyond_fare"](spark, data_dir).filter("charge = 'tip'")
    assert_rows_equal(
        tips_df, [(2019, Y, "tip", 2, 50, 2, 10), (2025, Y, "tip", 4, 50, 2, 10)]
    )


def test_route_fare_gap_averages_tied_matches_within_and_across_hours(spark, tmp_path):
    rideshare = [Trip("2019-05-01 08:30", fare=fare) for fare in [10.0, 30.0] * 9] + [
        Trip("2019-05-01 07:00", fare=5.0)
    ]
    pickup_times = ["01 08:29", "01 08:30", "01 08:45", "02 08:30", "02 08:30:01"]
    data_dir = write_snapshot(
        tmp_path, [Trip(f"2019-05-{time}") for time in pickup_times], rideshare
    )
    assert_rows_equal(
        REPORTS["route_fare_gap"](spark, data_dir),
        [(2019, 5, 5, 4, 10, (5 + 3 * 20) / 4)],
    )


def test_duplicate_audit_counts_distinct_source_files_exactly(spark, tmp_path):
    duplicates = [
        Trip("2019-05-01", origin=None, fare=float("nan"), file=f"2019-0{month}")
        for month in (5, 5, 6, 8)
    ]
    audit_df = REPORTS["duplicate_trip_audit"](
        spark, write_snapshot(tmp_path, duplicates, duplicates[:3])
    )
    assert_rows_equal(
        audit_df.select("mode", "copies", "files"), [(Y, 4, 3), (R, 3, 2)]
    )
