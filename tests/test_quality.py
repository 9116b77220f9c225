"""Test the data quality audits' stored tables and reports beyond what the SQL comparisons cover."""

import math
import random
from dataclasses import replace
from datetime import date

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.rows import Trip, write_monthly_files, write_snapshot, write_trips
from tripstrata.quality.editions import reissue_changes
from tripstrata.quality.fares import net_fare_reversals, route_fare_outliers
from tripstrata.quality.quarantine import validate
from tripstrata.quality.schema_history import get_column_history
from tripstrata.quality.value_drift import file_value_drift
from tripstrata.sources.feeds import YELLOW
from tripstrata.sources.raw_data import Snapshot
from tripstrata.sources.tables import read_table

DAY = "2020-05-05"


def test_validation_reports_first_failed_rule_and_rerun_overwrites_both_tables(
    spark, tmp_path
):
    rejected = {
        "null_timestamp": Trip(None, file="2020-05", fare=-1),
        "other_year": Trip("2022-05-05", minutes=None),
        "before_start": Trip("2019-01-31", origin=None),
        "bad_dropoff": Trip(DAY, minutes=-1, origin=999),
        "unknown_zone": Trip(DAY, destination=None, miles=-1),
        "bad_distance": Trip(DAY, miles=math.nan, fare=None),
        "bad_fare": Trip(DAY, fare=math.inf),
    }
    all_zero = Trip(DAY, origin=5, minutes=0, miles=0, fare=0)

    def run_validation(name, trips):
        snapshot = Snapshot(spark, write_snapshot(tmp_path / name, trips))
        return validate(
            snapshot.all_reported(), snapshot.zones(), str(tmp_path / "validated")
        )

    first_run = run_validation("first", [all_zero, *rejected.values()])
    assert first_run.rejections == {("yellow", reason): 1 for reason in rejected}
    assert collect_sorted_rows(first_run.accepted.select("pu_location_id")) == [(5,)]

    second_run = run_validation("second", [Trip(DAY)] * 2)
    assert (
        second_run.accepted.count(),
        second_run.quarantined.count(),
        second_run.rejections,
    ) == (2, 0, {})
    for table, expected_count in {"accepted_trips": 2, "quarantined_trips": 0}.items():
        assert (
            read_table(spark, f"{tmp_path}/validated/{table}", "mode string").count()
            == expected_count
        )


def test_reversals_pair_one_to_one(spark, tmp_path):
    fares = [10, 10, 10, -10, -10, 7, -7, -7, -8, 0, -0.0, None, math.inf, -math.inf]
    trips = [Trip(DAY, origin=None, miles=None, fare=fare) for fare in fares] + [
        Trip(DAY, fare=8)
    ]
    assert_rows_equal(
        net_fare_reversals(spark, write_snapshot(tmp_path, trips)),
        [(2020, 5, 15, 3, 2, 9)],
    )


def test_outlier_requires_five_peers_and_fare_above_four_times_median(spark, tmp_path):
    fares_by_origin = {1: [9, 9, 9, 11, 40, 40.01], 2: [1, 1, 1, 100, 0, math.nan]}
    trips = [
        Trip(DAY, origin, fare=fare)
        for origin, fares in fares_by_origin.items()
        for fare in fares
    ]
    outliers = route_fare_outliers(spark, write_snapshot(tmp_path, trips))
    assert_rows_equal(
        outliers.select("fare_amount", "peers", "median_fare"), [(40.01, 6, 10)]
    )


def test_reissue_changes_compares_consecutive_revisions(spark, tmp_path):
    unchanged = Trip(DAY)
    deleted = Trip(None, file="2020-05")
    repriced = Trip(DAY, origin=None, fare=math.nan)
    revision_1 = [unchanged, unchanged, deleted, repriced, Trip("2020-06-01")]
    revision_2 = [unchanged, unchanged, unchanged, replace(repriced, fare=9.0)]
    revision_5 = [replace(unchanged, revision=5)]
    changes = reissue_changes(
        spark,
        write_snapshot(
            tmp_path, rideshare=revision_1, reissued=revision_2 + revision_5
        ),
    )
    assert collect_sorted_rows(changes) == [
        (date(2020, 5, 1), 1, 2, 2, 1, 1, 1),
        (date(2020, 5, 1), 2, 5, 1, 0, 3, 0),
    ]


def test_value_drift_flags_unit_change_but_not_small_samples(spark, tmp_path):
    rng = random.Random(1)

    def make_trips(month, row_count, scale):
        return [
            Trip(f"{month}-05", miles=scale * rng.lognormvariate(1, 0.7))
            for _ in range(row_count)
        ]

    # Synthetic fault: the March distances are in kilometres.
    trips = (
        make_trips("2020-01", 900, 1)
        + make_trips("2020-02", 900, 1)
        + make_trips("2020-03", 900, 1.609)
        + make_trips("2020-05", 3, 1)
    )
    drift = file_value_drift(spark, write_snapshot(tmp_path, trips))
    assert drift.count() == 9
    assert collect_sorted_rows(
        drift.filter("has_drifted").select("file_month", "measure")
    ) == [(date(2020, 3, 1), "distance")]


def test_schema_history_reports_type_changes_and_added_columns(spark, tmp_path):
    raw_dir = write_monthly_files(
        tmp_path,
        [Trip("2019-01-01"), Trip("2020-12-01"), Trip("2025-01-01")],
        [Trip(DAY)],
    )
    for part in "ab":
        write_trips(
            tmp_path / f"yellow_tripdata_2025-02.parquet/{part}.parquet",
            "yellow_newer",
            [],
            ["file_month"],
        )
    history = get_column_history(spark, [raw_dir], YELLOW)
    assert collect_sorted_rows(
        history.filter("column_name IN ('airport_fee', 'passenger_count', 'vendorid')")
    ) == [
        ("airport_fee", "double", 2, date(2025, 1, 1), date(2025, 2, 1), "partial"),
        (
            "passenger_count",
            "bigint",
            2,
            date(2025, 1, 1),
            date(2025, 2, 1),
            "type_changed",
        ),
        (
            "passenger_count",
            "double",
            2,
            date(2019, 1, 1),
            date(2020, 12, 1),
            "type_changed",
        ),
        ("vendorid", "bigint", 4, date(2019, 1, 1), date(2025, 2, 1), "stable"),
    ]
