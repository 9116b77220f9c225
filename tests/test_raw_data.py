"""Test that monthly files in the published layout give the same results as a snapshot of the same rows."""

from dataclasses import replace
from datetime import date

import pytest

from tests.compare import assert_rows_equal
from tests.rows import Trip, generate_dirty_trips, write_monthly_files, write_snapshot
from tripstrata.catalog import REPORTS
from tripstrata.errors import MissingInput
from tripstrata.sources.feeds import RIDESHARE
from tripstrata.sources.monthly import file_month_filter
from tripstrata.sources.raw_data import MonthlyFiles, Snapshot, open_raw

# Matches the zone lookup table written by ``write_monthly_files``.
ZONES = [
    (1, "Harbour", "Quay", None),
    (2, "Uplands", "Mill", None),
    (3, "Uplands", "Moor", None),
]
ZONES += [(4, "N/A", None, None), (5, None, None, None)]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    yellow, rideshare = (
        [trip for trip in generate_dirty_trips(200, seed) if trip.file_month.day == 1]
        for seed in (11, 12)
    )
    april_trips = [trip for trip in rideshare if trip.file == "2020-04"]
    trips_by_revision = {2: april_trips[2:], 3: [*april_trips[4:], Trip("2025-07-04")]}
    reissued = [
        replace(trip, revision=revision)
        for revision, trips in trips_by_revision.items()
        for trip in trips
    ]

    monthly_dir = tmp_path_factory.mktemp("monthly")
    write_monthly_files(monthly_dir, yellow, rideshare)
    for revision, trips in trips_by_revision.items():
        write_monthly_files(monthly_dir / f"revision={revision}", rideshare=trips)
    return str(monthly_dir), write_snapshot(
        tmp_path_factory.mktemp("snapshot"), yellow, rideshare, reissued, ZONES
    )


def test_open_raw_detects_directory_layout(spark, folders):
    assert [type(open_raw(spark, data_dir)) for data_dir in folders] == [
        MonthlyFiles,
        Snapshot,
    ]


@pytest.mark.parametrize(
    "name",
    [
        "union_by_name",
        "trips_by_zone",
        "top_routes",
        "pickup_wait_times",
        "reissue_changes",
        "reconcile_layers",
    ],
)
def test_report_from_monthly_files_matches_snapshot(spark, folders, name):
    monthly_df, snapshot_df = (REPORTS[name](spark, data_dir) for data_dir in folders)
    assert monthly_df.dtypes == snapshot_df.dtypes
    assert (expected := snapshot_df.collect())
    assert_rows_equal(monthly_df, expected)


def test_feed_without_files_raises_missing_input_error(spark, tmp_path):
    raw = open_raw(spark, write_monthly_files(tmp_path, yellow=[Trip("2020-01-01")]))
    assert raw.reissued().isEmpty()
    with pytest.raises(MissingInput, match="no monthly fhvhv file"):
        raw.reported(RIDESHARE)


def test_unknown_directory_layout_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInput, match="neither monthly trip files nor"):
        open_raw(spark, str(tmp_path))


def test_file_month_filter_prunes_other_files(spark, tmp_path):
    data_dir = write_monthly_files(
        tmp_path, rideshare=[Trip("2020-01-01", fare=1), Trip("2020-02-01", fare=2)]
    )
    trips = open_raw(spark, data_dir).reported(RIDESHARE)
    # Corrupt January's file so that any attempt to read it fails.
    (tmp_path / "fhvhv_tripdata_2020-01.parquet").write_bytes(b"junk")
    assert_rows_equal(
        trips.filter(file_month_filter([date(2020, 2, 1)])).select("fare_amount"),
        [(2,)],
    )
