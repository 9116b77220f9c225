"""Tests for incremental loads, table maintenance jobs and crash recovery."""

from collections import Counter
from contextlib import contextmanager
from datetime import date
from itertools import count

import pytest

from tests.compare import assert_rows_equal, get_parquet_mtimes, collect_sorted_rows
from tests.rows import Trip, write_monthly_files, write_trips
from tripstrata.errors import CountMismatchError, MissingInput
from tripstrata.plans import compaction
from tripstrata.plans.available_months import load_available_months
from tripstrata.plans.incremental import (
    IncrementalSilverTable,
    load_arrived_files,
    read_load_history,
)
from tripstrata.plans.restatement import VersionedPeriodMart
from tripstrata.plans.silver import Staging
from tripstrata.sources import monthly, storage
from tripstrata.sources.feeds import RIDESHARE, YELLOW
from tripstrata.sources.raw_data import Snapshot
from tripstrata.sources.tables import replace_table


@pytest.fixture
def staging(spark, tmp_path):
    return Staging(spark, str(tmp_path / "staging"))


@pytest.fixture
def editions(spark, tmp_path):
    file_ids = count()

    def create_conformed_df(*trips):
        path = write_trips(
            tmp_path / f"editions-{next(file_ids)}.parquet", "rideshare_reissued", trips
        )
        return RIDESHARE.read_files(spark, [path], "file_month", "revision")

    return create_conformed_df


@contextmanager
def stopped_before_recording():
    def fail_append(journal, record):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage.Journal, "append", fail_append)
        yield


class TestAvailableMonths:
    def test_reports_missing_months_and_ignores_other_years(self, spark, tmp_path):
        yellow = [
            Trip(None, file="2019-01"),
            Trip("2025-03-01", passengers=4),
            Trip("2025-03-01"),
            Trip("2022-01-01"),
        ]
        raw_dir = write_monthly_files(tmp_path / "raw", yellow)
        write_trips(
            tmp_path / "raw/yellow_tripdata_2019-02.parquet", "yellow_older", []
        )
        report_df = load_available_months(
            spark, raw_dir, str(tmp_path / "out"), [2019, 2025]
        )
        assert report_df.count() == 48
        assert_rows_equal(
            report_df.filter("present OR row_count > 0"),
            [
                ("yellow", 2019, 1, True, 1),
                ("yellow", 2019, 2, True, 0),
                ("yellow", 2025, 3, True, 2),
            ],
        )
        assert collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out/yellow")).select("passenger_count")
        ) == [(1,), (1,), (4,)]

    def test_raises_when_no_files_match_requested_years(self, spark, tmp_path):
        raw_dir = write_monthly_files(tmp_path / "raw", [Trip("2022-01-01")])
        with pytest.raises(
            MissingInput, match="no monthly yellow or fhvhv file for 2019"
        ):
            load_available_months(spark, raw_dir, str(tmp_path / "out"), [2019])


class TestNewMonths:
    FIRST = [Trip("2019-01-05"), Trip("2020-12-01"), Trip("2020-12-01")]
    SECOND = [
        Trip("2020-12-31", file="2025-01"),
        Trip("2025-01-02"),
        Trip(None, file="2025-01"),
    ]

    def test_loads_each_file_once_and_matches_full_rebuild(
        self, spark, staging, tmp_path
    ):
        for batch in (self.FIRST, self.SECOND, []):
            raw_dir = write_monthly_files(tmp_path / "raw", batch)
            mtimes_before = get_parquet_mtimes(staging.folder)
            load_arrived_files(staging, raw_dir)
            assert mtimes_before.items() <= get_parquet_mtimes(staging.folder).items()
        assert collect_sorted_rows(read_load_history(staging)) == [
            ("yellow", date(2019, 1, 1), 1, 1, 0),
            ("yellow", date(2020, 12, 1), 1, 2, 2),
            ("yellow", date(2025, 1, 1), 2, 3, 2),
        ]
        rebuilt = Staging(spark, str(tmp_path / "rebuilt"))
        rebuilt.build(YELLOW, [monthly.file_pattern(raw_dir, YELLOW)])
        assert collect_sorted_rows(staging.read(YELLOW)) == collect_sorted_rows(
            rebuilt.read(YELLOW)
        )

    def test_does_not_reread_loaded_files(self, staging, tmp_path):
        table = IncrementalSilverTable(staging, YELLOW)
        table.load_new_files(write_monthly_files(tmp_path / "raw", self.FIRST))
        # Corrupt the loaded files so that any attempt to reread them fails.
        for path in get_parquet_mtimes(tmp_path / "raw"):
            path.write_bytes(b"junk")
        assert table.load_new_files(
            write_monthly_files(tmp_path / "raw", self.SECOND)
        ) == [date(2025, 1, 1)]

    def test_interrupted_load_does_not_lose_or_duplicate_rows(self, staging, tmp_path):
        table = IncrementalSilverTable(staging, YELLOW)
        raw_dir = write_monthly_files(tmp_path / "raw", self.FIRST + self.SECOND)
        with stopped_before_recording():
            table.load_new_files(raw_dir)
        assert len(table.load_new_files(raw_dir)) == 3
        assert table.read().count() == 4


FIRST_REVISION_TRIPS = [
    Trip("2019-06-01", fare=1, revision=1),
    Trip("2019-05-31", fare=2, revision=1, file="2019-06"),
    Trip("2019-06-30", fare=3, revision=1, file="2019-07"),
    Trip("2020-01-01", fare=4, revision=1),
]
SECOND_REVISION_TRIPS = [
    Trip("2019-06-01", fare=5),
    Trip("2001-01-01", fare=6, file="2020-01"),
    Trip("2025-03-01", fare=7),
]
THIRD_REVISION_TRIPS = [Trip("2019-06-02", fare=8, revision=3)] * 2


class TestReissuedFiles:
    FINAL = [
        (date(2019, 6, 1), 3, 8),
        (date(2019, 6, 1), 3, 8),
        (date(2019, 7, 1), 1, 3),
        (date(2025, 3, 1), 2, 7),
    ]

    @pytest.mark.parametrize(
        "deliveries",
        [
            [
                FIRST_REVISION_TRIPS,
                SECOND_REVISION_TRIPS,
                THIRD_REVISION_TRIPS,
                THIRD_REVISION_TRIPS,
            ],
            [THIRD_REVISION_TRIPS, SECOND_REVISION_TRIPS, FIRST_REVISION_TRIPS],
            [SECOND_REVISION_TRIPS + FIRST_REVISION_TRIPS + THIRD_REVISION_TRIPS],
        ],
        ids=["in order and repeated", "newest first", "all at once"],
    )
    def test_keeps_latest_revision_of_each_file(self, staging, editions, deliveries):
        table = IncrementalSilverTable(staging, RIDESHARE)
        for batch in deliveries:
            table.apply_editions(editions(*batch))
        assert_rows_equal(
            table.read().select("file_month", "revision", "fare_amount"), self.FINAL
        )

    def test_retry_completes_partial_overwrite_and_preserves_other_partitions(
        self, staging, editions
    ):
        table = IncrementalSilverTable(staging, RIDESHARE)
        table.apply_editions(editions(*FIRST_REVISION_TRIPS))
        mtimes_before = get_parquet_mtimes(f"{table.path}/file_month=2019-07-01")
        with stopped_before_recording():
            table.apply_editions(editions(*THIRD_REVISION_TRIPS[:1]))
        table.apply_editions(editions(*SECOND_REVISION_TRIPS, *THIRD_REVISION_TRIPS))
        assert_rows_equal(
            table.read().select("file_month", "revision", "fare_amount"), self.FINAL
        )
        assert (
            mtimes_before
            and mtimes_before.items() <= get_parquet_mtimes(table.path).items()
        )


class TestRestatement:
    def test_merge_restates_all_affected_months(self, spark, tmp_path, editions):
        mart = VersionedPeriodMart(spark, str(tmp_path / "mart"))
        assert (
            mart.merge(
                {
                    "rideshare": editions(
                        *FIRST_REVISION_TRIPS, Trip("2020-08-01", revision=1)
                    )
                }
            )
            == 1
        )
        updates_df = editions(*SECOND_REVISION_TRIPS, *THIRD_REVISION_TRIPS)
        with stopped_before_recording():
            mart.merge({"rideshare": updates_df})
        assert collect_sorted_rows(mart.read()) == collect_sorted_rows(mart.read(1))

        assert mart.merge({"rideshare": updates_df}) == 2
        assert collect_sorted_rows(mart.compare(1, 2).drop("mode")) == [
            (2019, 5, 1, 0, "deleted"),
            (2019, 6, 2, 3, "updated"),
            (2020, 1, 1, 0, "deleted"),
            (2020, 8, 1, 1, "unchanged"),
            (2025, 3, 0, 1, "inserted"),
        ]
        assert mart.read().count() == 3
        for replayed_df in (updates_df, editions(*FIRST_REVISION_TRIPS)):
            assert mart.merge({"rideshare": replayed_df}) == 2
        with pytest.raises(MissingInput, match="no version 3"):
            mart.read(3)


class TestCompaction:
    @pytest.fixture
    def trips(self, spark, staging, dirty_dir):
        """Write a skewed table in which over a third of the rows are duplicates of one trip, and return its rows."""
        trips_df = Snapshot(spark, dirty_dir).trips_of(RIDESHARE)
        duplicates_df = (
            trips_df.limit(1)
            .selectExpr("*", "explode(sequence(1, 2000)) AS copy")
            .drop("copy")
        )
        replace_table(
            trips_df.unionByName(duplicates_df), staging.path(RIDESHARE), ["file_month"]
        )
        return collect_sorted_rows(staging.read(RIDESHARE))

    def test_balances_files_and_preserves_rows(self, staging, trips):
        result = compaction.compact(staging, RIDESHARE, files=7)
        row_counts = Counter(
            staging.read(RIDESHARE).select("_metadata.file_name").collect()
        ).values()
        assert len(row_counts) == result.after.files == 7
        assert max(row_counts) - min(row_counts) < 7
        assert_rows_equal(staging.read(RIDESHARE), trips)
        assert len(get_parquet_mtimes(result.old_files_at)) == result.before.files > 7

    def test_incremental_load_continues_after_compaction(
        self, staging, editions, tmp_path
    ):
        table = IncrementalSilverTable(staging, RIDESHARE)
        raw_dir = tmp_path / "raw"
        table.load_new_files(
            write_monthly_files(
                raw_dir, rideshare=[Trip("2019-03-01"), Trip("2019-04-01")] * 4
            )
        )
        table.apply_editions(editions(Trip("2019-04-02")))
        rows_before = collect_sorted_rows(table.read())
        compaction.compact(staging, RIDESHARE, files=2)
        assert collect_sorted_rows(table.read()) == rows_before
        assert table.load_new_files(
            write_monthly_files(raw_dir, rideshare=[Trip("2019-05-01")])
        ) == [date(2019, 5, 1)]
        assert collect_sorted_rows(table.read())[:-1] == rows_before

    def test_row_count_mismatch_leaves_table_unchanged(
        self, staging, trips, monkeypatch
    ):
        mtimes_before = get_parquet_mtimes(staging.path(RIDESHARE))
        monkeypatch.setattr(
            compaction,
            "replace_table",
            lambda df, *args: replace_table(df.limit(5), *args),
        )
        with pytest.raises(CountMismatchError):
            compaction.compact(staging, RIDESHARE)
        assert get_parquet_mtimes(staging.path(RIDESHARE)) == mtimes_before

    def test_retry_recovers_from_crash_between_renames(
        self, staging, trips, monkeypatch
    ):
        original_rename = storage.rename

        def fail_before_publish(spark, source, target):
            if target == staging.path(RIDESHARE):
                raise InterruptedError
            original_rename(spark, source, target)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(storage, "rename", fail_before_publish)
            compaction.compact(staging, RIDESHARE, files=3)
        compaction.compact(staging, RIDESHARE, files=3)
        assert_rows_equal(staging.read(RIDESHARE), trips)
