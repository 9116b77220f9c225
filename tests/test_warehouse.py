"""Test the full warehouse refresh against hand-computed marts for a small set of trips."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, get_parquet_mtimes, collect_sorted_rows
from tests.rows import Trip, write_monthly_files, write_snapshot
from tripstrata.errors import CountMismatchError, MissingInput, SchemaConflictError
from tripstrata.plans import marts
from tripstrata.plans.refresh import Warehouse
from tripstrata.plans.silver import Staging
from tripstrata.plans.yearly import YearPartitionedSilverTable
from tripstrata.quality.reconcile import verify_layer_totals
from tripstrata.sources.feeds import FEEDS, RIDESHARE, YELLOW
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.tables import replace_table

YELLOW_OUTSIDE_WINDOW = [
    Trip("2019-01-31 23:59:59"),
    Trip("2001-01-01 00:05:00", file="2019-02"),
    Trip("2021-01-01 00:00:00", file="2020-12"),
    Trip(None, file="2020-12"),
    Trip("2058-01-01 00:00:00", file="2025-06"),
]
YELLOW_IN_WINDOW = [
    Trip("2019-02-01 00:00:00"),
    Trip("2019-03-10 02:30:00", fare=-5.0, file="2019-02"),
    Trip("2020-12-31 23:59:59", origin=2),
    Trip("2025-06-15 18:10:00"),
    Trip("2025-06-15 18:10:00"),
]
RIDESHARE_IN_WINDOW = [
    Trip("2019-02-10 18:00:00", origin=2),
    Trip("2020-04-01 04:00:00", origin=3),
    Trip("2020-04-02 04:30:00", origin=None),
    Trip("2025-01-05 18:45:00", origin=999),
    Trip("2025-06-20 18:05:00", origin=4),
    Trip("2025-06-21 00:20:00", origin=5),
]
EXPECTED_MARTS = {
    marts.TRIPS_BY_YEAR: [(2019, 2), (2020, 1), (2025, 2)],
    marts.TRIPS_BY_PERIOD: [
        (2019, 2, "rideshare", 1),
        (2019, 2, "yellow", 1),
        (2019, 3, "yellow", 1),
        (2020, 4, "rideshare", 2),
        (2020, 12, "yellow", 1),
        (2025, 1, "rideshare", 1),
        (2025, 6, "rideshare", 2),
        (2025, 6, "yellow", 2),
    ],
    marts.TRIPS_BY_HOUR: [
        (0, "rideshare", 1),
        (0, "yellow", 1),
        (2, "yellow", 1),
        (4, "rideshare", 2),
        (18, "rideshare", 3),
        (18, "yellow", 2),
        (23, "yellow", 1),
    ],
    marts.TRIPS_BY_ZONE: [
        (None, "rideshare", 1),
        ("Harbour", "yellow", 4),
        ("N/A", "rideshare", 1),
        ("Uplands", "rideshare", 2),
        ("Uplands", "yellow", 1),
    ],
    marts.MODE_SHIFT_YOY: [
        (2019, "rideshare", 1, 33.3, None),
        (2019, "yellow", 2, 66.7, None),
        (2020, "rideshare", 2, 66.7, 33.4),
        (2020, "yellow", 1, 33.3, -33.4),
        (2025, "rideshare", 3, 60.0, -6.7),
        (2025, "yellow", 2, 40.0, 6.7),
    ],
}


def make_warehouse(spark, base_dir, yellow, rideshare):
    raw = open_raw(spark, write_monthly_files(base_dir / "raw", yellow, rideshare))
    return Warehouse.over(raw, str(base_dir / "staging"), str(base_dir / "marts"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return make_warehouse(
        spark, tmp_path, YELLOW_OUTSIDE_WINDOW + YELLOW_IN_WINDOW, RIDESHARE_IN_WINDOW
    )


def read_stored_marts(warehouse):
    """Read each mart's rows in file order with PyArrow, bypassing Spark."""
    return {
        mart: [
            tuple(row.values())
            for row in pq.read_table(
                sorted(get_parquet_mtimes(warehouse.marts.path(mart)))
            ).to_pylist()
        ]
        for mart in marts.ALL_MARTS
    }


def get_built_tables(results):
    return [result.table_name for result in results if result.action == "built"]


def test_refresh_writes_sorted_marts_and_is_idempotent(warehouse, tmp_path):
    raw_mtimes = get_parquet_mtimes(tmp_path / "raw")
    for parallel in (False, True):
        assert len(get_built_tables(warehouse.refresh(side_by_side=parallel))) == 7
        assert read_stored_marts(warehouse) == EXPECTED_MARTS
        assert get_built_tables(warehouse.refresh(resume=True)) == []
    assert get_parquet_mtimes(tmp_path / "raw") == raw_mtimes


def test_individually_built_marts_match_full_refresh(warehouse):
    assert [
        warehouse.staging.build(feed, warehouse.raw.paths(feed)) for feed in FEEDS
    ] == [5, 6]
    for mart in marts.ALL_MARTS:
        warehouse.marts.build([mart], warehouse.staging, warehouse.zone_csv)
    assert read_stored_marts(warehouse) == EXPECTED_MARTS


def test_preserves_timestamp_in_dst_gap(spark, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    warehouse = make_warehouse(spark, tmp_path, [Trip("2019-03-10 02:30:00")], [])
    warehouse.staging.build(YELLOW, warehouse.raw.paths(YELLOW))
    assert collect_sorted_rows(
        warehouse.staging.read(YELLOW).selectExpr("string(pickup_datetime)")
    ) == [("2019-03-10 02:30:00",)]


def test_mode_shift_skips_empty_year_and_duplicate_zone_double_counts(spark, tmp_path):
    yellow = [trip for trip in YELLOW_IN_WINDOW if trip.pickup_time.year != 2020]
    warehouse = make_warehouse(spark, tmp_path, yellow, RIDESHARE_IN_WINDOW)
    with open(warehouse.zone_csv, "a") as lookup_file:
        lookup_file.write("1,Harbour,Quay\n")
    warehouse.refresh()
    stored_marts = read_stored_marts(warehouse)
    assert (2020, "rideshare", 2, 100.0, 66.7) in stored_marts[marts.MODE_SHIFT_YOY]
    assert (2025, "yellow", 2, 40.0, -26.7) in stored_marts[marts.MODE_SHIFT_YOY]
    assert ("Harbour", "yellow", 8) in stored_marts[marts.TRIPS_BY_ZONE]


def test_union_rejects_column_missing_from_one_mode(warehouse):
    for feed in FEEDS:
        warehouse.staging.build(feed, warehouse.raw.paths(feed))
    assert warehouse.staging.trips(["fare_amount"]).columns == ["fare_amount", "mode"]
    with pytest.raises(
        SchemaConflictError, match="rideshare trips have no column total_amount"
    ):
        warehouse.staging.trips(["total_amount"])


@pytest.mark.parametrize("side_by_side", [False, True])
def test_refresh_stops_on_first_failure(spark, tmp_path, side_by_side):
    warehouse = make_warehouse(spark, tmp_path, YELLOW_IN_WINDOW, [])
    with pytest.raises(MissingInput, match="fhvhv_tripdata"):
        warehouse.refresh(side_by_side=side_by_side)
    assert (
        side_by_side or get_parquet_mtimes(tmp_path / "staging/yellow")
    ) and not get_parquet_mtimes(tmp_path / "marts")


def test_first_mart_failure_skips_remaining_marts(warehouse, tmp_path, monkeypatch):
    original_write = marts.MartStore.write

    def fail_on_yearly_mart(store, mart, *args):
        if mart is marts.TRIPS_BY_YEAR:
            raise InterruptedError
        original_write(store, mart, *args)

    monkeypatch.setattr(marts.MartStore, "write", fail_on_yearly_mart)
    with pytest.raises(InterruptedError):
        warehouse.refresh(side_by_side=True)
    assert not get_parquet_mtimes(tmp_path / "marts")


def test_split_size_applies_only_to_configured_feed(spark, tmp_path):
    df = spark.range(500_000, numPartitions=1)
    for feed in FEEDS:
        exprs = ["timestamp '2019-05-01'"] * 2 + ["rand(1)"] * 8
        df.selectExpr(
            *map("{} AS {}".format, exprs, feed.columns.values())
        ).write.parquet(f"{tmp_path}/{feed.mode}")
    default_staging = Staging(spark, str(tmp_path))
    split_staging = Staging(spark, str(tmp_path), split_megabytes={"fhvhv": 1})

    def count_partitions(staging, feed):
        return staging.replacement_trips(
            feed, [f"{tmp_path}/{feed.mode}"]
        ).rdd.getNumPartitions()

    assert count_partitions(split_staging, RIDESHARE) > 2 * count_partitions(
        default_staging, RIDESHARE
    )
    assert count_partitions(split_staging, YELLOW) == count_partitions(
        default_staging, YELLOW
    )
    assert split_staging.build(RIDESHARE, [f"{tmp_path}/rideshare"]) == 500_000


class TestResume:
    def test_skips_completed_tables_and_rebuilds_partial_table(
        self, warehouse, tmp_path, monkeypatch
    ):
        original_write = marts.MartStore.write

        def interrupt_monthly_mart_write(store, mart, counts, zone_csv):
            original_write(
                store,
                mart,
                (
                    counts.filter("year = 2019")
                    if mart is marts.TRIPS_BY_PERIOD
                    else counts
                ),
                zone_csv,
            )
            if mart is marts.TRIPS_BY_PERIOD:
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(marts.MartStore, "write", interrupt_monthly_mart_write)
            warehouse.refresh()
        completed_mtimes = get_parquet_mtimes(
            tmp_path / "staging"
        ) | get_parquet_mtimes(tmp_path / "marts/trips_by_year")

        assert get_built_tables(warehouse.refresh(resume=True)) == [
            mart.name for mart in marts.CROSS_MODE_MARTS
        ]
        assert completed_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
        assert read_stored_marts(warehouse) == EXPECTED_MARTS

    def test_reexporting_unchanged_lookup_does_not_trigger_rebuild(
        self, spark, tmp_path
    ):
        raw = open_raw(
            spark,
            write_snapshot(tmp_path / "raw", YELLOW_IN_WINDOW, RIDESHARE_IN_WINDOW),
        )
        for expected_build_count in (7, 0):
            warehouse = Warehouse.over(
                raw, str(tmp_path / "staging"), str(tmp_path / "marts")
            )
            assert (
                len(get_built_tables(warehouse.refresh(resume=True)))
                == expected_build_count
            )

    def test_rebuilds_only_stale_or_corrupt_tables(self, warehouse, tmp_path):
        warehouse.refresh()
        assert get_built_tables(warehouse.refresh(resume=True)) == []

        next(iter(get_parquet_mtimes(tmp_path / "marts/trips_by_hour"))).write_bytes(
            b""
        )
        assert get_built_tables(warehouse.refresh(resume=True)) == ["trips_by_hour"]

        with open(warehouse.zone_csv, "a") as lookup_file:
            lookup_file.write("999,Harbour,New pier\n")
        assert get_built_tables(warehouse.refresh(resume=True)) == ["trips_by_zone"]

        write_monthly_files(tmp_path / "raw", rideshare=[Trip("2025-09-01")])
        assert get_built_tables(warehouse.refresh(resume=True)) == [
            "fhvhv",
            *(m.name for m in marts.CROSS_MODE_MARTS),
        ]


def test_reconciliation_accounts_for_dropped_rows_and_detects_stale_mart(
    spark, warehouse
):
    warehouse.refresh()
    assert_rows_equal(
        verify_layer_totals(warehouse),
        [
            ("yellow", 10, 5, 5, 5, 5, 5, 5, 0, True),
            ("rideshare", 6, 0, 6, 6, 6, 6, 4, 2, True),
        ],
    )
    stale_df = spark.createDataFrame(
        EXPECTED_MARTS[marts.TRIPS_BY_HOUR][1:], marts.TRIPS_BY_HOUR.schema
    )
    replace_table(stale_df, warehouse.marts.path(marts.TRIPS_BY_HOUR))
    with pytest.raises(
        CountMismatchError, match="'mode': 'rideshare'.*'hour_trips': 5"
    ):
        verify_layer_totals(warehouse)


class TestSilverByYear:
    def test_reads_and_rebuilds_only_target_year_partition(self, warehouse, tmp_path):
        table = YearPartitionedSilverTable(warehouse.staging, RIDESHARE)
        table.build(warehouse.raw.paths(RIDESHARE))
        other_year_mtimes = {
            path: mtime
            for path, mtime in get_parquet_mtimes(table.path).items()
            if "=2020" not in str(path)
        }

        write_monthly_files(
            tmp_path / "raw",
            rideshare=[Trip("2020-12-31", file="2025-02"), Trip("2025-02-01")],
        )
        table.rebuild_year(warehouse.raw.paths(RIDESHARE), 2020)
        assert other_year_mtimes.items() <= get_parquet_mtimes(table.path).items()
        assert warehouse.staging.read(RIDESHARE).count() == 7

        # Corrupt the other years' files to verify partition pruning: reading any of them would fail.
        for path in other_year_mtimes:
            path.write_bytes(b"junk")
        assert table.read_year(2020).columns == list(RIDESHARE.columns)
        assert collect_sorted_rows(table.read_year(2020))[-1][0] == datetime(
            2020, 12, 31
        )

    def test_empty_table_has_silver_columns(self, spark, tmp_path):
        staging = Staging(spark, str(tmp_path / "staging"))
        YearPartitionedSilverTable(staging, YELLOW).build(
            [f"{write_monthly_files(tmp_path / 'raw', YELLOW_OUTSIDE_WINDOW)}/yellow*"]
        )
        assert staging.read(YELLOW).columns == list(YELLOW.columns)
        assert staging.read(YELLOW).isEmpty()
