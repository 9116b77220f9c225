"""Test that streaming output matches batch output regardless of arrival order, micro-batch boundaries and restarts."""

import math
import os
import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_parquet_mtimes,
    collect_sorted_rows,
)
from tests.rows import (
    ZONES,
    Trip,
    generate_dirty_trips,
    write_snapshot,
    write_trips,
    yellow_layout,
)
from tripstrata.errors import LayoutConflictError
from tripstrata.explore.crosscheck_sql import TRIPS_WITH_MODE
from tripstrata.operators import lookup
from tripstrata.plans import crosscheck_sql
from tripstrata.plans.compaction import compact
from tripstrata.plans.marts import MODE_SHIFT_YOY, MartStore
from tripstrata.plans.silver import Staging, stage_all
from tripstrata.sources.feeds import RIDESHARE
from tripstrata.sources.raw_data import Snapshot
from tripstrata.streaming import marts, merge_sink, silver, spells
from tripstrata.streaming.landing import Landing, await_queries

YELLOW_TRIPS = generate_dirty_trips(300, seed=5)
RIDESHARE_TRIPS = generate_dirty_trips(600, seed=6)
FILE_COUNTER = count()


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    return Snapshot(
        spark,
        write_snapshot(tmp_path_factory.mktemp("all"), YELLOW_TRIPS, RIDESHARE_TRIPS),
    )


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"), files_per_batch=1)


@pytest.fixture
def store(spark, tmp_path):
    return MartStore(spark, str(tmp_path / "marts"))


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def write_landing_files(landing, yellow=(), rideshare=()):
    trips_by_layout = defaultdict(list, rideshare_trips=list(rideshare))
    for trip in yellow:
        trips_by_layout[yellow_layout(trip.file_month)].append(trip)
    return [
        write_trips(
            f"{landing.path(layout)}/{next(FILE_COUNTER)}.parquet", layout, trips
        )
        for layout, trips in trips_by_layout.items()
    ]


def delete_last_commit(checkpoint):
    """Simulate a crash between writing and committing the last micro-batch, so it is replayed on restart."""
    for commits_dir in Path(checkpoint).rglob("commits"):
        last_commit = max(
            (path for path in commits_dir.iterdir() if path.name.isdigit()),
            key=lambda path: int(path.name),
        )
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def stream_all_trips(landing, checkpoint, start_queries):
    """Stream shuffled trips in three micro-batches, replaying the second. Most yellow trips arrive in the third."""
    yellow, rideshare = (
        random.Random(7).sample(trips, len(trips))
        for trips in (YELLOW_TRIPS, RIDESHARE_TRIPS)
    )
    write_landing_files(landing, rideshare=rideshare[0::3])
    write_landing_files(landing, yellow[:100], rideshare[1::3])
    await_queries(start_queries())
    delete_last_commit(checkpoint)
    write_landing_files(landing, yellow[100:], rideshare[2::3])
    await_queries(start_queries())


def test_silver_ingest(spark, landing, checkpoint, snapshot, tmp_path):
    staging = Staging(spark, str(tmp_path / "staging"))
    stream_all_trips(
        landing,
        checkpoint,
        lambda: silver.start_silver_ingest(landing, staging, checkpoint),
    )
    assert_matches_sql(staging.trips(), snapshot.folder, TRIPS_WITH_MODE)


def test_streaming_table_rejects_compaction_and_requires_metadata_log(
    spark, landing, checkpoint, tmp_path
):
    staging = Staging(spark, str(tmp_path / "staging"))
    for day in (1, 2):
        files = write_landing_files(landing, rideshare=[Trip(f"2020-05-0{day}")])
        await_queries(silver.start_silver_ingest(landing, staging, checkpoint))
        with pytest.raises(LayoutConflictError, match="kept by a stream"):
            compact(staging, RIDESHARE)
        assert staging.read(RIDESHARE).count() == day
    staging.build(RIDESHARE, files)
    with pytest.raises(LayoutConflictError, match="lost the log"):
        silver.start_silver_ingest(landing, staging, checkpoint)


def test_late_trip_rewrites_only_affected_partitions(landing, checkpoint, store):
    table = spells.get_spell_table(store)
    write_landing_files(
        landing, rideshare=[Trip(f"2020-0{month}-01 00:10") for month in range(1, 7)]
    )
    await_queries([spells.start_busy_spells(landing, store, checkpoint)])
    mtimes = {
        month: get_parquet_mtimes(f"{table.path}/period=2020-0{month}")
        for month in range(1, 7)
    }
    write_landing_files(landing, rideshare=[Trip("2020-02-29 23:40")])
    await_queries([spells.start_busy_spells(landing, store, checkpoint)])
    assert [
        month
        for month in mtimes
        if get_parquet_mtimes(f"{table.path}/period=2020-0{month}") != mtimes[month]
    ] == [2, 3]
    assert collect_sorted_rows(table.read().select("trips")) == [(1,)] * 5 + [(2,)]


def test_distinct_trips_stream_reads_each_row_once(landing, checkpoint, store):
    for days in ([1, 2, 2], [2, 3]):
        write_landing_files(
            landing, rideshare=[Trip(f"2020-05-0{day}") for day in days]
        )
        await_queries(
            [query := silver.start_distinct_trips(landing, store.folder, checkpoint)]
        )
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            days
        )


def test_silver_ingest_rejects_batch_table_and_preserves_its_rows(
    landing, checkpoint, snapshot, tmp_path
):
    staging = stage_all(snapshot, str(tmp_path))
    with pytest.raises(LayoutConflictError):
        silver.start_silver_ingest(landing, staging, checkpoint)
    assert_matches_sql(staging.trips(), snapshot.folder, TRIPS_WITH_MODE)


@pytest.mark.parametrize(
    "broadcast_limit", [lookup.BROADCAST_LIMIT_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_removes_duplicates_in_past_and_current_months(
    landing, checkpoint, store, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    may, june = (
        [Trip(f"2020-{month}-0{day}", None, fare=math.nan) for day in range(1, 6)]
        for month in ("05", "06")
    )
    for trips in (may[:4] + june[:1], may[3:] + june):
        write_landing_files(landing, rideshare=trips)
        await_queries([silver.start_distinct_trips(landing, store.folder, checkpoint)])
    pickups_df = silver.read_distinct_trips(store.spark, store.folder).select(
        "pickup_datetime"
    )
    assert collect_sorted_rows(pickups_df) == [
        (trip.pickup_time,) for trip in may + june
    ]


def test_distinct_trips(spark, landing, checkpoint, snapshot, tmp_path):
    path = str(tmp_path / "distinct")
    stream_all_trips(
        landing,
        checkpoint,
        lambda: [silver.start_distinct_trips(landing, path, checkpoint)],
    )
    assert_rows_equal(
        silver.read_distinct_trips(spark, path),
        snapshot.trips().select(silver.DEDUP_KEYS).distinct().collect(),
    )


def test_trips_by_period(spark, landing, checkpoint, snapshot, store):
    stream_all_trips(
        landing,
        checkpoint,
        lambda: [marts.start_trips_by_period(landing, store, checkpoint)],
    )
    assert_matches_sql(
        marts.get_period_table(store).read(),
        snapshot.folder,
        crosscheck_sql.TRIPS_BY_PERIOD,
    )


def test_mode_shift(landing, checkpoint, snapshot, store):
    await_queries([marts.start_mode_shift(landing, store, checkpoint)])
    assert marts.read_mode_shift(store).isEmpty()
    stream_all_trips(
        landing,
        checkpoint,
        lambda: [marts.start_mode_shift(landing, store, checkpoint)],
    )
    assert_matches_sql(
        store.read(MODE_SHIFT_YOY), snapshot.folder, crosscheck_sql.MODE_SHIFT_YOY
    )


def test_borough_hourly(spark, landing, checkpoint, snapshot, store):
    zones_df = snapshot.zones()
    stream_all_trips(
        landing,
        checkpoint,
        lambda: [marts.start_borough_hourly(landing, zones_df, store, checkpoint)],
    )
    borough_by_zone = {zone: borough for zone, borough, *_ in ZONES}
    expected = Counter(
        (
            trip.pickup_datetime.replace(minute=0, second=0, microsecond=0),
            borough_by_zone[trip.pu_location_id],
            trip.mode,
        )
        for trip in snapshot.trips().collect()
        if trip.pu_location_id in borough_by_zone
    )
    assert_rows_equal(
        marts.get_borough_hourly_table(store).read(),
        [(*key, trip_count) for key, trip_count in expected.items()],
    )


def test_busy_spells(spark, landing, checkpoint, snapshot, store):
    stream_all_trips(
        landing,
        checkpoint,
        lambda: [spells.start_busy_spells(landing, store, checkpoint)],
    )
    expected = []
    for *series_key, pickup in collect_sorted_rows(
        snapshot.trips().select(*spells.SERIES_KEYS, "pickup_datetime").dropna()
    ):
        if (
            not expected
            or expected[-1][:2] != series_key
            or pickup - expected[-1][3] > timedelta(minutes=30)
        ):
            expected.append([*series_key, pickup, pickup, 0])
        expected[-1][3:] = pickup, expected[-1][4] + 1
    assert_rows_equal(spells.get_spell_table(store).read(), expected)


def test_late_trip_merges_spells_across_months_and_preserves_older_partitions(
    spark, landing, checkpoint, store
):
    table = spells.get_spell_table(store)
    write_landing_files(
        landing,
        rideshare=[
            Trip("2019-06-01 12:00:00"),
            Trip("2019-12-31 23:30:00"),
            Trip("2020-01-01 00:30:00"),
        ],
    )
    await_queries([spells.start_busy_spells(landing, store, checkpoint)])
    assert table.read().count() == 3
    june_mtimes = get_parquet_mtimes(f"{table.path}/period=2019-06")

    write_landing_files(landing, rideshare=[Trip("2020-01-01 00:00:00")])
    await_queries([spells.start_busy_spells(landing, store, checkpoint)])
    merged_spell = (
        "rideshare",
        1,
        datetime(2019, 12, 31, 23, 30),
        datetime(2020, 1, 1, 0, 30),
        3,
    )
    assert collect_sorted_rows(table.read())[1:] == [merged_spell]
    assert june_mtimes and june_mtimes.items() <= get_parquet_mtimes(table.path).items()


def test_rejects_new_checkpoint_for_existing_table(landing, checkpoint, store):
    write_landing_files(landing, rideshare=[Trip("2020-01-01")])
    await_queries([spells.start_busy_spells(landing, store, checkpoint)])
    with pytest.raises(LayoutConflictError, match="not written from the checkpoint"):
        spells.start_busy_spells(landing, store, f"{checkpoint}-new")


def test_recovers_from_interrupted_partition_overwrite(
    spark, landing, checkpoint, store, monkeypatch
):
    write_landing_files(
        landing, rideshare=[Trip("2020-01-01 08:00:00"), Trip("2020-01-05 08:00:00")]
    )
    await_queries([spells.start_busy_spells(landing, store, checkpoint)])
    replace_partitions = merge_sink.replace_partitions

    def truncate_partitions_and_fail(df, *args):
        replace_partitions(df.limit(0), *args)
        raise InterruptedError

    write_landing_files(landing, rideshare=[Trip("2020-01-01 08:10:00")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(merge_sink, "replace_partitions", truncate_partitions_and_fail)
        await_queries([spells.start_busy_spells(landing, store, checkpoint)])
    await_queries([spells.start_busy_spells(landing, store, checkpoint)])
    assert collect_sorted_rows(
        spells.get_spell_table(store).read().select("trips")
    ) == [(1,), (2,)]


def test_running_query_ingests_file_with_old_mtime(
    spark, landing, checkpoint, store, tmp_path
):
    write_landing_files(landing, rideshare=[Trip("2025-06-01")])
    query = marts.start_trips_by_period(
        replace(landing, interval="100 milliseconds"), store, checkpoint
    )
    try:
        query.processAllAvailable()
        late_file = write_trips(
            tmp_path / "delayed.parquet", "rideshare_trips", [Trip("2025-06-02")]
        )
        os.utime(late_file, (1e9, 1e9))
        os.link(late_file, f"{landing.path('rideshare_trips')}/delayed.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(marts.get_period_table(store).read()) == [
        (2025, 6, "rideshare", 2)
    ]
