from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from tests.compare import assert_rows_equal, job_group, collect_sorted_rows
from tests.rows import Trip, write_monthly_files, write_trips
from tripstrata.errors import (
    LayoutConflictError,
    MissingInput,
    SchemaConflictError,
    TripDataError,
)
from tripstrata.sources import drift, monthly, storage
from tripstrata.sources.feeds import RIDESHARE, YELLOW
from tripstrata.sources.raw_data import ZONES_RAW_SCHEMA
from tripstrata.sources.scratch import ScratchFolder, get_shared_folder
from tripstrata.sources.tables import (
    read_table,
    replace_partitions,
    replace_table,
    create_small_dataframe,
)
from tripstrata.sources.zones import read_zone_csv, write_zone_csv


def write_columns(path, **columns):
    pq.write_table(pa.table(columns), path)


class TestDrift:
    def test_falls_back_to_hadoop_filesystem(self, spark, tmp_path, mounted, caplog):
        for i in range(300):
            write_columns(
                tmp_path / f"{i:03}.parquet", riders=[i if i % 3 else float(i)]
            )
        with job_group(spark) as get_jobs:
            assert [
                len(group.paths)
                for group in drift.group_files_by_schema(spark, [mounted])
            ] == [100, 200]
        assert len(get_jobs()) <= 4 and "through Hadoop" in caplog.text
        assert_rows_equal(
            drift.read_with_merged_schema(spark, [mounted]),
            [(float(i),) for i in range(300)],
        )

    def test_corrupt_footer_raises_with_hadoop_fallback(self, spark, tmp_path, mounted):
        write_columns(tmp_path / "a.parquet", riders=[1])
        (tmp_path / "b.parquet").write_text("made up: no Parquet file")
        with pytest.raises(Py4JJavaError, match="not a Parquet file"):
            drift.group_files_by_schema(spark, [mounted])

    def test_job_count_is_bounded_for_many_files(self, spark, tmp_path):
        for i in range(300):
            write_columns(
                tmp_path / f"{i:03}.parquet", riders=[i if i % 3 else float(i)]
            )
        with job_group(spark) as get_jobs:
            assert [
                len(group.paths)
                for group in drift.group_files_by_schema(spark, [str(tmp_path)])
            ] == [100, 200]
        assert len(get_jobs()) <= 4

    def test_corrupt_footer_raises(self, spark, tmp_path):
        write_columns(tmp_path / "a.parquet", riders=[1])
        (tmp_path / "b.parquet").write_text("made up: no Parquet file")
        with pytest.raises(PythonException, match="magic bytes"):
            drift.group_files_by_schema(spark, [str(tmp_path)])

    def test_merges_columns_by_name_and_widens_types(self, spark, tmp_path):
        write_columns(
            tmp_path / "a.parquet",
            id=pa.array([1], pa.int32()),
            riders=[1.5],
            Fee=[None],
        )
        write_columns(
            tmp_path / "b.parquet", riders=[2], id=[2**40], fee=[0.5], note=["x"]
        )
        write_columns(
            tmp_path / "c.parquet",
            id=pa.array([3], pa.int32()),
            riders=[3.0],
            Fee=[None],
        )
        df = drift.read_with_merged_schema(spark, [str(tmp_path)])
        assert df.dtypes == [
            ("riders", "double"),
            ("id", "bigint"),
            ("fee", "double"),
            ("note", "string"),
        ]
        assert collect_sorted_rows(df) == [
            (1.5, 1, None, None),
            (2.0, 2**40, 0.5, "x"),
            (3.0, 3, None, None),
        ]
        assert [
            len(group.paths)
            for group in drift.group_files_by_schema(spark, [str(tmp_path)])
        ] == [2, 1]

    def test_schema_conflict_reports_column_and_both_files(self, spark, tmp_path):
        write_columns(tmp_path / "a.parquet", riders=[1])
        write_columns(tmp_path / "b.parquet", riders=["one"])
        with pytest.raises(
            SchemaConflictError,
            match=r"riders .* bigint in .*a\.parquet and as string in .*b\.parquet",
        ):
            drift.read_with_merged_schema(spark, [str(tmp_path)])

    def test_handles_overlapping_globs_and_special_characters(self, spark, tmp_path):
        write_columns(tmp_path / "a [copy] 50%.parquet", **{"a.b c": [1]})
        (tmp_path / "_SUCCESS").touch()
        assert collect_sorted_rows(
            drift.read_with_merged_schema(spark, [str(tmp_path), f"{tmp_path}/*"])
        ) == [(1,)]

    def test_raises_when_no_files_match(self, spark, tmp_path):
        with pytest.raises(MissingInput, match="no Parquet file matches"):
            drift.read_with_merged_schema(spark, [f"{tmp_path}/*.parquet"])


class TestFeeds:
    def test_handles_schema_drift_and_casts_overflowing_codes_to_null(
        self, spark, tmp_path
    ):
        trips = [
            Trip("2019-03-10 02:30:00", passengers=1.5),
            Trip("2025-01-01", 2**31, passengers=3, payment=2**35),
        ]
        df = YELLOW.read_files(
            spark, [monthly.file_pattern(write_monthly_files(tmp_path, trips), YELLOW)]
        )
        assert collect_sorted_rows(
            df.select(
                "pickup_datetime", "passenger_count", "pu_location_id", "payment_type"
            )
        ) == [
            (datetime(2019, 3, 10, 2, 30), 1.5, 1, 1),
            (datetime(2025, 1, 1), 3.0, None, None),
        ]

    def test_raw_column_names_are_case_insensitive(self, spark, tmp_path):
        path = write_trips(
            tmp_path / "trips.parquet",
            "rideshare_trips",
            [Trip("2020-01-01", origin=7)],
        )
        pq.write_table(
            pq.read_table(path).rename_columns({"pulocationid": "PULocationID"}), path
        )
        assert RIDESHARE.read_files(spark, [path]).first().pu_location_id == 7

    def test_rejects_file_from_another_feed(self, spark, tmp_path):
        path = write_trips(
            tmp_path / "trips.parquet", "rideshare_trips", [Trip("2020-01-01")]
        )
        with pytest.raises(SchemaConflictError, match="lacks tpep_pickup_datetime"):
            YELLOW.read_files(spark, [path])

    def test_parses_file_month_from_filename(self, spark, tmp_path):
        write_monthly_files(tmp_path, rideshare=[Trip("2019-02-01", file="2019-04")])
        write_trips(
            tmp_path / "fhvhv_tripdata_2020-01-15.parquet/a.parquet",
            "rideshare_trips",
            [Trip("2020-01-02")],
        )
        (tmp_path / "fhvhv_tripdata_2020-02.parquet.download").touch()
        files = monthly.find_monthly_files(spark, str(tmp_path), RIDESHARE)
        assert [Path(path).name for path in files.values()] == [
            monthly.file_name(RIDESHARE, month) for month in files
        ]
        df = monthly.read_monthly_files(spark, RIDESHARE, files.values())
        assert collect_sorted_rows(df.select("file_month")) == [
            (date(2019, 4, 1),),
            (date(2020, 1, 15),),
        ]


def test_read_zone_csv_preserves_text(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_bytes(
        b'"LocationID","Borough","Zone"\r\n1,"N/A"," a, ""b"" "\r\n2,,""\r\nx,Harbour,Quay\r\n'
    )
    expected = [
        (1, "N/A", ' a, "b" ', None),
        (2, None, "", None),
        (None, "Harbour", "Quay", None),
    ]
    assert_rows_equal(read_zone_csv(spark, str(path)), expected)


def test_zone_csv_round_trip_preserves_text(spark, tmp_path):
    # Synthetic names that cover CSV serialization edge cases.
    names = [
        None,
        "",
        " ",
        "a\rb",
        "a\r\nb",
        "x\\",
        '\\"',
        '""',
        "#a",
        "NULL",
        "a,b",
        "Île",
        "y" * 30_000,
    ]
    zones = [(zone_id, name, name, name) for zone_id, name in enumerate(names)]
    write_zone_csv(
        create_small_dataframe(spark, zones, ZONES_RAW_SCHEMA), str(tmp_path / "zones")
    )
    assert_rows_equal(read_zone_csv(spark, str(tmp_path / "zones")), zones)


class TestTables:
    SCHEMA = "value string, part int"

    def test_replace_partitions_clears_targets_without_new_rows_and_preserves_others(
        self, spark, tmp_path
    ):
        path = str(tmp_path / "table")
        replace_table(
            create_small_dataframe(
                spark, [("old", 1), ("old", 2), ("old", 3)], self.SCHEMA
            ),
            path,
            ["part"],
        )
        replace_partitions(
            create_small_dataframe(spark, [("new", 1)], self.SCHEMA),
            path,
            "part",
            [1, 2, 4],
        )
        assert collect_sorted_rows(read_table(spark, path, self.SCHEMA)) == [
            ("new", 1),
            ("old", 3),
        ]

    @pytest.mark.parametrize(
        "split_by", [[], ["value"]], ids=["flat", "split otherwise"]
    )
    def test_replace_partitions_rejects_mismatched_partitioning(
        self, spark, tmp_path, split_by
    ):
        path = str(tmp_path / "table")
        replace_table(
            create_small_dataframe(spark, [("old", 1), ("old", 2)], self.SCHEMA),
            path,
            split_by,
        )
        with pytest.raises(LayoutConflictError, match="not split by part"):
            replace_partitions(
                create_small_dataframe(spark, [("new", 1)], self.SCHEMA),
                path,
                "part",
                [1],
            )
        assert (
            collect_sorted_rows(read_table(spark, path, self.SCHEMA).select("value"))
            == [("old",)] * 2
        )

    def test_read_table_raises_after_failed_write(self, spark, tmp_path):
        path = str(tmp_path / "table")
        replace_table(spark.range(3), path)
        with pytest.raises(Exception, match="disk full"):
            replace_table(
                spark.range(3).selectExpr(
                    "if(id < 2, id, raise_error('disk full')) AS id"
                ),
                path,
            )
        with pytest.raises(MissingInput, match="partly written"):
            read_table(spark, path, "id bigint")


class TestStorage:
    def test_journal_preserves_order_and_ignores_uncommitted_files(
        self, spark, tmp_path
    ):
        journal = storage.Journal(spark, str(tmp_path))
        (tmp_path / ".draft-abandoned").write_text("{")
        for number in range(12):
            journal.append({"number": number})
        assert [record["number"] for record in journal.records()] == list(range(12))

    def test_fingerprint_changes_on_every_write_and_is_otherwise_stable(
        self, spark, tmp_path
    ):
        path, fingerprints = str(tmp_path / "table"), []
        for write in (
            lambda: replace_table(spark.range(3), path),
            lambda: replace_table(spark.range(3), path),
            lambda: write_columns(tmp_path / "table/added.parquet", id=[4]),
        ):
            write()
            fingerprints += [storage.fingerprint(spark, [path]) for _ in range(2)]
        assert len(set(fingerprints)) == 3 and fingerprints[0::2] == fingerprints[1::2]

    def test_rename_does_not_overwrite_destination(self, spark, tmp_path):
        for name in "ab":
            (tmp_path / name).write_text(name)
        with pytest.raises(FileExistsError):
            storage.rename(spark, str(tmp_path / "a"), str(tmp_path / "b"))
        assert (tmp_path / "b").read_text() == "b"

    def test_scratch_folder_uses_checkpoint_dir_and_deletes_only_itself(self, spark):
        retained_dir = Path(urlparse(ScratchFolder(spark, "kept").path).path)
        with ScratchFolder(spark, "work") as scratch:
            scratch_dir = Path(urlparse(scratch.path).path)
            assert scratch_dir.is_dir() and scratch_dir.is_relative_to(
                spark.conf.get("spark.checkpoint.dir")
            )
        assert retained_dir.is_dir() and not scratch_dir.exists()

    def test_shared_folder_requires_checkpoint_dir_on_cluster(self):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(TripDataError, match="spark.checkpoint.dir"):
            get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
