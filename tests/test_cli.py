"""Tests for the CLI commands, run in-process on the shared test Spark session."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import tripstrata
from tests.compare import get_parquet_mtimes
from tests.rows import Trip, write_monthly_files, write_trips
from tripstrata import catalog, cli

YELLOW_TRIPS = [Trip("2019-01-15"), Trip("2019-03-01"), Trip("2025-03-01", origin=999)]
RIDESHARE_TRIPS = [Trip("2019-03-01"), Trip("2020-03-01")]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the captured output without spaces."""
    write_monthly_files(tmp_path / "raw", YELLOW_TRIPS, RIDESHARE_TRIPS)

    def run_command(command, status=0):
        assert (
            cli.main([arg.replace("~", str(tmp_path)) for arg in command.split()])
            == status
        )
        return "".join(capsys.readouterr()).replace(" ", "")

    return run_command


def test_refresh_resume_and_reconcile(run):
    layer_args = "--raw ~/raw --staging ~/staging --marts ~/marts"
    assert "|yellow|built|2|" in run(f"refresh {layer_args}")
    assert "|mode_shift_yoy|kept|4|" in run(f"refresh {layer_args} --resume")
    assert "|yellow|3|1|2|2|2|2|1|1|true|" in run(f"reconcile {layer_args}")
    assert "layersdisagree" in run(f"reconcile {layer_args} --years 2025", status=1)


def test_individual_jobs_with_custom_study_window(run, tmp_path):
    run(
        "build-silver yellow ~/raw/yellow_* --staging ~/staging --years 2019 --start 2019-01-01"
    )
    assert "|2019|2|" in run(
        "build-marts trips_by_year --staging ~/staging --marts ~/marts"
    )
    assert "partlywritten" in run(
        "build-marts trips_by_hour --staging ~/staging --marts ~/marts", status=1
    )

    run("build-silver fhvhv ~/raw/fhvhv_* --staging ~/staging --by-year")
    run("build-silver fhvhv ~/raw/fhvhv_* --staging ~/staging --only-year 2020")
    for size_args in ("--files 1", "--megabytes 1"):
        run(f"compact fhvhv --staging ~/staging {size_args}")
        assert len(get_parquet_mtimes(tmp_path / "staging/fhvhv")) == 2
    run("build-silver fhvhv ~/raw/fhvhv_* --staging ~/staging --only-year 2020")
    assert sorted(
        pq.read_table(tmp_path / "staging/fhvhv")["pickup_year"].to_pylist()
    ) == [2019, 2020]
    run("build-silver fhvhv ~/raw/fhvhv_* --staging ~/staging --split fhvhv=32")
    assert "notsplitby" in run(
        "build-silver fhvhv ~/raw/fhvhv_* --staging ~/staging --only-year 2020",
        status=1,
    )

    zone_args = "--zones ~/raw/taxi_zone_lookup.csv"
    assert "|Harbour|rideshare|2|" in run(
        f"build-marts trips_by_zone --staging ~/staging --marts ~/marts {zone_args}"
    )
    run(f"publish-trips --staging ~/staging --target ~/published {zone_args}")
    assert pq.read_table(tmp_path / "published/trips_with_zones").num_rows == 4


def test_ingest_load_and_restate(run, tmp_path):
    write_monthly_files(tmp_path / "reissued", rideshare=[Trip("2020-03-02")] * 3)
    assert "|fhvhv|2019|1|false|0|" in run(
        "ingest --monthly ~/raw --target ~/conformed"
    )
    assert "|yellow|2019-01-01|1|1|0|" in run(
        "load-new --monthly ~/raw --staging ~/staging"
    )
    run("load-reissued --monthly ~/reissued --staging ~/staging --revision 2")
    assert "|rideshare|2020-03-01|2|3|3|" in run(
        "load-new --monthly ~/raw --staging ~/staging --services fhvhv"
    )
    run("restate --monthly ~/raw --target ~/monthly --revision 1")
    assert "|2020|3|rideshare|1|3|updated|" in run(
        "restate --monthly ~/reissued --target ~/monthly --revision 2"
    )


def test_refresh_preserves_reissued_files_and_layers_reconcile(run, tmp_path):
    layer_args = "--raw ~/raw --staging ~/staging --marts ~/marts"
    expected_row = "|rideshare|4|0|4|4|4|4|4|0|true|"
    write_monthly_files(tmp_path / "raw/revision=2", rideshare=[Trip("2020-03-02")] * 3)
    run("load-new --monthly ~/raw --staging ~/staging")
    run("load-reissued --monthly ~/raw/revision=2 --staging ~/staging --revision 2")
    run(
        f"build-marts {' '.join(cli.MARTS)} --staging ~/staging --marts ~/marts --zones ~/raw/taxi_zone_lookup.csv"
    )
    assert expected_row in run(f"reconcile {layer_args}")
    run(f"refresh {layer_args} --resume")
    assert expected_row in run(f"reconcile {layer_args}")
    assert "wouldundo" in run(
        "build-silver fhvhv ~/raw/fhvhv_* --staging ~/staging", status=1
    )

    write_monthly_files(tmp_path / "elsewhere", rideshare=[Trip("2020-03-02")] * 5)
    run("load-reissued --monthly ~/elsewhere --staging ~/staging --revision 3")
    run(f"refresh {layer_args}")
    assert "|2020|rideshare|5|100.0|" in run("report mode_share --marts ~/marts")


def test_reports_from_stored_layers_match_reports_from_raw_data(run):
    run("refresh --raw ~/raw --staging ~/staging --marts ~/marts")
    mart_reports = "monthly_average recovery_vs_baseline share_vs_baseline borough_mix borough_mode_share peak_hours"
    args_by_report = dict.fromkeys(
        [*mart_reports.split(), "hourly_mode_ratio"], "--marts ~/marts"
    )
    args_by_report["borough_flows"] = (
        "--staging ~/staging --zones ~/raw/taxi_zone_lookup.csv"
    )
    for name, layer_args in args_by_report.items():
        assert sorted(run(f"report {name} {layer_args}").split()) == sorted(
            run(f"report {name} --raw ~/raw").split()
        )
    assert "needsthesilvertables" in run(
        "report fares_by_period --marts ~/marts", status=1
    )
    assert "needstherawrows" in run(
        "report timestamp_audit --staging ~/staging", status=1
    )


def test_report_skips_marts_that_cannot_be_filtered_to_narrower_window(run):
    run("refresh --raw ~/raw --staging ~/staging --marts ~/marts")
    layer_args = (
        "--staging ~/staging --marts ~/marts --zones ~/raw/taxi_zone_lookup.csv"
    )
    for report in (
        "hourly_mode_ratio --years 2020",
        "borough_mix --years 2020",
        "mode_share --start 2019-03-02",
    ):
        expected = sorted(run(f"report {report} --raw ~/raw").split())
        assert expected != sorted(
            run(f"report {report.split()[0]} --marts ~/marts").split()
        )
        assert expected == sorted(run(f"report {report} {layer_args}").split())
        assert "needsthesilvertables" in run(
            f"report {report} --marts ~/marts", status=1
        )
    assert "|2019|" not in run("report mode_share --start 2019-04-01 --marts ~/marts")


def test_profile_schema_history_and_quarantine(run, tmp_path):
    assert "|tpep_pickup_datetime|timestamp_ntz|3|" in run("profile ~/raw/yellow_*")
    assert "|airport_fee|double|1|2025-03-01|2025-03-01|partial|" in run(
        "schema-history yellow --monthly ~/raw"
    )
    run("quarantine --raw ~/raw --target ~/checked")
    reasons = pq.read_table(tmp_path / "checked/quarantined_trips")[
        "reason"
    ].to_pylist()
    assert sorted(reasons) == ["before_start", "unknown_zone"]


@pytest.mark.parametrize("job", cli.STREAMS)
def test_streaming_job_writes_output_table(run, tmp_path, job):
    write_trips(
        tmp_path / "landing/rideshare_trips/0.parquet",
        "rideshare_trips",
        RIDESHARE_TRIPS,
    )
    run(
        f"stream {job} --landing ~/landing --target ~/live --checkpoint ~/progress --zones ~/raw/taxi_zone_lookup.csv"
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in get_parquet_mtimes(tmp_path / "live")
        )
        == 2
    )


def test_report_is_printed_and_saved(run, small_dir, tmp_path):
    assert "|mode|peak_hour|trough_hour|" in run(
        f"report peak_hours --raw {small_dir} --target ~"
    )
    assert pq.read_table(tmp_path / "peak_hours").num_rows == 2
    assert get_parquet_mtimes(tmp_path / "raw")
    assert "PhysicalPlan" in run("report peak_hours --raw ~/raw --explain")


def test_report_leaves_no_tables_in_checkpoint_dir(spark, run):
    assert "|2025|1|" in run("report trips_by_year --raw ~/raw")
    assert not get_parquet_mtimes(spark.conf.get("spark.checkpoint.dir"))


def test_module_lists_reports_without_starting_spark():
    command = [sys.executable, "-m", "tripstrata", "reports"]
    result = subprocess.run(
        command,
        cwd=Path(tripstrata.__file__).parents[1],
        capture_output=True,
        text=True,
    )
    assert result.returncode == 0
    assert set(catalog.REPORTS) <= set(result.stdout.split())
