"""Test that reports use their data's study window. The calendar repeats every 28 years, so shifted results must match."""

import re
from datetime import date

import pytest

from tests.compare import collect_sorted_rows
from tests.rows import Trip, write_snapshot
from tripstrata.catalog import REPORTS
from tripstrata.sources.raw_data import open_raw
from tripstrata.study import DEFAULT_STUDY_WINDOW, StudyWindow

CALENDAR_CYCLE_YEARS = 28
WINDOW_DEPENDENT_REPORTS = """
    daily_trips_rolling unusual_volume_days collapse_and_rebound share_vs_baseline share_shift_decomposition
    fare_price_index recovery_vs_baseline monthly_recovery zone_recovery weekday_hour_profile hourly_shape_change
    raw_study_year_counts filter_study_years filter_since study_window zone_demand_forecast zone_collapse_dates
    route_matrix_balance replace_reissued_months merge_period_mart build_silver_yellow silver_partitioned_by_year
    timestamp_audit quarantine_bad_trips
""".split()


def build_shifted_study(spark, data_dir, year_offset):
    years = tuple(year + year_offset for year in DEFAULT_STUDY_WINDOW.years)
    trips = [
        Trip(f"{year}-{month:02}-{day:02} {day:02}:00:00", origin=1 + day % 2)
        for year_index, year in enumerate([*years, years[1] + 1])
        for month in (1, 3, 11, 12)
        for day in range(1, 24, year_index + 1)
    ] * 20
    window = StudyWindow(years, date(years[0], DEFAULT_STUDY_WINDOW.start.month, 1))
    return open_raw(spark, write_snapshot(data_dir, trips, trips[::3]), window)


@pytest.fixture(scope="module")
def studies(spark, tmp_path_factory):
    return [
        build_shifted_study(spark, tmp_path_factory.mktemp("study"), year_offset)
        for year_offset in (0, CALENDAR_CYCLE_YEARS)
    ]


def to_normalized_text(value):
    """Return ``repr(value)`` with floats rounded and shifted years mapped back to the default study window."""
    text = re.sub(
        r"\d+\.\d+(e-\d+)?", lambda match: f"{float(match[0]):.6f}", repr(value)
    )
    return re.sub(
        r"(?<![\d.])20[45]\d(?![\d.])",
        lambda match: str(int(match[0]) - CALENDAR_CYCLE_YEARS),
        text,
    )


@pytest.mark.parametrize("name", WINDOW_DEPENDENT_REPORTS)
def test_shifted_study_window_produces_equivalent_report(spark, studies, name):
    baseline_df, shifted_df = (REPORTS[name](spark, study) for study in studies)
    assert to_normalized_text(shifted_df.columns) == to_normalized_text(
        baseline_df.columns
    )
    assert (
        to_normalized_text(collect_sorted_rows(shifted_df))
        == to_normalized_text(collect_sorted_rows(baseline_df))
        != "[]"
    )
