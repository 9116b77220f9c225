from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tripstrata.sources.tables import create_small_dataframe
from tripstrata.study import DEFAULT_STUDY_WINDOW, StudyWindow


@given(
    st.sets(st.integers(2015, 2026), min_size=1),
    st.integers(0, 364),
    st.dates(date(2014, 1, 1), date(2028, 1, 1)),
)
def test_spans_exactly_cover_study_years_from_start_date(years, offset, day):
    start = date(min(years), 1, 1) + timedelta(days=offset)
    spans = StudyWindow(tuple(sorted(years)), start).spans()
    assert sum(span_start <= day < span_end for span_start, span_end in spans) == (
        day.year in years and day >= start
    )


def test_spans_merge_adjacent_years():
    assert DEFAULT_STUDY_WINDOW.spans() == [
        (date(2019, 2, 1), date(2021, 1, 1)),
        (date(2025, 1, 1), date(2026, 1, 1)),
    ]


def test_day_and_month_counts_reflect_partial_first_year():
    assert [
        DEFAULT_STUDY_WINDOW.days_in(year) for year in DEFAULT_STUDY_WINDOW.years
    ] == [334, 366, 365]
    assert [
        DEFAULT_STUDY_WINDOW.months_in(year) for year in DEFAULT_STUDY_WINDOW.years
    ] == [11, 12, 12]


@pytest.mark.parametrize(
    "years, start", [((), None), ((2020, 2019), None), ((2019,), date(2020, 1, 1))]
)
def test_rejects_invalid_window(years, start):
    with pytest.raises(ValueError):
        StudyWindow(years, start)


def test_calendar_contains_each_study_day_once(spark):
    days = [row.day for row in DEFAULT_STUDY_WINDOW.calendar(spark).collect()]
    assert len(days) == len(set(days)) == 334 + 366 + 365


def test_excluded_timestamps_have_expected_reason(spark):
    expected_reasons = {
        None: "null_timestamp",
        datetime(2018, 12, 31, 23, 59, 59): "other_year",
        datetime(2019, 1, 31, 23, 59, 59, 999999): "before_start",
        datetime(2019, 2, 1): None,
        datetime(2020, 12, 31, 23, 59, 59, 999999): None,
        datetime(2021, 1, 1): "other_year",
        datetime(2025, 1, 1): None,
        datetime(2026, 1, 1): "other_year",
    }
    df = create_small_dataframe(
        spark,
        [(timestamp,) for timestamp in expected_reasons],
        "pickup_datetime timestamp",
    )
    for timestamp, reason, in_window in df.select(
        "pickup_datetime",
        DEFAULT_STUDY_WINDOW.exclusion(),
        DEFAULT_STUDY_WINDOW.contains(),
    ).collect():
        assert reason == expected_reasons[timestamp]
        assert bool(in_window) == (reason is None)
