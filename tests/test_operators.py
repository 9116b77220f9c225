"""Test the generic operators against brute-force Python implementations."""

import math
import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tripstrata.errors import ConvergenceError
from tripstrata.functions.clock import MICROS_PER_HOUR, PICKUP_PARTS, resolve_dimensions
from tripstrata.operators import lookup, quantiles
from tripstrata.operators.asof import with_latest_value
from tripstrata.operators.copies import preaggregate_hot_keys
from tripstrata.operators.counting import with_mode_shift
from tripstrata.operators.intervals import daily_peak_overlap
from tripstrata.operators.iteration import iterate_until_converged
from tripstrata.session import run_concurrently
from tripstrata.sources.tables import create_small_dataframe

START = datetime(2020, 2, 27)


class TestQuantiles:
    @pytest.fixture
    def groups(self):
        rng = random.Random(1)
        return {
            "single": [3.0],
            "pair in two cells": [1.0, 1000.0],
            "all equal": [7.5] * 300,
            "mostly equal": [10.0] * 400
            + [10 + rng.random() / 100 for _ in range(401)],
            "crowded": [20 + rng.random() ** 12 / 1000 for _ in range(1000)],
            "neighbouring doubles": [1 + n * 2**-52 for n in range(200)],
            "extremes": [1e-300, 1e-10, 1.0, 1e300, 1.7e308],
            None: [rng.lognormvariate(2, 1) for _ in range(990)],
        }

    @pytest.fixture
    def values(self, spark, groups):
        rows = [(name, value) for name, values in groups.items() for value in values]
        return create_small_dataframe(spark, rows, "name string, amount double")

    @pytest.fixture(
        params=["two passes", "narrowing repeatedly", "without a broadcast"],
        autouse=True,
    )
    def limits(self, request, monkeypatch):
        if request.param == "narrowing repeatedly":
            monkeypatch.setattr(quantiles, "MAX_VALUES_PER_TASK", 5)
            monkeypatch.setattr(quantiles, "CELLS_PER_BRACKET", 16)
        if request.param == "without a broadcast":
            monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)

    def test_medians(self, groups, values):
        expected = [
            (name, len(group), statistics.median(group))
            for name, group in groups.items()
            if len(group) > 1
        ]
        assert_rows_equal(
            quantiles.exact_median(values, ["name"], "amount", min_size=2),
            expected,
            tolerance=0,
        )

    def test_percentiles(self, groups, values):
        percentiles = {"lowest": 0, "p10": 10, "p90": 90, "highest": 100}
        expected = [
            (
                name,
                len(group),
                *(
                    sorted(group)[max(math.ceil(len(group) * p / 100), 1) - 1]
                    for p in percentiles.values()
                ),
            )
            for name, group in groups.items()
        ]
        assert_rows_equal(
            quantiles.exact_percentiles(values, ["name"], "amount", percentiles),
            expected,
            tolerance=0,
        )


def test_date_parts_are_correct_around_calendar_boundaries(spark):
    boundaries = [
        datetime(1500, 3, 1),
        datetime(1969, 12, 31, 23),
        datetime(1970, 1, 1),
        datetime(2019, 3, 10, 2),
    ]
    boundaries += [datetime(2020, 3, 1), datetime(2021, 1, 1), datetime(9999, 12, 31)]
    times = [
        boundary + timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]
    trips = create_small_dataframe(
        spark, [(time,) for time in [*times, None]], "pickup_datetime timestamp"
    )
    expected = [
        (time.year, time.month, time.date(), time.isoweekday(), time.hour)
        for time in times
    ]
    assert_rows_equal(
        trips.select(resolve_dimensions(*PICKUP_PARTS)), [*expected, (None,) * 5]
    )


def test_asof_lookup_spans_time_buckets_and_respects_lookback(spark):
    rng = random.Random(2)
    lookback = timedelta(hours=3)
    rows = [
        (
            key,
            START + timedelta(minutes=30 * step),
            rng.random() if rng.random() < 0.15 else None,
        )
        for key in (1, 2, None)
        for step in rng.sample(range(400), 250)
    ]

    def get_latest_value(key, time):
        candidates = [
            (t, value)
            for k, t, value in rows
            if k == key and value is not None and time - lookback <= t <= time
        ]
        return max(candidates, default=(None, None))[1]

    events_df = create_small_dataframe(
        spark, rows, "key int, time timestamp, value double"
    )
    expected = [(key, time, get_latest_value(key, time)) for key, time, _ in rows]
    assert_rows_equal(
        with_latest_value(events_df, ["key"], "time", "value", lookback), expected
    )


@pytest.mark.parametrize(
    "slot_hours", [1 / 30, 4], ids=["an instant per slot", "many instants per slot"]
)
def test_daily_peak_overlap_matches_brute_force(spark, monkeypatch, slot_hours):
    monkeypatch.setattr(
        "tripstrata.operators.intervals.SWEEP_SLOT_MICROS",
        round(slot_hours * MICROS_PER_HOUR),
    )
    rng = random.Random(3)
    tick = timedelta(minutes=20)
    intervals = [
        ("whole day", START, START + timedelta(days=1)),
        ("overnight", START - tick, START + tick),
    ]
    intervals += [
        ("back to back", START + n * tick, START + (n + 1) * tick) for n in range(5)
    ]
    for start in (START + rng.randrange(500) * tick for _ in range(150)):
        intervals.append(
            ("random", start, start + rng.choice([1, 2, 3, 30, 72]) * tick)
        )

    peaks = defaultdict(lambda: (0, None))
    for key in {key for key, _, _ in intervals}:
        for instant in (START + n * tick for n in range(-2, 600)):
            active_count = sum(
                k == key and start <= instant < end for k, start, end in intervals
            )
            if active_count > peaks[key, instant.date()][0]:
                peaks[key, instant.date()] = (active_count, instant)

    intervals_df = create_small_dataframe(
        spark, intervals, "key string, opens timestamp, closes timestamp"
    )
    expected = [(*group_key, *peak) for group_key, peak in peaks.items() if peak[0]]
    assert_rows_equal(
        daily_peak_overlap(intervals_df, ["key"], "opens", "closes"), expected
    )


def test_only_hot_keys_are_preaggregated(spark):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, -1, id div 3) AS key", "1L AS trips"
    )
    assert_rows_equal(
        preaggregate_hot_keys(df, ["key"]),
        [(-1, 300)] + [(key, 1) for key in range(300)] * 2,
    )


def test_first_failure_cancels_concurrent_jobs(spark):
    def run_job(should_fail):
        if should_fail:
            raise InterruptedError
        finished.append(
            spark.range(10**11, numPartitions=1).selectExpr("max(xxhash64(id))").first()
        )

    finished = []
    with pytest.raises(InterruptedError):
        run_concurrently(spark, run_job, [False, True])
    assert not finished


def test_mode_share_rounds_half_up(spark):
    counts = create_small_dataframe(
        spark,
        [(2019, "a", 247), (2019, "b", 1753)],
        "year int, mode string, trips bigint",
    )
    assert collect_sorted_rows(with_mode_shift(counts).select("pct")) == [
        (12.4,),
        (87.7,),
    ]


class TestIteration:
    @staticmethod
    def halve(state):
        return state.selectExpr("id div 2 AS id")

    def test_iterates_until_all_rows_converge(self, spark):
        assert (
            collect_sorted_rows(
                iterate_until_converged(
                    spark.range(7, 10), self.halve, "id > 0", max_steps=4
                )
            )
            == [(0,)] * 3
        )

    def test_raises_when_not_converged(self, spark):
        with pytest.raises(ConvergenceError):
            iterate_until_converged(
                spark.range(7, 10), self.halve, "id > 0", max_steps=3
            )
