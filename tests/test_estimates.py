"""Check that approximate aggregations stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tripstrata.analysis import estimates
from tripstrata.operators.stacking import apply_per_mode
from tripstrata.sources.crosscheck_sql import TRIPS_CTE
from tripstrata.sources.tables import create_small_dataframe


def test_approx_quantiles_are_within_rank_error_bound(spark, any_dir):
    metrics_sql = f"""{TRIPS_CTE}
        SELECT year, mode, unnest(['distance', 'fare', 'minutes']), unnest([trip_distance, fare_amount, minutes]) AS v
        FROM study_trips"""
    groups = defaultdict(list)
    for *key, value in run_sql(
        any_dir, f"SELECT * FROM ({metrics_sql}) WHERE v > 0 AND isfinite(v) ORDER BY v"
    ):
        groups[tuple(key)].append(value)

    result = collect_sorted_rows(estimates.approx_trip_quantiles(spark, any_dir))
    assert [row[:5] for row in result] == [
        (*key, p, len(groups[key])) for key in sorted(groups) for p in (50, 90, 99)
    ]
    for *key, percentile, n, estimate in result:
        min_rank = bisect_left(groups[tuple(key)], estimate) + 1
        max_rank = bisect_right(groups[tuple(key)], estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - (n / 1000 + 1)
            <= n * percentile / 100
            <= max_rank + (n / 1000 + 1)
        )


def test_approx_distinct_routes_are_within_five_percent(spark, any_dir):
    sql = f"""{TRIPS_CTE}
        SELECT mode, year, month, count(*), count(DISTINCT (pu_location_id, do_location_id)) FROM study_trips
        WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY mode, year, ROLLUP (month)"""
    exact_counts = {tuple(key): routes for *key, routes in run_sql(any_dir, sql)}
    result_df = estimates.approx_distinct_routes(spark, any_dir)
    assert_rows_equal(result_df.drop("routes"), exact_counts)
    assert {
        tuple(key): routes for *key, routes in result_df.collect()
    } == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_distinct_routes_ignore_duplicates_order_and_partitioning(spark):
    routes = [
        (datetime(2020, 1, 1), origin, destination)
        for origin in range(100)
        for destination in range(-50, 50)
    ]
    schema = "pickup_datetime timestamp, pu_location_id int, do_location_id int"
    variants = [
        (routes, 1),
        (routes[::-1], 1),
        (random.Random(1).sample(routes * 2, 2 * len(routes)), 5),
    ]
    estimated_counts = set()
    for rows, num_partitions in variants:
        sketches = apply_per_mode(
            estimates.sketch_routes,
            {
                "yellow": create_small_dataframe(spark, rows, schema).coalesce(
                    num_partitions
                )
            },
        )
        estimated_counts |= {
            row.routes for row in estimates.estimate_distinct_routes(sketches).collect()
        }
    assert list(estimated_counts) == [pytest.approx(len(routes), rel=0.03)]


def test_sample_contains_about_ten_percent_of_each_group(spark, any_dir):
    sampled_rows = estimates.sampled_mode_share(spark, any_dir).collect()
    sample_counts = Counter(
        {(row.year, row.mode): row.sampled_trips for row in sampled_rows}
    )
    exact_counts = run_sql(
        any_dir,
        f"{TRIPS_CTE} SELECT year, mode, count(*) FROM study_trips GROUP BY ALL",
    )
    for year, mode, trips in exact_counts:
        assert sample_counts[year, mode] == pytest.approx(
            trips / 10, abs=5 + 1.5 * trips**0.5
        )
    for row in sampled_rows:
        assert row.est_trips == 10 * row.sampled_trips
        year_total = sum(
            trips for (year, _), trips in sample_counts.items() if year == row.year
        )
        assert row.est_pct == pytest.approx(100 * row.sampled_trips / year_total)
