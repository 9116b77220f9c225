"""Test physical plans for Parquet predicate pushdown, column pruning, shuffles and broadcasts."""

import re

import pytest

from tests.compare import get_physical_plan
from tripstrata.catalog import REPORTS
from tripstrata.explore.views import sorted_head
from tripstrata.operators import lookup
from tripstrata.plans import marts
from tripstrata.plans.silver import stage_all
from tripstrata.sources.feeds import FEEDS
from tripstrata.sources.raw_data import open_raw


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return open_raw(spark, small_dir)


@pytest.fixture(scope="module")
def staging(raw, tmp_path_factory):
    return stage_all(raw, str(tmp_path_factory.mktemp("warehouse")))


def get_plan_operators(df):
    """Return the physical plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_scanned_columns(df):
    """Return the set of columns read by each scan."""
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.service)
def test_feed_read_avoids_shuffle_and_pushes_down_window_filter(spark, raw, feed):
    trips = feed.read_files(spark, raw.paths(feed)).filter(raw.window.contains())
    assert "Exchange" not in get_plan_operators(trips)
    assert get_scanned_columns(trips) == [set(feed.columns.values())] * len(
        feed.layouts
    )
    pushed_filter_columns = re.findall(
        r"PushedFilters: .*GreaterThanOrEqual\((\w+),2019-02-01",
        get_physical_plan(trips),
    )
    assert pushed_filter_columns == [feed.columns["pickup_datetime"]] * len(
        feed.layouts
    )


@pytest.mark.parametrize("mart", marts.ALL_MARTS, ids=lambda mart: mart.name)
def test_mart_scans_one_column_and_aggregates_first(raw, staging, mart):
    mart_df = mart.from_counts(marts.counts_for([mart], staging)[mart], raw.zones())
    column = "pu_location_id" if mart.needs_zones else "pickup_datetime"
    assert get_scanned_columns(mart_df)[: len(mart.feeds)] == [{column}] * len(
        mart.feeds
    )
    operators = [
        op for op in get_plan_operators(mart_df) if op not in ("Filter", "Project")
    ]
    assert operators[: 4 * len(mart.feeds)] == [
        "Scan",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ] * len(mart.feeds)


@pytest.mark.parametrize(
    "name",
    ["duplicate_trip_audit", "net_fare_reversals", "reissue_changes", "route_fare_gap"],
)
def test_duplicates_are_preaggregated_before_trip_level_shuffle(spark, small_dir, name):
    operators = get_plan_operators(REPORTS[name](spark, small_dir))
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_sorted_head_avoids_full_sort_and_shuffle(spark, small_dir):
    operators = get_plan_operators(sorted_head(spark, small_dir))
    assert "TakeOrderedAndProject" in operators and not {"Sort", "Exchange"} & set(
        operators
    )


@pytest.mark.parametrize(
    "name_length, join", [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, raw, monkeypatch, name_length, join
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 10_000)
    zones = spark.range(100).selectExpr(
        "int(id) AS location_id", f"repeat('x', {name_length}) AS Borough"
    )
    joined_df = lookup.with_pickup_borough(
        raw.trips(), lookup.broadcast_if_small(zones)
    )
    assert [op for op in get_plan_operators(joined_df) if op.endswith("Join")] == [join]


def test_fare_gap_shuffles_trips_once_before_aggregation(spark, small_dir):
    operators = get_plan_operators(REPORTS["route_fare_gap"](spark, small_dir))
    first_window = operators.index("Window")
    assert [
        operators[i - 1] for i in range(first_window) if operators[i] == "Exchange"
    ] == ["HashAggregate", "Union"]
    assert (
        "Exchange"
        not in operators[
            first_window : operators.index("HashAggregate", first_window) + 2
        ]
    )
