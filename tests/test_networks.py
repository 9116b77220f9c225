"""Test network metrics against brute-force Python implementations."""

import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_rows_equal, run_sql
from tripstrata.errors import ConvergenceError
from tripstrata.networks.balancing import balance_od_matrix, route_matrix_balance
from tripstrata.networks.centrality import page_rank, zone_flow_rank
from tripstrata.networks.communities import find_communities, zone_communities
from tripstrata.networks.travel_times import compute_shortest_times, zone_travel_times
from tripstrata.sources.crosscheck_sql import TRIPS_CTE
from tripstrata.sources.tables import create_small_dataframe

ROUTE_COLUMNS = "pu_location_id, do_location_id"
HAS_ROUTE = "pu_location_id IS NOT NULL AND do_location_id IS NOT NULL"


def group_edges_by_network(rows):
    """Group ``(*keys, source, target, weight)`` rows into ``{keys: {(source, target): weight}}``."""
    networks = defaultdict(dict)
    for *keys, source, target, weight in rows:
        networks[tuple(keys)][source, target] = weight
    return networks


def reference_pagerank(trips, damping):
    zones = {zone for route in trips for zone in route}
    departures = Counter()
    for (source, _), weight in trips.items():
        departures[source] += weight
    scores = dict.fromkeys(zones, 1 / len(zones))
    for _ in range(200):
        teleport_mass = 1 - damping * sum(scores[zone] for zone in departures)
        next_scores = dict.fromkeys(zones, teleport_mass / len(zones))
        for (source, target), weight in trips.items():
            next_scores[target] += (
                damping * scores[source] * weight / departures[source]
            )
        scores = next_scores
    return scores


def expected_pagerank_scores(rows, damping=0.85):
    return [
        (*keys, *score)
        for keys, trips in group_edges_by_network(rows).items()
        for score in reference_pagerank(trips, damping).items()
    ]


def test_page_rank_with_self_loops_and_dangling_nodes(spark):
    rows = [
        ("a", 1, 1, 5),
        ("a", 1, 2, 1),
        ("a", 2, 3, 2),
        ("a", 2, 1, 7),
        ("a", -4, 3, 1),
        ("b", 9, 9, 1),
    ]
    edges_df = create_small_dataframe(
        spark, rows, "name string, source int, target int, trips bigint"
    )
    assert_rows_equal(page_rank(edges_df, ["name"]), expected_pagerank_scores(rows))


def test_zone_flow_rank(spark, any_dir):
    sql = f"{TRIPS_CTE} SELECT year, mode, {ROUTE_COLUMNS}, count(*) FROM study_trips WHERE {HAS_ROUTE} GROUP BY ALL"
    assert_rows_equal(
        zone_flow_rank(spark, any_dir), expected_pagerank_scores(run_sql(any_dir, sql))
    )


def expected_travel_times(rows):
    for keys, minutes_by_edge in group_edges_by_network(rows).items():
        adjacency = defaultdict(list)
        for (source, target), minutes in minutes_by_edge.items():
            adjacency[source].append((minutes, target))
        for origin in list(adjacency):
            shortest_times, frontier = {}, [(0.0, origin)]
            while frontier:
                cost, zone = heapq.heappop(frontier)
                if zone not in shortest_times:
                    shortest_times[zone] = cost
                    for minutes, target in adjacency[zone]:
                        heapq.heappush(frontier, (cost + minutes, target))
            yield from (
                (*keys, origin, zone, cost)
                for zone, cost in shortest_times.items()
                if zone != origin
            )


def test_shortest_path_prefers_faster_multi_hop_route(spark):
    rows = [("a", n, n + 1, 1.5) for n in range(6)] + [
        ("a", 0, 6, 60.0),
        ("a", 3, 1, 2.0),
        ("a", 8, 9, 4.0),
    ]
    rows.append(("b", 6, 8, 1.0))
    edges_df = create_small_dataframe(
        spark, rows, "name string, source int, target int, minutes double"
    )
    assert_rows_equal(
        compute_shortest_times(edges_df, ["name"]), expected_travel_times(rows)
    )


def test_zone_travel_times(spark, any_dir):
    sql = f"""{TRIPS_CTE} SELECT year, {ROUTE_COLUMNS}, median(minutes) FROM study_trips
        WHERE pu_location_id <> do_location_id AND minutes BETWEEN 1 AND 180 GROUP BY ALL HAVING count(*) >= 3"""
    assert_rows_equal(
        zone_travel_times(spark, any_dir), expected_travel_times(run_sql(any_dir, sql))
    )


def assert_balanced(cells, routes, smoothing, tolerance):
    """Assert that the matrix is complete, matches the target marginals, and is a row and column scaling of the seed."""
    assert {cell[0] for cell in cells} == {name for name, *_, after in routes if after}
    for name in {cell[0] for cell in cells}:
        counts = {
            (source, target): tuple(trips)
            for key, source, target, *trips in routes
            if key == name
        }
        matrix = {
            (source, target): values
            for key, source, target, *values in cells
            if key == name
        }
        origins, destinations = (
            {route[axis] for route, trips in counts.items() if trips[1]}
            for axis in (0, 1)
        )
        assert (
            sum(cell[0] == name for cell in cells)
            == len(matrix)
            == len(origins) * len(destinations)
        )

        ratio, actual_marginals, fitted_marginals = {}, Counter(), Counter()
        for route, (before, after, expected) in matrix.items():
            assert (before, after) == counts.get(route, (0, 0))
            ratio[route] = expected / (before + smoothing)
            for endpoint in enumerate(route):
                actual_marginals[endpoint] += after
                fitted_marginals[endpoint] += expected
        assert fitted_marginals == pytest.approx(actual_marginals, rel=tolerance)
        row, column = next(iter(ratio))
        cross_ratios = [
            value * ratio[row, column] / ratio[s, column] / ratio[row, t]
            for (s, t), value in ratio.items()
        ]
        assert (min(cross_ratios), max(cross_ratios)) == pytest.approx((1, 1))


def test_balancing_excludes_zones_with_zero_target_marginals(spark, monkeypatch):
    monkeypatch.setattr("tripstrata.networks.balancing.CELLS_PER_BLOCK", 10)
    routes = [
        ("a", 1, 1, 3, 5),
        ("a", 1, 2, 2, 1),
        ("a", 2, 1, 1, 0),
        ("a", 2, 3, 0, 4),
        ("a", 7, 1, 9, 0),
    ]
    routes += [("a", 1, 8, 9, 0), ("b", 5, 6, 0, 2), ("gone", 1, 2, 4, 0)]
    routes_df = create_small_dataframe(
        spark,
        routes,
        "name string, source int, target int, before bigint, after bigint",
    )
    assert_balanced(
        balance_od_matrix(routes_df, ["name"], smoothing=2, tolerance=1e-7).collect(),
        routes,
        2,
        tolerance=1e-6,
    )


def test_balancing_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("tripstrata.networks.balancing.MAX_SWEEPS", 1)
    routes = [("a", 1, 1, 900, 1), ("a", 2, 2, 900, 1), ("a", 1, 2, 0, 1)]
    with pytest.raises(ConvergenceError):
        balance_od_matrix(
            create_small_dataframe(
                spark,
                routes,
                "key string, source int, target int, before bigint, after bigint",
            ),
            ["key"],
        )


def test_route_matrix_balance(spark, any_dir):
    sql = f"""{TRIPS_CTE} SELECT mode, {ROUTE_COLUMNS}, count(*) FILTER (year = 2019), count(*) FILTER (year = 2025)
        FROM study_trips WHERE {HAS_ROUTE} GROUP BY ALL"""
    assert_balanced(
        route_matrix_balance(spark, any_dir).collect(),
        run_sql(any_dir, sql),
        0.01,
        tolerance=1e-9,
    )


def assert_locally_optimal_communities(assignments, routes, district_by_zone):
    """Assert that the reported modularity is correct, meets the district baseline, and no single-zone move improves it."""
    assert sorted(row[:2] for row in assignments) == sorted(
        {(key, zone) for key, *endpoints, _ in routes for zone in endpoints}
    )
    for (key,), weights in group_edges_by_network(routes).items():
        zones, labels, reported_modularity = map(
            np.array,
            zip(*sorted(row[1:] for row in assignments if row[0] == key), strict=True),
        )
        endpoints, edge_shares = np.searchsorted(zones, list(weights)).T, np.array(
            list(weights.values())
        ) / sum(weights.values())
        actual_modularity = modularity(endpoints, edge_shares, labels)
        assert reported_modularity == pytest.approx(actual_modularity)
        assert (
            actual_modularity
            >= modularity(
                endpoints, edge_shares, [repr(district_by_zone[zone]) for zone in zones]
            )
            - 1e-12
        )
        for label in set(labels):
            assert label == zones[labels == label].min()
            for zone in zones:
                assert (
                    modularity(
                        endpoints, edge_shares, np.where(zones == zone, label, labels)
                    )
                    <= actual_modularity + 1e-6
                )


def modularity(endpoints, edge_shares, labels):
    endpoint_labels = np.unique(labels, return_inverse=True)[1][endpoints]
    volumes = np.bincount(endpoint_labels.ravel(), np.tile(edge_shares, 2)) / 2
    return (
        edge_shares[endpoint_labels[0] == endpoint_labels[1]].sum() - (volumes**2).sum()
    )


def test_communities_can_span_districts(spark):
    rng = random.Random(4)
    intra_community_routes = [
        (a, b) for a in range(8) for b in range(a) if a % 2 == b % 2
    ]
    routes = [
        ("a", *route, rng.randint(20, 40)) for route in intra_community_routes
    ] + [("a", 1, 0, 3), ("b", 7, 0, 1)]
    district_by_zone = {zone: "north" if zone < 5 else None for zone in range(8)}
    symmetric_edges = [
        (key, s, t, district_by_zone[s], trips)
        for key, a, b, trips in routes
        for s, t in ((a, b), (b, a))
    ]
    edges_df = create_small_dataframe(
        spark,
        symmetric_edges,
        "name string, source int, target int, district string, trips bigint",
    )
    assignments = find_communities(edges_df, ["name"]).collect()
    assert_locally_optimal_communities(assignments, routes, district_by_zone)
    assert all(
        row.community == row.location_id % 2 for row in assignments if row.name == "a"
    )


def test_two_cliques_in_one_district_form_separate_communities(spark):
    routes = [(a, b, 10) for a in range(10) for b in range(a) if a // 5 == b // 5] + [
        (5, 4, 1)
    ]
    symmetric_edges = [
        ("a", s, t, "north", trips)
        for a, b, trips in routes
        for s, t in ((a, b), (b, a))
    ]
    edges_df = create_small_dataframe(
        spark,
        symmetric_edges,
        "name string, source int, target int, district string, trips bigint",
    )
    expected = [("a", zone, zone // 5 * 5, 200 / 201 - 0.5) for zone in range(10)]
    assert_rows_equal(find_communities(edges_df, ["name"]), expected)


def test_zone_communities(spark, any_dir):
    borough_by_zone = dict(
        run_sql(any_dir, "SELECT locationid, borough FROM taxi_zones")
    )
    counts = run_sql(
        any_dir,
        f"{TRIPS_CTE} SELECT year, {ROUTE_COLUMNS}, count(*) FROM study_trips GROUP BY ALL",
    )
    routes = [
        (year, a, b, trips)
        for year, a, b, trips in counts
        if a != b and {a, b} <= borough_by_zone.keys()
    ]
    assert_locally_optimal_communities(
        zone_communities(spark, any_dir).collect(), routes, borough_by_zone
    )
