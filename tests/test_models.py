"""Test models against NumPy where an exact solution exists, and on held-out trips otherwise."""

import itertools
import random
from collections import defaultdict
from dataclasses import replace
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col

from tests.compare import assert_rows_equal, run_sql
from tests.rows import Trip, generate_dirty_trips, write_snapshot
from tripstrata.errors import ConvergenceError
from tripstrata.models import additive, clusters
from tripstrata.models.anomalies import trip_anomaly_scores
from tripstrata.models.forecast import backtest, zone_demand_forecast
from tripstrata.models.level_shift import fit_level_shifts
from tripstrata.models.tariff import fare_model
from tripstrata.models.trip_outcomes import (
    fit_tipping,
    mode_choice_model,
    tip_model,
    trip_duration_model,
)
from tripstrata.sources.crosscheck_sql import SHARED_COLUMNS, TRIPS_CTE
from tripstrata.sources.tables import create_small_dataframe

DAILY_SCHEMA = "mode string, pu_location_id int, day date, trips bigint"
HAS_PLAUSIBLE_DISTANCE_AND_DURATION = (
    "trip_distance > 0 AND trip_distance <= 100 AND minutes BETWEEN 1 AND 180"
)
HAS_TIP = "tip_amount >= 0 AND isfinite(tip_amount)"
INPUT_COLUMNS = "pickup_datetime, pu_location_id, do_location_id, trip_distance"


def select(data_dir, columns, condition="true"):
    return run_sql(
        data_dir, f"{TRIPS_CTE} SELECT {columns} FROM study_trips WHERE {condition}"
    )


class TestTariff:
    def test_matches_numpy_least_squares(self, spark, any_dir):
        groups = defaultdict(list)
        is_valid = f"{HAS_PLAUSIBLE_DISTANCE_AND_DURATION} AND fare_amount > 0 AND fare_amount <= 500"
        for year, mode, *values in select(
            any_dir, "year, mode, 1, trip_distance, minutes, fare_amount", is_valid
        ):
            groups[year, mode].append(values)
        expected = []
        for key, rows in groups.items():
            coefficients, (sse,), *_ = np.linalg.lstsq(
                np.array(rows)[:, :3], np.array(rows)[:, 3]
            )
            expected.append((*key, len(rows), *coefficients, (sse / len(rows)) ** 0.5))
        assert_rows_equal(fare_model(spark, any_dir), expected)

    def test_coefficients_are_null_without_unique_solution(self, spark, tmp_path):
        exact = [
            Trip("2019-05-01", miles=d, minutes=m, fare=3 + 2 * d + m / 2)
            for d, m in [(1.1, 5), (2, 7), (7, 9)]
        ]
        collinear = [
            Trip("2020-05-01", miles=n / 10, minutes=3 * n + 1, fare=n * n)
            for n in range(1, 9)
        ]
        same_distance = [
            Trip("2025-05-01", miles=0.1, minutes=n, fare=n * n) for n in range(1, 9)
        ]
        data_dir = write_snapshot(
            tmp_path, exact + collinear + same_distance, [Trip("2019-05-01")]
        )
        singular_groups = [
            (2020, "yellow", 8),
            (2025, "yellow", 8),
            (2019, "rideshare", 1),
        ]
        expected = [
            (2019, "yellow", 3, 3, 2, 0.5, 0),
            *((*group, None, None, None, None) for group in singular_groups),
        ]
        assert_rows_equal(fare_model(spark, data_dir), expected)


class TestAdditiveModel:
    PENALTIES = 2 * np.array([0] + [1] * 7)

    @pytest.fixture
    def data(self, spark, monkeypatch):
        monkeypatch.setattr(additive, "TOLERANCE", 1e-12)
        rng = np.random.default_rng(1)
        a = rng.integers(3, size=900)
        b = rng.integers(4, size=900)
        labels = (rng.random(900) < (1 + a + 2 * b) / 11).astype(float)
        df = spark.createDataFrame(
            pd.DataFrame({"n": range(900), "a": a, "b": b, "y": labels})
        ).coalesce(3)
        return df, np.hstack([np.ones((900, 1)), np.eye(3)[a], np.eye(4)[b]]), labels

    @staticmethod
    def predictions(fit, df):
        return [
            row.prediction
            for row in sorted(fit(df, ["a", "b"], col("y"), penalty=2)(df).collect())
        ]

    def test_linear_fit_matches_ridge_regression(self, data):
        df, design, labels = data
        coefficients, *_ = np.linalg.lstsq(
            design.T @ design + np.diag(self.PENALTIES), design.T @ labels
        )
        assert self.predictions(additive.fit_linear, df) == pytest.approx(
            design @ coefficients, abs=1e-6
        )

    def test_logistic_fit_matches_gradient_descent(self, data):
        (df, design, labels), coefficients = data, np.zeros(8)
        for _ in range(5000):
            fitted = 1 / (1 + np.exp(-design @ coefficients))
            coefficients += (
                design.T @ (labels - fitted) - self.PENALTIES * coefficients
            ) / 200
        assert self.predictions(additive.fit_logistic, df) == pytest.approx(
            fitted, abs=1e-6
        )


def roc_auc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


class TestTripOutcomes:
    def test_duration_model_beats_constant_pace_baseline(self, spark, medium_dir):
        [(pace,)] = select(
            medium_dir,
            "median(minutes / trip_distance)",
            f"{HAS_PLAUSIBLE_DISTANCE_AND_DURATION} AND day(day) <= 21",
        )
        scored = trip_duration_model(spark, medium_dir).toPandas()
        baseline_mae = (
            (scored.actual_minutes - pace * scored.trip_distance).abs().mean()
        )
        assert (
            scored.actual_minutes - scored.predicted_minutes
        ).abs().mean() <= 0.5 * baseline_mae

    def test_tip_model_beats_base_rate(self, spark, medium_dir):
        [(base_rate,)] = select(
            medium_dir,
            "avg((tip_amount > 0)::INTEGER)",
            f"{HAS_TIP} AND mode = 'rideshare'",
        )
        scored = tip_model(spark, medium_dir).toPandas()
        assert roc_auc(scored.tipped, scored.tip_probability) >= 0.66
        assert log_loss(scored.tipped, scored.tip_probability) < log_loss(
            scored.tipped, base_rate
        )

    def test_mode_choice_model_beats_base_rate(self, spark, medium_dir):
        [(base_rate,)] = select(
            medium_dir, "avg((mode = 'rideshare')::INTEGER)", "day(day) <= 21"
        )
        scored = mode_choice_model(spark, medium_dir).toPandas()
        chose_rideshare = scored["mode"] == "rideshare"
        assert roc_auc(chose_rideshare, scored.rideshare_probability) >= 0.8
        assert log_loss(chose_rideshare, scored.rideshare_probability) < log_loss(
            chose_rideshare, base_rate
        )

    @pytest.mark.parametrize(
        "model, columns, condition, upper_bound",
        [
            (
                trip_duration_model,
                f"mode, {INPUT_COLUMNS}, minutes",
                HAS_PLAUSIBLE_DISTANCE_AND_DURATION,
                np.inf,
            ),
            (
                tip_model,
                f"{INPUT_COLUMNS}, fare_amount, tip_amount > 0",
                f"{HAS_TIP} AND mode = 'rideshare'",
                1,
            ),
            (mode_choice_model, f"{INPUT_COLUMNS}, mode", "true", 1),
        ],
        ids=["duration", "tip", "mode"],
    )
    @pytest.mark.parametrize("snapshot", ["dirty_dir", "empty_dir"])
    def test_every_held_out_trip_is_scored(
        self, spark, request, snapshot, model, columns, condition, upper_bound
    ):
        data_dir = request.getfixturevalue(snapshot)
        scored = model(spark, data_dir)
        assert_rows_equal(
            scored.drop(scored.columns[-1]),
            select(data_dir, columns, f"{condition} AND day(day) > 21"),
        )
        assert all(0 < row[-1] < upper_bound for row in scored.collect())

    def test_zone_ids_get_separate_coefficients(self, spark):
        trips = spark.range(400).selectExpr(
            "timestamp '2019-05-01 08:00' AS pickup_datetime",
            "IF(id % 2 = 0, 10, 369) AS pu_location_id",
            "1 AS do_location_id",
            "2D AS trip_distance",
            "9D AS fare_amount",
            "double(id % 2) AS tip_amount",
        )
        probability_by_zone = dict(
            fit_tipping(trips)(trips)
            .select("pu_location_id", "prediction")
            .distinct()
            .collect()
        )
        assert probability_by_zone[10] < 0.3 and probability_by_zone[369] > 0.7

    def test_held_out_labels_do_not_leak_into_training(self, spark, tmp_path):
        trips = [
            replace(trip, tip=float(n % 2))
            for n, trip in enumerate(generate_dirty_trips(400, seed=8))
            if trip.pickup
        ]
        flipped = [
            replace(trip, tip=1 - trip.tip) if trip.pickup_time.day > 21 else trip
            for trip in trips
        ]
        original_scores, flipped_scores = (
            tip_model(spark, write_snapshot(tmp_path / name, rideshare=rows)).drop(
                "tipped"
            )
            for name, rows in {"first": trips, "second": flipped}.items()
        )
        assert_rows_equal(original_scores, flipped_scores.collect())


class TestClusters:
    @staticmethod
    def assert_stable(assignments, profile_by_zone):
        """Assert that cluster IDs and distances are correct and each zone is assigned to its nearest centroid."""
        groups = defaultdict(list)
        for row in assignments:
            groups[row.cluster].append(row.location_id)
        centroids = {
            cluster_id: np.mean([profile_by_zone[zone] for zone in zones], axis=0)
            for cluster_id, zones in groups.items()
        }
        assert sorted(row.location_id for row in assignments) == sorted(profile_by_zone)
        assert len(groups) == min(
            4, len({tuple(profile) for profile in profile_by_zone.values()})
        )
        assert all(cluster_id == min(zones) for cluster_id, zones in groups.items())
        for row in assignments:
            distances = {
                cluster_id: np.linalg.norm(profile_by_zone[row.location_id] - centroid)
                for cluster_id, centroid in centroids.items()
            }
            assert row.distance == pytest.approx(distances[row.cluster], abs=1e-9)
            assert row.distance <= min(distances.values()) + 1e-9

    @pytest.mark.parametrize(
        "kinds, noise",
        [(4, 0.3), (2, 0.0)],
        ids=["four kinds", "two distinct profiles"],
    )
    def test_matches_brute_force_optimum(self, spark, kinds, noise):
        points = np.eye(24)[np.arange(7) % kinds] + noise * np.random.default_rng(
            2
        ).random((7, 24))
        rows = [(zone, 20, point.tolist()) for zone, point in enumerate(points)]
        profiles = create_small_dataframe(
            spark, rows, "location_id int, trips bigint, profile array<double>"
        )
        assignments = clusters.cluster_profiles(profiles).collect()
        self.assert_stable(assignments, dict(enumerate(points)))

        def inertia(labels):
            return sum(
                points[labels == label].var(axis=0).sum() * (labels == label).sum()
                for label in set(labels)
            )

        min_inertia = min(
            inertia(np.array([0, *labels]))
            for labels in itertools.product(range(4), repeat=6)
        )
        assert sum(row.distance**2 for row in assignments) == pytest.approx(min_inertia)

    def test_raises_when_not_converged(self, spark, small_dir, monkeypatch):
        monkeypatch.setattr(clusters, "MAX_ITERATIONS", 1)
        with pytest.raises(ConvergenceError):
            clusters.zone_profile_clusters(spark, small_dir)

    def test_clusters_snapshot_zones_by_hourly_profile(self, spark, any_dir):
        counts = defaultdict(lambda: np.zeros(24))
        for zone, hour in select(
            any_dir, "pu_location_id, hour", "pu_location_id IS NOT NULL"
        ):
            counts[zone][hour] += 1
        assignments = clusters.zone_profile_clusters(spark, any_dir).collect()
        self.assert_stable(
            assignments,
            {
                zone: hourly / hourly.sum()
                for zone, hourly in counts.items()
                if hourly.sum() >= 20
            },
        )
        assert all(row.trips == counts[row.location_id].sum() for row in assignments)


class TestForecast:
    DECEMBER = date(2025, 12, 1)

    def error_against_recent_mean(self, forecast, daily):
        recent_mean = defaultdict(float)
        for mode, zone, day, trips in daily:
            recent_mean[mode, zone] += (
                trips / 56 * (0 < (self.DECEMBER - day).days <= 56)
            )
        errors = [
            (actual - predicted, actual - recent_mean[mode, zone])
            for mode, zone, _, actual, predicted in forecast
        ]
        model_error, baseline_error = np.linalg.norm(errors, axis=0)
        return model_error / baseline_error

    def test_learns_weekly_seasonality_and_ignores_outliers_and_future_data(
        self, spark
    ):
        rng = np.random.default_rng(3)
        days = [date(2025, 1, 1) + timedelta(days=n) for n in range(365)]
        daily = [
            (
                "yellow",
                zone,
                day,
                (
                    10**6
                    if (zone, n) == (3, 150)
                    else int(rng.poisson(zone * (9 + day.weekday())))
                ),
            )
            for zone in range(1, 9)
            for n, day in enumerate(days)
        ]
        forecast = backtest(
            create_small_dataframe(spark, daily, DAILY_SCHEMA), self.DECEMBER, 31
        )
        assert self.error_against_recent_mean(forecast.collect(), daily) < 0.7

        train_df = create_small_dataframe(
            spark, [row for row in daily if row[2] < self.DECEMBER], DAILY_SCHEMA
        )
        assert_rows_equal(
            backtest(train_df, self.DECEMBER, 31).drop("actual_trips"),
            forecast.drop("actual_trips").collect(),
        )

    def test_predicts_recurring_holiday_but_not_one_off_event(self, spark):
        def trip_count(day):
            return (
                10**7
                if day == date(2020, 12, 10)
                else 4000 if (day.month, day.day) == (12, 25) else 10_000
            )

        days = [
            date(year, 1, 1) + timedelta(days=n)
            for year in (2019, 2020, 2025)
            for n in range(365)
        ]
        daily = create_small_dataframe(
            spark, [("yellow", 1, day, trip_count(day)) for day in days], DAILY_SCHEMA
        )
        for row in backtest(daily, self.DECEMBER, 31).collect():
            assert row.predicted_trips == pytest.approx(trip_count(row.day), rel=0.01)

    def test_sparse_series_forecast_is_no_worse_than_recent_mean(
        self, spark, medium_dir
    ):
        daily = select(medium_dir, "mode, pu_location_id, day, 1")
        assert (
            self.error_against_recent_mean(
                zone_demand_forecast(spark, medium_dir).collect(), daily
            )
            <= 1
        )

    def test_beats_recent_mean_by_five_percent_on_large_dataset(self, spark, large_dir):
        daily = select(
            large_dir,
            "mode, pu_location_id, day, count(*)",
            "pu_location_id IS NOT NULL GROUP BY ALL",
        )
        assert (
            self.error_against_recent_mean(
                zone_demand_forecast(spark, large_dir).collect(), daily
            )
            <= 0.95
        )

    def test_forecasts_full_horizon_for_every_known_series(self, spark, any_dir):
        trips = select(
            any_dir, "mode, pu_location_id, day", "pu_location_id IS NOT NULL"
        )
        actual = pd.Series(trips, dtype=object).value_counts().to_dict()
        series = {(mode, zone) for mode, zone, day in trips if day < self.DECEMBER}
        keys = [
            (*key, self.DECEMBER + timedelta(days=n))
            for key in series
            for n in range(31)
        ]
        forecast = zone_demand_forecast(spark, any_dir)
        assert_rows_equal(
            forecast.drop("predicted_trips"),
            [(*key, actual.get(key, 0)) for key in keys],
        )
        assert all(0 <= row.predicted_trips < np.inf for row in forecast.collect())


def test_level_shifts_match_brute_force_changepoint_search(spark):
    rng = random.Random(9)
    start = date(2020, 1, 1)
    days = 40
    min_segment_days = 5
    series = [
        [2] * days,
        [1] * 10 + [0] * 20 + [1] * 10,
        [9] + [0] * 39,
        [0] * 39 + [9],
        [10**12 + 1] + [10**12] * 39,
    ]
    series += [[rng.choice([0, 0, 0, 0, 1, 3]) for _ in range(days)] for _ in range(60)]

    def sse(segment):
        return sum(value**2 for value in segment) - Fraction(
            sum(segment) ** 2, len(segment)
        )

    expected = []
    for zone, trips in enumerate(series):
        changepoint = min(
            range(min_segment_days, days - min_segment_days + 1),
            key=lambda i: sse(trips[:i]) + sse(trips[i:]),
        )
        expected.append(
            (
                "yellow",
                zone,
                start + timedelta(days=changepoint),
                np.mean(trips[:changepoint]),
                np.mean(trips[changepoint:]),
            )
        )

    daily = [
        ("yellow", z, start + timedelta(days=n), t)
        for z, trips in enumerate(series)
        for n, t in enumerate(trips)
    ]
    counts = create_small_dataframe(
        spark, [row for row in daily if row[-1]], DAILY_SCHEMA
    )
    assert_rows_equal(
        fit_level_shifts(
            counts, start, start + timedelta(days=days), 1, min_segment_days
        ),
        expected,
    )


class TestAnomalies:
    def test_injected_faults_are_flagged_with_reason(self, spark, tmp_path):
        rng = random.Random(10)
        normal = [
            Trip(
                "2025-03-03 08:00:00",
                miles=rng.uniform(3, 3.4),
                minutes=rng.uniform(13, 15),
                fare=fare,
            )
            for fare in (rng.uniform(15, 17) for _ in range(200))
        ]
        # Synthetic meter faults, each identified by a unique tip amount.
        faults = {
            "fare": replace(normal[0], fare=160.0, tip=1),
            "duration": replace(normal[0], minutes=170, tip=2),
            "distance": replace(normal[0], miles=90.0, tip=3),
            "unusable_value": replace(normal[0], miles=None, tip=4),
        }
        scored = trip_anomaly_scores(
            spark, write_snapshot(tmp_path, rideshare=[*normal, *faults.values()])
        )
        expected = [(trip.tip, reason) for reason, trip in faults.items()]
        assert_rows_equal(
            scored.where("is_anomaly").select("tip_amount", "reason"), expected
        )

    def test_every_trip_gets_a_finite_score(self, spark, any_dir):
        scored = trip_anomaly_scores(spark, any_dir)
        assert_rows_equal(
            scored.select(scored.columns[:8]),
            select(any_dir, f"{SHARED_COLUMNS}, mode"),
        )
        assert all(
            0 <= score < np.inf for (score,) in scored.select("anomaly_score").collect()
        )

    def test_anomaly_rate_is_low(self, spark, medium_dir):
        anomaly_rate = trip_anomaly_scores(spark, medium_dir).select(
            avg(col("is_anomaly").cast("int"))
        )
        assert 0 < anomaly_rate.first()[0] < 0.03
