"""K-means clustering of zones by their hourly pickup profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, lit, sqrt, zip_with

from tripstrata.errors import ConvergenceError
from tripstrata.session import run_concurrently
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.scratch import materialize

HOURS = 24
STARTS = 8
MAX_ITERATIONS = 500


def build_hourly_profiles(counts: DataFrame, min_trips: int = 20) -> DataFrame:
    """Aggregate counts by pickup zone and hour into each zone's total ``trips`` and hourly fractions (``profile``)."""
    fractions_sql = ", ".join(
        f"sum(if(hour = {hour}, trips, 0)) / sum(trips)" for hour in range(HOURS)
    )
    return (
        counts.filter(col("pu_location_id").isNotNull())
        .groupBy(col("pu_location_id").alias("location_id"))
        .agg(
            F.sum("trips").alias("trips"),
            expr(f"array({fractions_sql})").alias("profile"),
        )
        .filter(col("trips") >= min_trips)
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each zone a ``cluster``, labelled by its lowest zone ID, and compute its ``distance`` to the centroid."""
    profiles = materialize(profiles)
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters <= 1:
        cluster_id = profiles.select(F.min("location_id")).scalar()
        return profiles.select(
            "location_id",
            "trips",
            cluster_id.alias("cluster"),
            lit(0.0).alias("distance"),
        )
    features = profiles.withColumn("features", array_to_vector("profile"))
    model = _fit_best_kmeans(features, num_clusters)
    centroid = lit([center.tolist() for center in model.clusterCenters()])[
        col("prediction")
    ]
    squared_diffs = zip_with("profile", centroid, lambda x, mean: (x - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    assignments = model.transform(features).select(
        "location_id", "trips", "prediction", distance.alias("distance")
    )
    cluster_ids = assignments.groupBy("prediction").agg(
        F.min("location_id").alias("cluster")
    )
    return assignments.join(cluster_ids, "prediction").select(
        "location_id", "trips", "cluster", "distance"
    )


def _fit_best_kmeans(features: DataFrame, num_clusters: int) -> KMeansModel:
    """Try several seeds to avoid poor local optima and return the best converged model with no empty clusters."""
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-9)
        for seed in range(STARTS)
    ]
    models = run_concurrently(
        features.sparkSession, lambda estimator: estimator.fit(features), estimators
    )
    converged = [
        model
        for model in models
        if model.summary.numIter < MAX_ITERATIONS and all(model.summary.clusterSizes)
    ]
    if not converged:
        raise ConvergenceError(
            f"no start settled into {num_clusters} clusters within {MAX_ITERATIONS} iterations"
        )
    return min(converged, key=lambda model: model.summary.trainingCost)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by hourly pickup profile to distinguish commuter, office, nightlife and airport zones."""
    return cluster_profiles(
        build_hourly_profiles(
            open_raw(spark, data_dir).trip_counts("pu_location_id", "hour")
        )
    )
