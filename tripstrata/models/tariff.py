"""Least-squares estimation of each mode's effective tariff."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, var_pop

from tripstrata.functions.clock import resolve_dimensions, duration_minutes
from tripstrata.functions.measures import (
    has_plausible_distance,
    has_plausible_duration,
    has_plausible_fare,
)
from tripstrata.operators.stacking import apply_per_mode
from tripstrata.sources.raw_data import open_raw

# Relative tolerance below which a variance is treated as floating-point noise.
EPSILON = 1e-12


def fit_tariffs(trips: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """Fit ``fare = base_charge + per_mile * miles + per_minute * minutes`` to each group's plausible trips.

    A single aggregation computes the means and covariances for the closed-form solution. Coefficients are null when
    the solution is not unique: when miles or minutes are constant, or the two are collinear.
    """
    plausible_trips = trips.filter(
        has_plausible_fare() & has_plausible_distance() & has_plausible_duration()
    )
    miles = col("trip_distance")
    minutes = col("minutes")
    fare = col("fare_amount")
    moments = (
        plausible_trips.withColumn("minutes", duration_minutes())
        .groupBy(resolve_dimensions(*keys))
        .agg(
            count("*").alias("trips"),
            ((F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))).alias(
                "both_vary"
            ),
            avg(miles).alias("mean_miles"),
            avg(minutes).alias("mean_minutes"),
            avg(fare).alias("mean_fare"),
            var_pop(miles).alias("var_miles"),
            var_pop(minutes).alias("var_minutes"),
            var_pop(fare).alias("var_fare"),
            covar_pop(miles, minutes).alias("miles_minutes"),
            covar_pop(miles, fare).alias("miles_fare"),
            covar_pop(minutes, fare).alias("minutes_fare"),
        )
    )
    formulas = {
        "determinant": "var_miles * var_minutes - miles_minutes * miles_minutes",
        "divisor": f"if(both_vary AND determinant > {EPSILON} * var_miles * var_minutes, determinant, NULL)",
        "per_mile": "(var_minutes * miles_fare - miles_minutes * minutes_fare) / divisor",
        "per_minute": "(var_miles * minutes_fare - miles_minutes * miles_fare) / divisor",
        "base_charge": "mean_fare - per_mile * mean_miles - per_minute * mean_minutes",
        "unexplained": "var_fare - per_mile * miles_fare - per_minute * minutes_fare",
        "rmse": f"if(unexplained <= {EPSILON} * var_fare, 0D, sqrt(unexplained))",
    }
    fitted = moments.selectExpr(
        "*", *(f"{formula} AS {name}" for name, formula in formulas.items())
    )
    return fitted.select(
        *keys, "trips", "base_charge", "per_mile", "per_minute", "rmse"
    )


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each mode's effective tariff per year: base charge, price per mile and price per minute."""
    return apply_per_mode(
        fit_tariffs, open_raw(spark, data_dir).trips_by_mode(), after="year"
    )
