"""Trip duration, tip and mode models. Each is trained on days 1 to 21 of every month and scores the remaining days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, exp, expr, log

from tripstrata.functions.clock import PICKUP_PARTS, duration_minutes
from tripstrata.functions.measures import (
    has_plausible_distance,
    has_plausible_duration,
    is_non_negative,
)
from tripstrata.models.additive import Predictor, fit_linear, fit_logistic
from tripstrata.sources.feeds import RIDESHARE, ROUTE_KEYS
from tripstrata.sources.raw_data import open_raw

LAST_TRAINING_DAY = 21

# Duration grows sublinearly with distance. The distance factor corrects the residual error of this baseline.
DISTANCE_EXPONENT = 0.75


def _log_bucket_sql(column: str, smallest: float, steps: int, per_doubling: int) -> str:
    """Build SQL for log-scale buckets, with the first and last open-ended. Invalid values go to bucket 0."""
    bucket_sql = f"greatest(1, least({steps}, ceil({per_doubling} * log2({column} / {smallest}D))))"
    return f"if({column} > 0 AND {column} < double('inf'), {bucket_sql}, 0)"


PICKUP_ZONE, DROPOFF_ZONE = ROUTE_KEYS
YEAR = PICKUP_PARTS["year"]
MONTH_INDEX = "{year} * 12 + {month}".format(**PICKUP_PARTS)
HOUR = PICKUP_PARTS["hour"]
HOUR_BY_DAY_TYPE = "{hour} + if({weekday} > 5, 24, 0)".format(**PICKUP_PARTS)
MODE = f"if(mode = '{RIDESHARE.mode}', 1, 0)"
DISTANCE_BUCKET = _log_bucket_sql(
    "trip_distance", smallest=0.25, steps=18, per_doubling=2
)
FARE_BUCKET = _log_bucket_sql("fare_amount", smallest=4, steps=12, per_doubling=2)


def split_by_day(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trips into training and held-out sets by day of month."""
    is_training = dayofmonth(expr(PICKUP_PARTS["day"])) <= LAST_TRAINING_DAY
    return trips.filter(is_training), trips.filter(~is_training)


def fit_duration(training: DataFrame) -> Predictor:
    """Fit a duration model in minutes. The log target makes effects multiplicative and estimates the median, not the mean."""
    log_baseline = DISTANCE_EXPONENT * log(col("trip_distance") + 0.1)
    factors = [
        MODE,
        MONTH_INDEX,
        HOUR_BY_DAY_TYPE,
        PICKUP_ZONE,
        DROPOFF_ZONE,
        DISTANCE_BUCKET,
    ]
    predict_residual = fit_linear(
        training, factors, log(duration_minutes()) - log_baseline, penalty=3
    )
    return lambda trips: predict_residual(trips).withColumn(
        "prediction", exp(log_baseline + col("prediction"))
    )


def fit_tipping(training: DataFrame) -> Predictor:
    """Fit a logistic model for the probability of a tip."""
    factors = [YEAR, HOUR, PICKUP_ZONE, DROPOFF_ZONE, DISTANCE_BUCKET, FARE_BUCKET]
    return fit_logistic(training, factors, col("tip_amount") > 0, penalty=20)


def fit_mode_choice(training: DataFrame) -> Predictor:
    """Fit a logistic model for the probability that a trip is made by rideshare."""
    factors = [
        MONTH_INDEX,
        HOUR_BY_DAY_TYPE,
        PICKUP_ZONE,
        DROPOFF_ZONE,
        DISTANCE_BUCKET,
    ]
    return fit_logistic(training, factors, col("mode") == RIDESHARE.mode, penalty=2)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model trip duration from mode, start time, zones and distance, and score the held-out trips."""
    trips = (
        open_raw(spark, data_dir)
        .trips()
        .filter(has_plausible_distance() & has_plausible_duration())
    )
    training, held_out = split_by_day(trips)
    predict = fit_duration(training)
    return predict(held_out).select(
        "mode",
        "pickup_datetime",
        *ROUTE_KEYS,
        "trip_distance",
        duration_minutes().alias("actual_minutes"),
        col("prediction").alias("predicted_minutes"),
    )


def tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model whether a rideshare trip gets a tip, and score the held-out trips."""
    trips = (
        open_raw(spark, data_dir)
        .trips_of(RIDESHARE)
        .filter(is_non_negative("tip_amount"))
    )
    training, held_out = split_by_day(trips)
    predict = fit_tipping(training)
    return predict(held_out).select(
        "pickup_datetime",
        *ROUTE_KEYS,
        "trip_distance",
        "fare_amount",
        (col("tip_amount") > 0).alias("tipped"),
        col("prediction").alias("tip_probability"),
    )


def mode_choice_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model where and when riders choose rideshare over yellow taxis, and score the held-out trips."""
    training, held_out = split_by_day(open_raw(spark, data_dir).trips())
    predict = fit_mode_choice(training)
    probability = col("prediction").alias("rideshare_probability")
    return predict(held_out).select(
        "pickup_datetime", *ROUTE_KEYS, "trip_distance", "mode", probability
    )
