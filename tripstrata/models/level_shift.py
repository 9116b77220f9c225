"""Change point detection that dates each zone's demand collapse by fitting one level shift to its daily series."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tripstrata.sources.raw_data import open_raw
from tripstrata.study import StudyWindow

SERIES_KEYS = ("mode", "pu_location_id")


def fit_level_shifts(
    daily_counts: DataFrame,
    start_date: date,
    end_date: date,
    min_trips: int = 30,
    min_days: int = 28,
) -> DataFrame:
    """Find the least-squares change point in ``[start_date, end_date)`` for each pickup zone and mode.

    Missing days count as 0. Within a gap of missing days the objective is convex in the split position, so only the
    gap's endpoints can be optimal and the series does not need to be zero-filled.
    """
    num_days = (end_date - start_date).days
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("index")
    index = col("index")
    trips = col("trips")
    running_total = col("so_far")
    total = col("total")
    observed_days = (
        daily_counts.withColumn("index", datediff("day", lit(start_date)))
        .filter(col("pu_location_id").isNotNull() & index.between(0, num_days - 1))
        .withColumns(
            {
                "so_far": F.sum("trips").over(series_window),
                "total": F.sum("trips").over(Window.partitionBy(*SERIES_KEYS)),
                "next_index": lead("index", 1, num_days).over(series_window),
            }
        )
        .filter(total >= min_trips)
    )

    # The split position ("cut") is the length of the first segment. All splits in a gap have the same preceding trips.
    following_gap = struct(
        (index + 1).alias("earliest"),
        col("next_index").alias("latest"),
        running_total.alias("before"),
    )
    leading_gap = struct(
        lit(0).alias("earliest"),
        index.alias("latest"),
        (running_total - trips).alias("before"),
    )
    gaps = when(running_total == trips, array(leading_gap, following_gap)).otherwise(
        array(following_gap)
    )
    earliest = greatest("earliest", lit(min_days))
    latest = least("latest", lit(num_days - min_days))
    candidate_splits = (
        observed_days.select(*SERIES_KEYS, "total", inline(gaps))
        .filter(earliest <= latest)
        .withColumn("cut", explode(array_distinct(array(earliest, latest))))
    )

    best_split = max_by(
        struct("cut", "before"), struct(*_split_gain(num_days), -col("cut"))
    ).alias("best")
    split_index = col("best.cut")
    trips_before = col("best.before")
    return (
        candidate_splits.groupBy(*SERIES_KEYS, "total")
        .agg(best_split)
        .select(
            *SERIES_KEYS,
            date_add(lit(start_date), split_index).alias("change_day"),
            (trips_before / split_index).alias("mean_before"),
            ((total - trips_before) / (num_days - split_index)).alias("mean_after"),
        )
    )


def _split_gain(num_days: int) -> tuple[Column, Column]:
    """Return a split's squared error reduction times ``num_days``, as integer and fractional parts for exact ties."""
    split_index = col("cut")
    imbalance = (num_days * col("before") - split_index * col("total")).cast(
        "decimal(18, 0)"
    )
    numerator = imbalance * imbalance
    denominator = split_index * (num_days - split_index)
    remainder = numerator % denominator
    return (numerator - remainder) / denominator, remainder.cast("double") / denominator


def zone_collapse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a level shift to each zone's 2019-2020 daily pickups to estimate the date and size of the demand collapse."""
    raw = open_raw(spark, data_dir)
    start_date, end_date = raw.window.spans()[0]
    contiguous_data = raw.within(
        StudyWindow(tuple(range(start_date.year, end_date.year)), start_date)
    )
    return fit_level_shifts(
        contiguous_data.trip_counts("pu_location_id", "day"), start_date, end_date
    )
