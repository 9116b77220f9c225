"""Data quality audit of yellow taxi records by meter vendor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tripstrata.functions.clock import resolve_dimensions
from tripstrata.functions.measures import (
    is_false_or_null,
    has_plausible_distance,
    has_plausible_duration,
    has_plausible_fare,
)
from tripstrata.functions.shares import percent
from tripstrata.sources.feeds import YELLOW
from tripstrata.sources.raw_data import open_raw

# Raw columns that are not included in the silver table.
VENDOR_COLUMN = "vendorid"
STORE_AND_FORWARD_COLUMN = "store_and_fwd_flag"


def compute_fault_rates(trips: DataFrame) -> DataFrame:
    """Compute the percentage of trips with each fault type by year and ``vendor``. A trip can have multiple faults."""
    fault_conditions = {
        "sent_late_pct": col(STORE_AND_FORWARD_COLUMN) == "Y",
        "no_passenger_count_pct": col("passenger_count").isNull(),
        "bad_distance_pct": is_false_or_null(has_plausible_distance()),
        "bad_duration_pct": is_false_or_null(has_plausible_duration()),
        "bad_fare_pct": is_false_or_null(has_plausible_fare()),
    }
    rates = [
        percent(count_if(condition), count("*")).alias(name)
        for name, condition in fault_conditions.items()
    ]
    vendor = col(VENDOR_COLUMN).cast("bigint").alias("vendor")
    return trips.groupBy(*resolve_dimensions("year"), vendor).agg(
        count("*").alias("trips"), *rates
    )


def meter_vendor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare meter vendors by their rates of late, incomplete and implausible records."""
    return compute_fault_rates(
        open_raw(spark, data_dir).trips_of(
            YELLOW, VENDOR_COLUMN, STORE_AND_FORWARD_COLUMN
        )
    )
