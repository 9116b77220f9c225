"""Validate raw trips and quarantine invalid rows with a rejection reason."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripstrata.errors import CountMismatchError
from tripstrata.functions.measures import is_false_or_null, is_non_negative
from tripstrata.operators.lookup import broadcast_if_small
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.scratch import ScratchFolder
from tripstrata.sources.tables import overwrite_and_read
from tripstrata.study import DEFAULT_STUDY_WINDOW, StudyWindow

logger = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """The accepted and quarantined tables, plus rejected row counts by mode and reason."""

    accepted: DataFrame
    quarantined: DataFrame
    rejections: dict[tuple[str, str], int]


def with_rejection_reason(
    reported_df: DataFrame, zones: DataFrame, window: StudyWindow = DEFAULT_STUDY_WINDOW
) -> DataFrame:
    """Add a ``reason`` column with the first failed validation rule, or null for valid rows."""
    zone_ids_df = broadcast_if_small(zones.select("location_id").distinct())
    df = reported_df
    for prefix in ("pu", "do"):
        lookup_df = zone_ids_df.selectExpr(
            f"location_id AS {prefix}_location_id", f"true AS {prefix}_listed"
        )
        df = df.join(lookup_df, f"{prefix}_location_id", "left")
    reason = (
        window.exclusion()
        .when(
            is_false_or_null(col("dropoff_datetime") >= col("pickup_datetime")),
            "bad_dropoff",
        )
        .when(is_false_or_null(col("pu_listed") & col("do_listed")), "unknown_zone")
        .when(is_false_or_null(is_non_negative("trip_distance")), "bad_distance")
        .when(is_false_or_null(is_non_negative("fare_amount")), "bad_fare")
    )
    return df.select(*reported_df.columns, reason.alias("reason"))


def validate(
    reported_df: DataFrame,
    zones: DataFrame,
    output_dir: str,
    window: StudyWindow = DEFAULT_STUDY_WINDOW,
) -> ValidationResult:
    """Overwrite the accepted and quarantined tables and verify that their row counts add up to the input.

    Writes ``accepted_trips`` and ``quarantined_trips`` to ``output_dir``. Each is readable on its own, even when empty.
    """
    flagged_df = with_rejection_reason(reported_df, zones, window)
    quarantined_df = overwrite_and_read(
        flagged_df.filter("reason IS NOT NULL"), f"{output_dir}/quarantined_trips"
    )
    accepted_df = overwrite_and_read(
        flagged_df.filter("reason IS NULL").drop("reason"),
        f"{output_dir}/accepted_trips",
    )

    reason_counts = quarantined_df.groupBy("mode", "reason").count().collect()
    rejections = {
        (mode, reason): row_count for mode, reason, row_count in reason_counts
    }
    if (output_count := accepted_df.count() + sum(rejections.values())) != (
        input_count := reported_df.count()
    ):
        raise CountMismatchError(
            f"{output_dir} holds {output_count} accepted and quarantined rows of {input_count} reported"
        )
    for (mode, reason), row_count in sorted(rejections.items()):
        logger.info("quarantined %d %s rows: %s", row_count, mode, reason)
    return ValidationResult(accepted_df, quarantined_df, rejections)


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw rows into accepted and quarantined tables and return the quarantined rows with rejection reasons."""
    raw = open_raw(spark, data_dir)
    output_dir = ScratchFolder(spark, "validation").path
    return validate(raw.all_reported(), raw.zones(), output_dir, raw.window).quarantined
