"""Row-level diff of reissued files, for checking a restatement before it is loaded."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, struct, when

from tripstrata.operators.lookup import broadcast_if_small
from tripstrata.sources.feeds import RIDESHARE, ROUTE_KEYS
from tripstrata.sources.monthly import file_month_filter
from tripstrata.sources.raw_data import with_first_revision, open_raw
from tripstrata.sources.tables import create_small_dataframe

# Trips have no primary key. Rows matching on these columns are treated as one trip, whose amounts may be corrected.
TRIP_KEYS = ("pickup_datetime", "dropoff_datetime", *ROUTE_KEYS, "trip_distance")
AMOUNT_COLUMNS = ("fare_amount", "tip_amount")
REVISION_KEYS = ("file_month", "revision")
COMPARISON_KEYS = ("file_month", "old_revision", "new_revision")


def compare_revisions(trips: DataFrame) -> DataFrame:
    """Compare each file revision with the previous one, given conformed rows with ``file_month`` and ``revision``.

    Rows are matched one-to-one, first on trip keys and amounts, then on trip keys alone. This needs only the row counts
    on each side, so trips are never joined to each other. Files that were never reissued are skipped.
    """
    row_counts = (
        _pair_consecutive_revisions(trips)
        .groupBy(*COMPARISON_KEYS, *TRIP_KEYS, *AMOUNT_COLUMNS)
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )
    # Fully matched rows no longer need a trip key; nulling it lets them be pre-aggregated before the next shuffle.
    trip_key = when(col("old") != col("new"), struct(*TRIP_KEYS))
    unchanged = least("old", "new")
    trip_diffs = row_counts.groupBy(*COMPARISON_KEYS, trip_key).agg(
        F.sum(unchanged).alias("unchanged"),
        F.sum(col("old") - unchanged).alias("gone"),
        F.sum(col("new") - unchanged).alias("come"),
    )
    corrected = F.sum(least("gone", "come"))
    return trip_diffs.groupBy(*COMPARISON_KEYS).agg(
        F.sum("unchanged").alias("unchanged"),
        corrected.alias("corrected"),
        (F.sum("gone") - corrected).alias("removed"),
        (F.sum("come") - corrected).alias("added"),
    )


def _pair_consecutive_revisions(trips: DataFrame) -> DataFrame:
    """Return the rows for each pair of consecutive file revisions, flagged as the old or new side of the comparison."""
    file_revisions = sorted(trips.select(*REVISION_KEYS).distinct().collect())
    pair_rows = [
        (month, revision, old_revision, new_revision, revision == new_revision)
        for (month, old_revision), (next_month, new_revision) in pairwise(
            file_revisions
        )
        if month == next_month
        for revision in (old_revision, new_revision)
    ]
    schema = "file_month date, revision int, old_revision int, new_revision int, is_new boolean"
    reissued = trips.filter(file_month_filter({month for month, *_ in pair_rows}))
    return reissued.join(
        broadcast_if_small(
            create_small_dataframe(trips.sparkSession, pair_rows, schema)
        ),
        list(REVISION_KEYS),
    )


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, corrected, removed and added rows in each reissued rideshare file versus its prior revision."""
    raw = open_raw(spark, data_dir)
    return compare_revisions(
        with_first_revision(raw.reported(RIDESHARE)).unionByName(raw.reissued())
    )
