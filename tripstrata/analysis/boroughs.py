"""Trip reports by pickup borough.

Trips with a null or unmatched pickup zone are excluded. Boroughs are grouped by exact name, and nulls form one group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping_id

from tripstrata.functions.shares import share_within
from tripstrata.operators.counting import with_mode_shift
from tripstrata.sources.raw_data import open_raw


def compute_share_breakdown(counts_df: DataFrame, whole: str, part: str) -> DataFrame:
    """Return each ``part``'s percentage of its ``whole`` group, rounded to one decimal place.

    ``counts_df`` must already be aggregated by those two columns.
    """
    return counts_df.select(whole, part, F.round(share_within(whole), 1).alias("pct"))


def with_subtotals(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Sum trip counts for every subset of ``group_cols``.

    ``rolled_up`` is the grouping ID: one bit is set per rolled-up column, with the first column most significant.
    A cube expands each input row once per grouping set, so it runs on pre-aggregated counts instead of trips.
    """
    cube_df = counts_df.cube(*group_cols).agg(
        grouping_id().cast("int").alias("rolled_up"), F.sum("trips").alias("trips")
    )
    return cube_df.select("rolled_up", *group_cols, "trips")


def borough_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each mode's pickups in each borough."""
    return compute_share_breakdown(
        open_raw(spark, data_dir).borough_counts(), whole="mode", part="Borough"
    )


def borough_mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode share of pickups within each borough."""
    return compute_share_breakdown(
        open_raw(spark, data_dir).borough_counts(), whole="Borough", part="mode"
    )


def borough_mode_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mode share per borough and its change from the previous study year with trips."""
    return with_mode_shift(open_raw(spark, data_dir).borough_counts("year"), "Borough")


def trip_volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of trip counts by year, hour, borough and mode, including all subtotals."""
    return with_subtotals(
        open_raw(spark, data_dir).borough_counts("year", "hour"),
        "year",
        "hour",
        "Borough",
        "mode",
    )
