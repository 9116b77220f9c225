"""A trip-level table enriched with pickup and dropoff boroughs and zone names."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.operators.lookup import broadcast_if_small, with_both_zones
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.scratch import ScratchFolder
from tripstrata.sources.tables import overwrite_and_read


def publish_with_zones(
    trips: DataFrame, zones: DataFrame, target_dir: str
) -> DataFrame:
    """Overwrite ``<target_dir>/trips_with_zones`` and read it back. Trips with unmatched zones are kept with nulls."""
    return overwrite_and_read(
        with_both_zones(trips, broadcast_if_small(zones), "left"),
        f"{target_dir}/trips_with_zones",
    )


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all trips with their pickup and dropoff boroughs and zone names, and read the table back."""
    raw = open_raw(spark, data_dir)
    return publish_with_zones(
        raw.trips(), raw.zones(), ScratchFolder(spark, "gold").path
    )
