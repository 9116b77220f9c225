"""Read and write the zone lookup table, which has one row per zone with its borough and name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripstrata.errors import MissingInput
from tripstrata.sources import storage

ZONE_FILE = "taxi_zone_lookup.csv"

# Standard CSV quoting without whitespace trimming: values must round-trip exactly, including commas, quotes and newlines.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A nullValue that never occurs in the data, so only unquoted empty fields read as null and "" stays an empty string.
NULL_SENTINEL = "\x01"


def conform_zones(raw_df: DataFrame) -> DataFrame:
    """Conform the lookup to ``location_id``, ``Borough``, ``zone_name`` and ``service_zone``.

    The last two columns are optional and default to null. Non-integer IDs become null and match no trips.
    """
    source_columns = {name.lower() for name in raw_df.columns}

    def get_optional_column(*names: str) -> Column:
        return next(
            (col(name) for name in names if name in source_columns),
            lit(None).cast("string"),
        ).alias(names[0])

    return raw_df.select(
        col("locationid").try_cast("int").alias("location_id"),
        col("borough").alias("Borough"),
        get_optional_column("zone_name", "zone"),
        get_optional_column("service_zone"),
    )


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read and conform the lookup from its published format: CSV with a header and all fields as strings."""
    if not storage.exists(spark, path):
        raise MissingInput(f"the zone lookup {path} does not exist")
    return conform_zones(
        spark.read.csv(
            storage.escape_pattern(path), nullValue=NULL_SENTINEL, **CSV_OPTIONS
        )
    )


def write_zone_csv(raw_df: DataFrame, path: str) -> None:
    """Export a lookup in the published format."""
    raw_df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
