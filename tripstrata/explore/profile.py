"""Basic profiling for any Parquet dataset."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from tripstrata.operators.stacking import union_all
from tripstrata.session import run_concurrently
from tripstrata.sources.drift import read_with_merged_schema
from tripstrata.sources.feeds import FEEDS
from tripstrata.sources.raw_data import open_raw

logger = logging.getLogger(__name__)

SAMPLE_ROWS = 5


class Profile(NamedTuple):
    """A dataset profile: ``columns`` has one row per column, with the total row count; ``sample`` has a few rows."""

    columns: DataFrame
    sample: DataFrame


def profile(spark: SparkSession, pattern: str, name: str | None = None) -> Profile:
    """Profile the files matching a path or glob pattern, even if their schemas differ."""
    df = read_with_merged_schema(spark, [pattern])
    column_structs = [
        struct(
            lit(position).alias("position"),
            lit(col_name).alias("column_name"),
            lit(data_type).alias("data_type"),
        )
        for position, (col_name, data_type) in enumerate(df.dtypes, start=1)
    ]
    row_count_df = df.agg(count("*").alias("row_count"))
    columns_df = row_count_df.select(
        lit(name or pattern).alias("dataset"),
        inline(array(*column_structs)),
        "row_count",
    )
    return Profile(columns_df, df.limit(SAMPLE_ROWS))


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns, data types and row count of each raw trip dataset, and log sample rows."""
    raw = open_raw(spark, data_dir)
    patterns = {
        name: pattern for feed in FEEDS for name, pattern in raw.datasets(feed).items()
    }

    def profile_and_log_sample(name: str) -> DataFrame:
        columns_df, sample_df = profile(spark, patterns[name], name)
        for row in sample_df.collect():
            logger.info("%s: %s", name, row.asDict())
        return columns_df

    return union_all(run_concurrently(spark, profile_and_log_sample, patterns))
