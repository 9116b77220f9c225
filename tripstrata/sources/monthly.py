"""Find and read raw monthly files named ``<service>_tripdata_<YYYY>-<MM>.parquet``.

Each is a single file or a directory of part files. The name also includes the day if it is not the first of the month.
"""

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripstrata.sources import storage
from tripstrata.sources.feeds import Feed
from tripstrata.sources.tables import create_small_dataframe

INFIX = "_tripdata_"
SUFFIX = ".parquet"


def file_name(feed: Feed, file_month: date) -> str:
    return f"{feed.service}{INFIX}{file_month.isoformat().removesuffix('-01')}{SUFFIX}"


def file_pattern(raw_dir: str, feed: Feed) -> str:
    """Return a glob pattern that matches all of a feed's files in ``raw_dir``."""
    return f"{storage.escape_pattern(raw_dir)}/{feed.service}{INFIX}*{SUFFIX}"


def get_monthly_file_path(path: str) -> str:
    """Return the monthly file path for a standalone file or a part file."""
    return path[: path.index(SUFFIX, path.rindex(INFIX))] + SUFFIX


def file_month_sql(path_column: str) -> str:
    """Return SQL that extracts ``file_month`` from a path column. Avoids a regex because it runs once per trip."""
    return f"date(substring_index(substring_index({path_column}, '{INFIX}', -1), '{SUFFIX}', 1)) AS file_month"


def file_month_filter(months: Iterable[date]) -> Column:
    """Return a predicate matching the given file months. It is pushed down so that the scan skips other files."""
    date_literals = ", ".join(f"DATE '{month}'" for month in months)
    return expr(f"file_month IN ({date_literals})" if date_literals else "false")


def has_monthly_files(spark: SparkSession, raw_dir: str) -> bool:
    return storage.matches_any(
        spark, f"{storage.escape_pattern(raw_dir)}/*{INFIX}*{SUFFIX}"
    )


def find_monthly_files(
    spark: SparkSession, raw_dir: str, feed: Feed
) -> dict[date, str]:
    """Return the paths of a feed's files currently in storage, keyed by file month."""
    name_regex = re.compile(
        re.escape(feed.service + INFIX)
        + r"(\d{4})-(\d\d)(?:-(\d\d))?"
        + re.escape(SUFFIX)
    )
    matches = filter(
        None, map(name_regex.fullmatch, storage.list_names(spark, raw_dir))
    )
    return {
        date(*map(int, match.groups(default="1"))): f"{raw_dir}/{match.string}"
        for match in matches
    }


def read_monthly_files(
    spark: SparkSession, feed: Feed, paths: Iterable[str], *raw_columns: str
) -> DataFrame:
    """Read and conform monthly files, adding a ``file_month`` column parsed from each file name."""
    patterns = [storage.escape_pattern(path) for path in paths]
    if not patterns:
        return create_small_dataframe(
            spark, [], f"{feed.silver_schema}, file_month date"
        )
    return feed.read_files(
        spark, patterns, file_month_sql("_metadata.file_path"), *raw_columns
    )
