"""Load the available monthly files and report missing months instead of failing."""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from tripstrata.errors import MissingInput
from tripstrata.operators.stacking import union_all
from tripstrata.session import configure, run_concurrently
from tripstrata.sources.feeds import FEEDS, Feed
from tripstrata.sources.monthly import find_monthly_files, read_monthly_files
from tripstrata.sources.tables import overwrite_and_read, create_small_dataframe

logger = logging.getLogger(__name__)


def load_available_months(
    spark: SparkSession,
    raw_dir: str,
    target_dir: str,
    years: Sequence[int],
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Conform the given years' files and write all rows, unfiltered, to ``<target_dir>/<service>``.

    Returns one row per service and requested month, with a ``present`` flag for its file and the loaded ``row_count``.
    """
    configure(spark)
    files_by_feed = {
        feed: {
            month: path
            for month, path in find_monthly_files(spark, raw_dir, feed).items()
            if month.year in years
        }
        for feed in feeds
    }
    if not any(files_by_feed.values()):
        services = " or ".join(feed.service for feed in feeds)
        raise MissingInput(
            f"{raw_dir} holds no monthly {services} file for {', '.join(map(str, years))}"
        )

    def load_feed(feed: Feed) -> DataFrame:
        loaded_df = overwrite_and_read(
            read_monthly_files(spark, feed, files_by_feed[feed].values()),
            f"{target_dir}/{feed.service}",
        )
        available_months = {(month.year, month.month) for month in files_by_feed[feed]}
        return _build_month_report(
            feed, list(product(years, range(1, 13))), available_months, loaded_df
        )

    return union_all(run_concurrently(spark, load_feed, feeds))


def _build_month_report(
    feed: Feed,
    requested_months: list[tuple[int, int]],
    available_months: set[tuple[int, int]],
    loaded_df: DataFrame,
) -> DataFrame:
    if missing := [
        f"{year}-{month:02d}"
        for year, month in requested_months
        if (year, month) not in available_months
    ]:
        logger.info("no %s file for %s", feed.service, ", ".join(missing))
    months = create_small_dataframe(
        loaded_df.sparkSession,
        [
            (feed.service, year, month, (year, month) in available_months)
            for year, month in requested_months
        ],
        "service string, year int, month int, present boolean",
    )
    row_counts = loaded_df.groupBy(
        F.year("file_month").alias("year"), F.month("file_month").alias("month")
    ).count()
    report = months.join(row_counts, ["year", "month"], "left")
    return report.select(*months.columns, zeroifnull("count").alias("row_count"))
