"""Adapter for running reports against the stored silver tables and marts instead of raw data."""

from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from tripstrata.errors import MissingInput
from tripstrata.operators.counting import roll_up
from tripstrata.plans.marts import (
    TRIPS_BY_HOUR,
    TRIPS_BY_PERIOD,
    TRIPS_BY_ZONE,
    Mart,
    MartStore,
)
from tripstrata.plans.silver import Staging
from tripstrata.sources.feeds import Feed
from tripstrata.sources.raw_data import RawData
from tripstrata.sources.tables import is_complete
from tripstrata.sources.zones import read_zone_csv
from tripstrata.study import DEFAULT_STUDY_WINDOW

FIRST_OF_MONTH = "make_date(year, month, 1)"


class StoredLayers(RawData):
    """Report data source that reads trips from silver tables and, where available, counts from marts.

    Pass it to a report in place of the data directory. Each path is optional; a report that needs an omitted path or
    raw-only data raises ``MissingInput``. A mart is skipped if it cannot be filtered to the study window.
    """

    def __init__(
        self,
        spark: SparkSession,
        staging: str | None = None,
        marts: str | None = None,
        zone_csv: str | None = None,
    ) -> None:
        super().__init__(spark, staging or marts or "")
        self._staging = staging
        self._marts = marts
        self._zone_csv = zone_csv

    def trips_of(self, feed: Feed, *raw_columns: str) -> DataFrame:
        if raw_columns:
            _raise_missing_input("raw columns that silver does not keep")
        staging = Staging(
            self.spark, self._staging or _raise_missing_input("the silver tables")
        )
        return staging.read(feed).filter(self.window.contains())

    def trip_counts(self, *keys: str) -> DataFrame:
        if (
            self._marts
            and set(keys) <= set(TRIPS_BY_PERIOD.grain)
            and self.window.first_day.day == 1
        ):
            counts = self._counts_in(TRIPS_BY_PERIOD).filter(
                self.window.contains(FIRST_OF_MONTH)
            )
        elif (
            self._marts and keys == TRIPS_BY_HOUR.grain and self._marts_lie_in_window()
        ):
            counts = self._counts_in(TRIPS_BY_HOUR)
        else:
            return super().trip_counts(*keys)
        return roll_up(counts, *keys, "mode").select(*keys, "trips", "mode")

    def borough_counts(self, *keys: str) -> DataFrame:
        if self._marts and not keys and self._marts_lie_in_window():
            return self._counts_in(TRIPS_BY_ZONE)
        return super().borough_counts(*keys)

    def _marts_lie_in_window(self) -> bool:
        """Use the monthly mart to check whether marts without date columns count only trips in the study window."""
        if not is_complete(
            self.spark, MartStore(self.spark, self._marts).path(TRIPS_BY_PERIOD)
        ):
            return self.window == DEFAULT_STUDY_WINDOW
        return (
            self._counts_in(TRIPS_BY_PERIOD)
            .filter(~self.window.contains(FIRST_OF_MONTH))
            .isEmpty()
        )

    def _counts_in(self, mart: Mart) -> DataFrame:
        return (
            MartStore(self.spark, self._marts)
            .read(mart)
            .withColumnRenamed(mart.count_column, "trips")
        )

    def zone_source(self) -> str:
        return self._zone_csv or _raise_missing_input("the zone lookup")

    def zones(self) -> DataFrame:
        return read_zone_csv(self.spark, self.zone_source())

    def zone_csv(self, fallback_dir: str) -> str:
        return self.zone_source()

    def datasets(self, feed: Feed) -> dict[str, str]:
        _raise_missing_input("the raw files")

    def reported(self, feed: Feed, *raw_columns: str) -> DataFrame:
        _raise_missing_input("the raw rows")

    def reissued(self) -> DataFrame:
        _raise_missing_input("the raw rows")

    def reissue_source(self) -> str:
        _raise_missing_input("the raw files")


def _raise_missing_input(required_input: str) -> NoReturn:
    raise MissingInput(f"this report needs {required_input}")
