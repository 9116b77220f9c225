"""Date ranges and filters for the study window."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, expr, lit, sequence, when


@dataclass(frozen=True)
class StudyWindow:
    """A set of study years, not necessarily consecutive, with an optional start date."""

    years: tuple[int, ...]
    start: date | None = None

    def __post_init__(self) -> None:
        if not self.years or list(self.years) != sorted(set(self.years)):
            raise ValueError(
                f"study years must be distinct and ascending, got {self.years}"
            )
        if self.start is not None and self.start.year != self.years[0]:
            raise ValueError(
                f"the start date {self.start} must lie in the first study year, {self.years[0]}"
            )

    @property
    def baseline_year(self) -> int:
        return self.years[0]

    @property
    def collapse_year(self) -> int:
        """The second study year, or the baseline year if there is only one."""
        return self.years[:2][-1]

    @property
    def latest_year(self) -> int:
        return self.years[-1]

    @property
    def first_day(self) -> date:
        return self.start or date(self.baseline_year, 1, 1)

    def endpoints(self) -> "StudyWindow":
        """Return a window with only the baseline and latest years, for jobs that compare the two."""
        return StudyWindow(
            tuple(sorted({self.baseline_year, self.latest_year})), self.start
        )

    def whole_years(self) -> "StudyWindow":
        """Return a copy of the window without its start date."""
        return StudyWindow(self.years)

    def spans(self) -> list[tuple[date, date]]:
        """Return the window as half-open date ranges, merging consecutive years."""
        spans = [(self.first_day, date(self.baseline_year + 1, 1, 1))]
        for year in self.years[1:]:
            start = spans.pop()[0] if spans[-1][1].year == year else date(year, 1, 1)
            spans.append((start, date(year + 1, 1, 1)))
        return spans

    def days_in(self, year: int) -> int:
        """Return the number of days the window covers in the given study year."""
        return (date(year + 1, 1, 1) - max(self.first_day, date(year, 1, 1))).days

    def months_in(self, year: int) -> int:
        """Return the number of months the window covers in the given study year, including partial months."""
        return 13 - max(self.first_day, date(year, 1, 1)).month

    def days(self) -> Column:
        """Return an array column of all dates in the window."""
        return concat(
            *(
                sequence(lit(start), lit(end - timedelta(days=1)))
                for start, end in self.spans()
            )
        )

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return a date spine with one row per ``day`` in the window."""
        return spark.range(1, numPartitions=1).select(explode(self.days()).alias("day"))

    def contains(self, column: str = "pickup_datetime") -> Column:
        """Return a predicate for timestamps in the window. Range filters push down to Parquet; ``year()`` would not."""
        return expr(
            " OR ".join(
                f"({column} >= '{start}' AND {column} < '{end}')"
                for start, end in self.spans()
            )
        )

    def has_begun(self, column: str = "pickup_datetime") -> Column:
        """Return a predicate for timestamps on or after the window's first day."""
        return col(column) >= self.first_day.isoformat()

    def exclusion(self, column: str = "pickup_datetime") -> Column:
        """Return the reason a timestamp is excluded from the window, or null if it is included."""
        return (
            when(col(column).isNull(), "null_timestamp")
            .when(~self.whole_years().contains(column), "other_year")
            .when(~self.has_begun(column), "before_start")
        )


# Baseline, collapse and recovery years. Rideshare records begin in February 2019, so both modes start from that month.
DEFAULT_STUDY_WINDOW = StudyWindow(years=(2019, 2020, 2025), start=date(2019, 2, 1))
