"""Full refresh from raw files to two silver tables and five marts, with support for resuming an interrupted run."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit, zeroifnull

from tripstrata.operators.stacking import union_all
from tripstrata.plans.incremental import IncrementalSilverTable
from tripstrata.plans.marts import ALL_MARTS, Mart, MartStore, counts_for
from tripstrata.plans.silver import Staging
from tripstrata.session import run_concurrently
from tripstrata.sources import storage
from tripstrata.sources.feeds import FEEDS, Feed
from tripstrata.sources.raw_data import RawData, open_raw
from tripstrata.sources.scratch import ScratchFolder
from tripstrata.sources.tables import is_complete

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A refresh stage for one table: its input fingerprints, output path and build function."""

    table_name: str
    inputs: list[str]
    output: str
    build: Callable[[], object]


class StageOutcome(NamedTuple):
    table_name: str
    action: str
    seconds: float
    fingerprint: str


@dataclass(frozen=True)
class Warehouse:
    """The three warehouse layers: raw data (with the zone lookup CSV), silver tables and marts."""

    raw: RawData
    zone_csv: str
    staging: Staging
    marts: MartStore

    @classmethod
    def over(
        cls,
        raw: RawData,
        staging_dir: str,
        marts_dir: str,
        split_megabytes: Mapping[str, int] | None = None,
    ) -> Self:
        """Create a warehouse that stores its silver tables and marts in the given directories."""
        staging = Staging(raw.spark, staging_dir, raw.window, split_megabytes)
        return cls(
            raw, raw.zone_csv(staging_dir), staging, MartStore(raw.spark, marts_dir)
        )

    @classmethod
    def in_scratch(cls, raw: RawData, folder: ScratchFolder) -> Self:
        return cls.over(raw, f"{folder.path}/staging", f"{folder.path}/marts")

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    def refresh(
        self, resume: bool = False, side_by_side: bool = False
    ) -> list[StageOutcome]:
        """Build both silver tables and then the five marts, stopping at the first failure.

        Each completed stage is journaled with fingerprints of its input and output files. With ``resume``, a stage is
        skipped if its fingerprints still match the journal. Partially written tables, and tables whose inputs changed
        or were just rebuilt, do not match. With ``side_by_side``, the two silver tables are built concurrently, and a
        failure in one cancels the other. The marts share one aggregation, so they are always written sequentially.

        An incrementally loaded silver table stays incremental. Each file is reloaded at its latest raw revision, unless
        the table already contains a newer one.
        """
        start_time = time.perf_counter()
        journal = storage.Journal(self.spark, f"{self.marts.folder}/_refresh")
        previous_records = (
            {record["table"]: record for record in journal.records()} if resume else {}
        )

        def run_stage(stage: Stage) -> StageOutcome:
            return self._run(stage, journal, previous_records.get(stage.table_name))

        stages = [self._silver_stage(feed) for feed in FEEDS]
        outcomes = (
            run_concurrently(self.spark, run_stage, stages)
            if side_by_side
            else list(map(run_stage, stages))
        )
        outcomes += map(
            run_stage,
            self._mart_stages(
                {outcome.table_name: outcome.fingerprint for outcome in outcomes}
            ),
        )
        logger.info("%-22s %8.1f s", "total", time.perf_counter() - start_time)
        return outcomes

    def _silver_stage(self, feed: Feed) -> Stage:
        paths = self.raw.paths(feed)
        build = partial(self.staging.build, feed, paths)
        if self.staging.is_kept_by_file(feed):
            paths = [*paths, self.raw.reissue_source()]
            build = partial(
                IncrementalSilverTable(self.staging, feed).apply_editions,
                self.raw.editions(feed),
                reload=True,
            )
        return Stage(
            feed.service,
            [storage.fingerprint(self.spark, paths)],
            self.staging.path(feed),
            build,
        )

    def _mart_stages(self, silver_fingerprints: Mapping[str, str]) -> list[Stage]:
        """Create the mart stages. The first mart to be built computes the trip counts for all five."""
        zone_fingerprint = storage.fingerprint(
            self.spark, [storage.escape_pattern(self.raw.zone_source())]
        )
        get_shared_counts = cache(partial(counts_for, ALL_MARTS, self.staging))

        def build_mart(mart: Mart) -> None:
            self.marts.write(mart, get_shared_counts()[mart], self.zone_csv)

        def create_stage(mart: Mart) -> Stage:
            inputs = [silver_fingerprints[feed.service] for feed in mart.feeds] + (
                [zone_fingerprint] if mart.needs_zones else []
            )
            return Stage(
                mart.name, inputs, self.marts.path(mart), partial(build_mart, mart)
            )

        return [create_stage(mart) for mart in ALL_MARTS]

    def _run(
        self, stage: Stage, journal: storage.Journal, previous_record: dict | None
    ) -> StageOutcome:
        start_time = time.perf_counter()

        def create_record() -> dict:
            output_fingerprint = storage.fingerprint(
                self.spark, [storage.escape_pattern(stage.output)]
            )
            window = repr(self.staging.window)
            return {
                "table": stage.table_name,
                "window": window,
                "inputs": stage.inputs,
                "output": output_fingerprint,
            }

        if (
            previous_record is not None
            and is_complete(self.spark, stage.output)
            and previous_record == create_record()
        ):
            action, record = "kept", previous_record
        else:
            stage.build()
            action, record = "built", create_record()
            journal.append(record)
        elapsed_seconds = time.perf_counter() - start_time
        logger.info("%-16s %-5s %8.1f s", stage.table_name, action, elapsed_seconds)
        return StageOutcome(stage.table_name, action, elapsed_seconds, record["output"])

    def table_sizes(self) -> DataFrame:
        """Return each stored table's ``row_count`` and the number of ``trips`` it represents."""
        counts = {
            feed.service: self.staging.read(feed).select(lit(1).alias("trips"))
            for feed in FEEDS
        }
        counts |= {
            mart.name: self.marts.read(mart).selectExpr(f"{mart.count_column} AS trips")
            for mart in ALL_MARTS
        }
        agg_exprs = [
            count("*").alias("row_count"),
            zeroifnull(F.sum("trips")).alias("trips"),
        ]
        return union_all(
            df.select(lit(name).alias("table_name"), *agg_exprs)
            for name, df in counts.items()
        )

    def refresh_report(self, outcomes: Sequence[StageOutcome]) -> DataFrame:
        """Return the refresh action and row count for each table."""
        actions = create_map(
            *(
                lit(text)
                for outcome in outcomes
                for text in (outcome.table_name, outcome.action)
            )
        )
        return self.table_sizes().select(
            "table_name", actions[col("table_name")].alias("action"), "row_count"
        )


def build_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the raw data and return the sizes of its seven tables."""
    warehouse = Warehouse.in_scratch(
        open_raw(spark, data_dir), ScratchFolder(spark, "warehouse")
    )
    warehouse.refresh(side_by_side=True)
    return warehouse.table_sizes()
