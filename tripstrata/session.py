"""Spark session settings that the results depend on, and helpers for running jobs."""

import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # Trip timestamps are timezone-naive. In UTC they are never shifted and every day has 24 hours.
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let tasks that write to only a few output partitions skip the sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression roughly doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8
CANCEL_INTERVAL_SECONDS = 0.05


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session that the caller owns."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. Master, memory and executors are left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle.

    The first failure cancels the remaining jobs and is re-raised once they have stopped.
    """
    tag = f"together-{uuid.uuid4().hex}"

    def run_tagged_job(item: Item) -> Result:
        spark.sparkContext.addJobTag(tag)
        return job(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_tagged_job), item)
            for item in items
        ]
        try:
            for future in as_completed(futures):
                future.result()
        except BaseException:
            running = [future for future in futures if not future.cancel()]
            while wait(running, CANCEL_INTERVAL_SECONDS).not_done:
                spark.sparkContext.cancelJobsWithTag(tag)
            raise
        return [future.result() for future in futures]


def with_observation(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an attached ``Observation`` that holds the named aggregates after an action runs."""
    observation = Observation()
    return (
        df.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        ),
        observation,
    )


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def clone_session_with_setting(
    spark: SparkSession, key: str, value: object
) -> SparkSession:
    """Clone the session and override one setting without affecting concurrent jobs."""
    cloned_session = spark.newSession()
    for conf_key, conf_value in {**spark.conf.getAll, key: str(value)}.items():
        if cloned_session.conf.isModifiable(conf_key):
            cloned_session.conf.set(conf_key, conf_value)
    return cloned_session


def runs_in_tasks(function: Callable) -> Callable:
    """Register the function's module for pickling by value so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
