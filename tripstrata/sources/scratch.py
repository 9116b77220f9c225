"""Scratch space in the cluster's shared checkpoint directory, where intermediate results survive executor loss."""

import atexit
import posixpath
import shutil
import tempfile
import threading
import uuid
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession

from tripstrata.errors import TripDataError
from tripstrata.session import with_observation
from tripstrata.sources import storage

_folder_lock = threading.Lock()
_active_folders: set["ScratchFolder"] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder that goes away with the process.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(
                "spark.checkpoint.dir", None
            ) or _create_local_folder(sc.master)
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def _create_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise TripDataError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tripstrata-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


class ScratchFolder:
    """A new, uniquely named scratch directory. These are the only paths the library ever deletes.

    When used as a context manager, it is deleted on exit. Otherwise it is kept, as a lazy DataFrame may still read it.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, parent: str | None = None
    ) -> None:
        self._spark = spark
        self._path = f"{parent or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
        storage.make_folder(spark, self._path)
        _active_folders.add(self)

    @property
    def path(self) -> str:
        return self._path

    def discard(self) -> None:
        file_system, location = storage.locate(self._spark, self._path)
        file_system.delete(location, True)
        _active_folders.discard(self)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def clean_up_scratch_tables(spark: SparkSession) -> None:
    """Delete this process's scratch tables from the checkpoint directory. Call only once they are no longer needed."""
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    for scratch in list(_active_folders):
        if posixpath.dirname(scratch.path) == checkpoint_dir:
            scratch.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint so that it can be reused without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also collect aggregate metrics without running an extra job."""
    observed_df, observation = with_observation(rows, aggregates)
    return materialize(observed_df), observation.get
