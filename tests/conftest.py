import os
import time
import uuid
from pathlib import Path

import pytest

from tests import rows
from tripstrata.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are converted to Python's local time zone. Use UTC so they match the stored values.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "checkpoints"),
    }
    return create_session("tripstrata tests", spark_conf)


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a ViewFS URI for ``tmp_path`` that only Hadoop can resolve."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


def _get_snapshot_path(name):
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(data_dir, name))


@pytest.fixture(scope="session")
def small_dir():
    return _get_snapshot_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_snapshot_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_snapshot_path("sf0.1")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory):
    return rows.write_dirty_snapshot(tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return rows.write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium", "dirty", "empty"])
def any_dir(request):
    """Parametrize a test over the realistic, edge-case and empty (no trips) snapshots."""
    return request.getfixturevalue(f"{request.param}_dir")
