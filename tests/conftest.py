from __future__ import annotations

import os
from contextlib import chdir

import pytest

from landsieve.config import TuningSetting
from landsieve.runtime import start_session
from landsieve.sources.warehouse import Warehouse
from tests import odd_tables

# Thresholds low enough for a few dozen rows to trigger the cluster-scale code paths: splitting, salting and shuffle joins.
TIGHT_LIMITS = {
    TuningSetting.CELL_FRAGMENTS: 3,
    TuningSetting.FRAGMENT_VERTICES: 24,
    TuningSetting.SHAPE_COPIES: 2,
    TuningSetting.KEY_ROWS: 3,
    TuningSetting.TASK_BYTES: 1,
    TuningSetting.TASK_LINKS: 40,
    TuningSetting.BROADCAST_ROWS: 0,
    TuningSetting.BROADCAST_BYTES: 0,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start Spark from a temp directory so that executors cannot import the package, as on a real cluster.
    with chdir(tmp_path_factory.mktemp("executors")):
        session = start_session(
            "local[*,2]",
            {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"},
        )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight_spark(spark):
    session = spark.newSession()
    for setting, value in TIGHT_LIMITS.items():
        session.conf.set(setting.key, value)
    return session


@pytest.fixture(scope="session")
def data_folder():
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder of the sample tables"
    )


@pytest.fixture(scope="session")
def sample_folder(data_folder):
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.rows())


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def pytest_addoption(parser):
    parser.addoption("--seed", type=int, default=1, help="seed of the random shapes")
