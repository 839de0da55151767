import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from hirelake.operators.joins import BROADCAST_SETTING
from hirelake.operators.skew import HOT_ROWS_SETTING
from hirelake.session import build_session
from hirelake.sources.tables import DataFolder
from hirelake.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables, write_tables

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=5,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def at_scale(spark):
    """Return a session that exercises the large-table code paths on tiny tables.

    Broadcast joins are disabled and frequent keys are treated as skewed. The time zone is far from
    UTC, which must not affect results either.
    """
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "0")
    session.conf.set(HOT_ROWS_SETTING, "1")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session", params=["spark", "at_scale"])
def either_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def awkward(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))
