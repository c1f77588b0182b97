from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.operators.skew import HOT_KEY_ROWS_CONF
from starloom.scratch import CHECKPOINT_DIR_CONF
from starloom.session import build_session
from starloom.sources.store import Store
from tests.odd_shop import make_edge_case_tables
from tests.support import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        CHECKPOINT_DIR_CONF: str(base_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = SparkSession.getActiveSession() or build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def at_scale(spark) -> SparkSession:
    """Create a session with automatic broadcast joins disabled and a low hot-key threshold.

    This makes small inputs exercise the large-data code paths. It also uses a non-UTC time zone.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    session.conf.set(HOT_KEY_ROWS_CONF, "15")
    return session


@pytest.fixture(params=["spark", "at_scale"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_extracts(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_extracts(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(make_edge_case_tables(), [])
    )
