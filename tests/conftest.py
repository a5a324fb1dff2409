"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from plugtide.operators.skew import BROADCAST_LIMIT_SETTING
from plugtide.session import build_session
from tests import awkward_data
from tests.support import write_dataset, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with a fractional-hour offset exposes code that assumes a UTC session.
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("plugtide-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark):
    """Return a session with size-based broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), awkward_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def frame(spark, tmp_path_factory):
    """Return a factory that builds DataFrames from tuples, via Parquet so Spark runs its generated code."""

    def make_df(rows, schema):
        path = write_rows(
            tmp_path_factory.mktemp("frame") / "rows.parquet", rows, schema
        )
        return spark.read.schema(schema).parquet(path)

    return make_df
