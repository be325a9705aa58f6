from __future__ import annotations

import os
import time
from pathlib import Path

import pytest

from tarnflow.lake import Lake
from tarnflow.operators.skew import MIN_SPLIT_ROWS_CONF
from tarnflow.session import build_session, tuned
from tarnflow.storage import generate_unique_name
from tests.awkward_data import write_edge_case_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Make Python read and write naive datetimes as UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session("tests", "local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> Path:
    return write_edge_case_data(
        tmp_path_factory.mktemp("awkward"), like=data_root / "sf0.001"
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def database() -> str:
    return f"test_{generate_unique_name()}"


@pytest.fixture
def small_pieces(spark):
    """Lower the skew threshold so that a key with a few dozen rows counts as a hot key."""
    with tuned(spark, {MIN_SPLIT_ROWS_CONF: "5"}):
        yield
