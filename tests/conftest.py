from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from barloom.session import build_session
from barloom.sources.store import Store
from tests.builders import write_tables
from tests.odd_market import make_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A local session in a DST-observing time zone far from Chicago, to expose any session time zone dependence."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        window_specs=[(1, "RTH", 510, 959), (2, "open", 510, 514)],
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"), shards=4)
