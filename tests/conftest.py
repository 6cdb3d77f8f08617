"""Shared fixtures: a local Spark session and the folders of test tables."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tarn.session import start_session
from tarn.sources.lake import Lake
from tarn.sources.run_log import RunLog
from tests.awkward_tables import write_edge_case_tables

AWKWARD_SEED = int(os.environ.get("AWKWARD_SEED", "1"))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "tarn-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset and DST expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder():
    """The folder that holds the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_tables(data_folder):
    """Realistic tables with about 2,500 reviews."""
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def small_tables(data_folder):
    """Realistic tables with about 250 reviews."""
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """Small generated tables in which nearly every row is an edge case."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, AWKWARD_SEED)
    return str(folder)


@pytest.fixture(scope="session")
def telling_tables(tmp_path_factory):
    """Edge-case tables in which most reviews contain words that predict their sentiment."""
    folder = tmp_path_factory.mktemp("telling")
    write_edge_case_tables(folder, AWKWARD_SEED, telling=True)
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(awkward_tables, tmp_path_factory):
    """Empty tables with the same schemas as the edge-case tables."""
    folder = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_tables).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    return str(folder)


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_tables", "telling_tables"])
def learnable(request):
    """Parametrize a test over the sample and edge-case tables suitable for model training."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def log(spark, lake):
    return RunLog(spark, lake.run_log, "test")
