import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up

# The suite runs thousands of jobs on a few rows each, so per-job overhead dominates its runtime.
TEST_SPARK_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": 10,
    "spark.sql.codegen.cache.maxEntries": 2000,
    "spark.sql.sources.parallelPartitionDiscovery.threshold": 1000,
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": 10,
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=TEST_SPARK_CONF)
        # Use a large UTC offset to catch jobs that shift timezone-naive timestamps.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_inputs(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_inputs()
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
