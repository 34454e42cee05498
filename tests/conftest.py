import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from gravida.session import build_session
from tests.awkward_study import fill_with_edge_case_rows
from tests.support import Study, force_shuffle_joins


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Compilation dominates thousands of tiny jobs, so use the fast JIT tier and large caches.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "5000",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    with force_shuffle_joins(spark):
        yield


@pytest.fixture(scope="session")
def small_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return fill_with_edge_case_rows(Study(tmp_path_factory.mktemp("awkward"))).path


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return Study(tmp_path_factory.mktemp("empty")).path


@pytest.fixture
def study(tmp_path) -> Study:
    return Study(tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
