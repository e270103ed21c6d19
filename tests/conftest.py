"""Shared Spark session and dataset fixtures."""

import os

import pytest

from oncoloom.session import build_session
from tests.support.builders import write_dataset
from tests.support.odd_cohort import make_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": "3g",
        # The test tables are too small to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def generated_dataset() -> str:
    """Return the path to a synthetic cohort of a few hundred runs."""
    data_dir = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR is not set"
    )
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory) -> str:
    """Return the path to a small cohort with a data quality issue in nearly every row."""
    return write_dataset(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory) -> str:
    """Return the path to a dataset in which every table is empty."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated", "odd", "empty"])
def dataset(request) -> str:
    """Parametrize a test over the generated, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dataset")
