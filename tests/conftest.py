"""Fixtures for the shared Spark session and the three datasets used in end-to-end job tests."""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import get_sample_dir, write_upstream_tables
from wardmill.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local Spark session. Session and JVM time zones differ; results must not depend on either."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Duser.timezone=Asia/Tokyo",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Directory of realistic sample tables."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Directory of small edge-case tables with many ties, boundary values, nulls and duplicates."""
    return write_upstream_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Directory of empty tables."""
    return write_upstream_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Input directory, parametrized over the three datasets."""
    return request.getfixturevalue(request.param)
