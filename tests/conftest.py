from __future__ import annotations

import pytest

from cubewright import build_session
from cubewright.session import session_settings
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Africa/Cairo",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # The suite runs thousands of tiny queries, so per-query overhead dominates.
        "spark.default.parallelism": "2",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "5",
    }
    session = build_session("cubewright-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=[{}, LARGE_DATA_SETTINGS], ids=["small", "large"])
def at_any_size(spark, request):
    with session_settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
