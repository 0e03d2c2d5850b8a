import os
from pathlib import Path

import pytest

from tablewright.session import build_session
from tests.tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving, since no result may depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # With tiny tables, compilation takes more time than execution.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Write the small tables across several files, adding hot keys, duplicates, nulls and hand-written edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, data_dir)
    return str(data_dir)
