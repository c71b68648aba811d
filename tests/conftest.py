import os
from pathlib import Path

import pytest

from phrasewatch.session import build_session
from phrasewatch.sources.store import Store
from tests.awkward_tables import write_edge_case_tables
from tests.support import InputTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "phrasewatch-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a large, fractional-hour UTC offset to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return InputTables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return InputTables(write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    """Parametrize a test over the sample and edge-case input tables."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
