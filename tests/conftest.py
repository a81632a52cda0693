import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.storage.warehouse import Warehouse
from tests.builders import write_dataset
from tests.odd_files import EDGE_CASE_FILES
from tests.odd_rows import generate_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests compile thousands of plans, which would fill the JVM's default code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so use one with a large, fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def shop(data_root):
    """Return the path to the smallest provided dataset (scale factor 0.001)."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("odd"),
        **generate_edge_case_rows(seed=1),
        files=EDGE_CASE_FILES
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop", "odd_shop", "empty_shop"])
def any_shop(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def larger_shop(data_root):
    return str(data_root / "sf0.01")
