import os
from pathlib import Path

import pytest

from martwright import build_session
from martwright.storage.workspace import SHARED_DIR_CONFIG_KEY
from tests.support.messy import add_messy_data
from tests.support.settings import LARGE_SCALE, overridden
from tests.support.shop import Shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "martwright tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with one far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    if session.conf.get(SHARED_DIR_CONFIG_KEY, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir):
    """Return the path to a dataset with enough history to evaluate model quality."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory):
    shop = Shop(tmp_path_factory.mktemp("messy"))
    add_messy_data(shop, seed=1)
    return shop.deliver(files=3)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Shop(tmp_path_factory.mktemp("empty")).deliver()


@pytest.fixture
def shop(spark, tmp_path):
    return Shop(tmp_path / "sources")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def large_scale(spark):
    with overridden(spark, LARGE_SCALE):
        yield


@pytest.fixture(params=[{}, LARGE_SCALE], ids=["small_scale", "large_scale"])
def any_scale(spark, request):
    with overridden(spark, request.param):
        yield
