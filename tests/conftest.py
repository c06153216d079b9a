import os

import pytest

from tests.odd_network import make_edge_case_tables, make_extreme_value_tables
from tests.support import write_tables
from tidegust.runtime import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to one year of sample data from a few dozen stations and floats."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Path to a small edge-case dataset with nulls, duplicates, ties and boundary values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def wild_dir(spark, tmp_path_factory):
    """Path to the edge-case dataset plus extreme values and timestamps from one device."""
    return write_tables(tmp_path_factory.mktemp("wild"), **make_extreme_value_tables())


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
