import os

import pytest

from rallylab.operators.sequences import BLOCK_BITS_SETTING
from rallylab.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared session that verifies no job depends on a UTC time zone or on Python workers importing the package.

    Failed tasks are retried once, to mimic a cluster.
    """
    settings = {
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def at_scale(spark):
    """Session that forces large-scale plans on small inputs: auto-broadcast is off and matches span many blocks."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BLOCK_BITS_SETTING, "3")
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample data {name}.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_logs():
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_logs():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_logs():
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def messy_tables():
    return made_up.make_dirty_tables(seed=1)


@pytest.fixture(scope="session")
def messy_logs(tmp_path_factory, messy_tables):
    return made_up.write_tables(tmp_path_factory.mktemp("messy"), **messy_tables)


@pytest.fixture(scope="session")
def empty_logs(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def logs(tmp_path_factory):
    """Return a factory that writes the given tables to a new data directory; omitted tables are empty."""
    return lambda **tables: made_up.write_tables(
        tmp_path_factory.mktemp("logs"), **tables
    )
