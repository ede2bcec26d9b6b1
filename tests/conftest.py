import os

import pytest

from paylens.session import create_local_session
from tests import made_up_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=6, memory="4g")
    session.sparkContext.setLogLevel("OFF")
    # Use a large UTC offset to expose any dependence on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    return session


@pytest.fixture
def many_keys(spark, monkeypatch):
    """Treat every table as too large to broadcast."""
    monkeypatch.setattr("paylens.sources.key_filters.MAX_BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("awkward"), made_up_tables.awkward()
    )


@pytest.fixture(scope="session")
def bare_dir(tmp_path_factory):
    return made_up_tables.write(tmp_path_factory.mktemp("bare"), made_up_tables.bare())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("empty"), made_up_tables.empty()
    )
