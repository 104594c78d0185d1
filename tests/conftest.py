import os

import pytest

from hourcast.operators.skew import GROUP_LIMIT_SETTING
from hourcast.session import get_local_session
from tests import markets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session with task retries, in a time zone with a DST gap at 02:00 on 2021-03-14."""
    session = get_local_session(
        cores=8,
        settings={
            "spark.master": "local[8,2]",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return markets.write(tmp_path_factory.mktemp("odd"), markets.make_faulty_market())


@pytest.fixture
def configure(spark):
    """Set Spark config values for one test and unset them on teardown."""
    modified_keys = set()

    def set_conf(key, value):
        modified_keys.add(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in modified_keys:
        spark.conf.unset(key)


@pytest.fixture
def limit_groups(configure):
    """Lower the row count threshold at which a series is too large for a single task."""
    return lambda row_limit: configure(GROUP_LIMIT_SETTING, row_limit)
