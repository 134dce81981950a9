import os
from pathlib import Path

import pytest

from curbside.session import session_builder
from tests.support import NO_BROADCAST_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a DST time zone, which must not affect any result. Tasks get two attempts."""
    session = (
        session_builder("curbside tests")
        .master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session configs for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(settings):
    for name, value in NO_BROADCAST_CONF.items():
        settings(name, value)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_way(request):
    """Run a test twice: once with the default config and once with broadcasts disabled."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")
