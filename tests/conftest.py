import os
from itertools import count

import pytest

from meterhouse import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # The inputs are tiny, so the JVM's optimizing compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.stream.error.file={tmp_dir}/derby.log"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample():
    """Return a function that resolves the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture
def source(spark, tmp_path):
    """Return a function that writes a source directory from rows keyed by table name."""
    counter = count()
    return lambda **tables: write_source(tmp_path / f"source-{next(counter)}", tables)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"), {})
