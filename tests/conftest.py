"""Shared test fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from docloom.runtime.session import build_session, changed_settings
from docloom.sources.warehouse import Warehouse
from tests import samples
from tests.support import LARGE_DATA_CONF

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.defaultJavaOptions": FAST_JIT_OPTIONS,
            # Some tests aggregate stage metrics, so Spark must retain every stage.
            "spark.ui.retainedStages": "100000",
            # Results must not depend on the JVM's default charset or the session time zone.
            "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def dirty_tables():
    return samples.generate_dirty_tables()


@pytest.fixture(scope="session")
def dirty_dir(dirty_tables, tmp_path_factory):
    return samples.write_data_folder(tmp_path_factory.mktemp("dirty"), dirty_tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the warehouse"))


@pytest.fixture
def as_if_large(spark):
    with changed_settings(spark, LARGE_DATA_CONF):
        yield
