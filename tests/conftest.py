import os

import pytest

from starsift.session import build_session
from tests.helpers import write_table
from tests.odd_tables import EDGE_CASE_TABLES

# Tests run many plans on few rows, so fast JIT compilation matters more than optimised code.
FAST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xms2g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing, so that even small inputs are spread as on a cluster."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """A folder with the tables of boundary cases."""
    data_dir = str(tmp_path_factory.mktemp("odd-tables"))
    for table, rows in EDGE_CASE_TABLES.items():
        write_table(table, rows, table.location(data_dir))
    return data_dir
