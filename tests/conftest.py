import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from doclabel.execution import default_setting
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("doclabel tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Use a large UTC offset so that tests catch results that depend on the time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        # On small tables, building and compiling plans takes longer than running them.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    with (
        default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        default_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", returncode=4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small edge-case tables to a temporary directory and return its path."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.make_edge_case_tables()
    )
