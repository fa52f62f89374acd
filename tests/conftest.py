import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("offerlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="offerlens-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="offerlens-test-")


def pytest_report_header(config):
    return f"TEST_DATA_DIR={os.environ.get('TEST_DATA_DIR')}"
