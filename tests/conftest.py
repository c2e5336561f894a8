import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from shelfmark.session import DEFAULT_CONF

    builder = SparkSession.builder.master("local[4]").appName("shelfmark-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="shelfmark-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shelfmark-test-")
