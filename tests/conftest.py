import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from crankset.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("crankset-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    # Tests run in local mode and name their own shared folder for job outputs.
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="crankset-test-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def out_dir(tmp_path):
    return str(tmp_path / "out")
