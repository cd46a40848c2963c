import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from heliomood.session import SESSION_CONF


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    b = SparkSession.builder.master("local[4]").appName("heliomood-tests")
    conf = {**SESSION_CONF, "spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch}
    for k, v in conf.items():
        b = b.config(k, v)
    s = b.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")
