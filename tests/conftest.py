import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from clearance.session import recommended_conf, register_geometry

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8")
    for k, v in recommended_conf().items():
        builder = builder.config(k, v)
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="clearance-test-ckpt-"))
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    register_geometry(s)
    yield s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA_DIR, "odd")
