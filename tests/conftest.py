import os
import tempfile
import time

import pytest

from postwave.session import build_session


# Timestamps collected from Spark are naive local times; pin the process to
# UTC so that they read as UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="postwave-tests-")
    session = build_session("postwave-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{folder}/checkpoint",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return root.rstrip("/")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="postwave-run-")
