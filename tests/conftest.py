import os
import sys
import time

import pytest
from pyspark import cloudpickle

from ledgerloom.session import session_builder
from tests.made_up import ArchiveGenerator, write_archive

# Pickle by value so that fake nodes and rules defined in tests reach the Python workers with their tasks.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries failed tasks once and uses a non-UTC time zone to expose local-date bugs."""
    session = (
        session_builder(local_cores=3)
        .master("local[8,2]")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.crossJoin.enabled", False)
        .config("spark.driver.defaultJavaOptions", "-XX:TieredStopAtLevel=1")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def finely_cut(spark):
    """Create a session with tiny partitions and no broadcast joins to simulate large inputs on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.ledgerloom.rowsPerTask", 25)
    session.conf.set("spark.ledgerloom.broadcastBytes", -1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def odd_archive(spark, tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("odd"), **ArchiveGenerator(1).archive()
    )


@pytest.fixture(scope="session")
def empty_archive(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def samples():
    """Return the sample archive directory, or skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_archive(samples):
    return f"{samples}/sf0.01"


@pytest.fixture
def folder(tmp_path):
    """Return a temporary output path for a job."""
    return str(tmp_path / "out")


@pytest.fixture
def wait_for_increment():
    """Return a function that blocks until a streaming query has completed the given micro-batch."""

    def wait_for_batch(query, batch_id):
        deadline = time.monotonic() + 120
        while not any(
            batch.batchId == batch_id and "addBatch" in batch.durationMs
            for batch in query.recentProgress
        ):
            assert not query.awaitTermination(0.05) and time.monotonic() < deadline

    return wait_for_batch
