import tempfile

import pytest

from kontor.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[*]",
        app_name="kontor-tests",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # No shared folder configured: use a fresh one for this test run.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kontor-test-work-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test's written files."""
    return tempfile.mkdtemp(prefix="kontor-test-")
