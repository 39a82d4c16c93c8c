import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from noteflow.session import build_session  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="noteflow-tests-")
    session = build_session("local[4]", "noteflow-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoints})
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="noteflow-run-")
