import os
import tempfile

import pytest

from churnlab.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="churnlab-tests", shuffle_partitions=4)
    # Only a run without a configured checkpoint folder gets a scratch one.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="churnlab-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="churnlab-out-")
