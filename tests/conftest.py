import os
import tempfile

import pytest

from timecover import build_session

@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 8, app_name="timecover-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="timecover-test-ck-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="timecover-test-")
