import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from reelstat.session import get_session
    ckpt = tempfile.mkdtemp(prefix="reelstat-test-")
    s = get_session(
        "reelstat-tests", master="local[4]", shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "6g", "spark.ui.showConsoleProgress": "false",
                    "spark.checkpoint.dir": ckpt})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
