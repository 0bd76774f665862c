import os
import time

import pytest

from tonal.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """Folder of one test scale, e.g. tables("sf0.01") or tables("odd")."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="tonal-tests", shuffle_partitions=8,
                            driver_memory="6g")
    yield session
    session.stop()
