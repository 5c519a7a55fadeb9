import os
import tempfile

import pytest

from terracat.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app_name="terracat-tests",
                      checkpoint_dir=tempfile.mkdtemp(prefix="terracat-test-"))
    yield s


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SF", "sf0.01"))
