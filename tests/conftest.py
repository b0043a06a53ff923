import os
from pathlib import Path

import pytest

from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", partitions=8, app="tidemark-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return Path(os.environ["TEST_DATA_DIR"])
