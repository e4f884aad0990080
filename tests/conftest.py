import os
from pathlib import Path

import pytest

from pitwall.session import local_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", partitions=8, app="pitwall-tests")
    yield session
    session.stop()
