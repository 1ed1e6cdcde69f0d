import os

import pytest

from panelspark.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("panelspark-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]
