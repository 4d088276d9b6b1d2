import pytest

from tests.support import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    yield session
    session.stop()
