import pytest

from sitelens.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session()
