import pytest

from learnlytics.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="*", shuffle_partitions=8, app_name="learnlytics-tests")
    yield s
    s.stop()
