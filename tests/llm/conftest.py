import pytest


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")
