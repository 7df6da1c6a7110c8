import pytest


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    """Return the path to a sample corpus of 1,000 documents."""
    return f"{data_root}/sf0.01"
