import pytest
from hypothesis import settings

# Disable deadlines: Arrow kernel warm-up or a busy machine can make a single example slow.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    """Return the path to the sample corpus directory."""
    return str(data_dir / "sf0.01")
