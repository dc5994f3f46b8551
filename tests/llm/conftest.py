from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_dir(sample_dir: str) -> str:
    """Return the smallest dataset's path, for tests with a slow brute-force reference."""
    return str(Path(sample_dir).with_name("sf0.001"))
