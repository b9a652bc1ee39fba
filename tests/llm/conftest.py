import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the directory containing 1,000 documents in four languages, with labels and a benchmark."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
