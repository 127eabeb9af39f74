import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
# Python workers (pandas functions) import the package from the same place.
os.environ["PYTHONPATH"] = os.pathsep.join([str(ROOT), os.environ.get("PYTHONPATH", "")])
sys.path.insert(0, str(ROOT))


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{name}"


@pytest.fixture(scope="session")
def spark():
    from stockroom.session import build_session

    s = build_session("local[4]", "stockroom-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
