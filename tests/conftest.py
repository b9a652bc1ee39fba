import os
from pathlib import Path

import pytest

from milepost.operators import joins
from milepost.session import build_session
from tests import awkward_tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.ui.showConsoleProgress": "false",
    # Results must not depend on the time zone, so the tests use one with an unusual UTC offset.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session(
        "milepost-tests", "local[4]", TEST_SETTINGS | warehouse_conf
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def traffic_dir() -> str:
    """Return the directory containing two days of realistic traffic data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables covering ties, boundaries, nulls, duplicates and extreme values."""
    return awkward_tables.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.make_tables(seed=1)
    )


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test twice: with broadcast joins, and with the salted joins used for lookups too large to broadcast."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    return request.param
