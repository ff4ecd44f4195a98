import os
from pathlib import Path

import pytest

from stockweave.session import build_session
from stockweave.sources.store import TableStore
from tests.tangled import write_snapshot

DEFAULT_SNAPSHOTS = "sf0.01,tangled-1"


def pytest_generate_tests(metafunc):
    """Parametrize end-to-end query tests over the snapshots in TEST_SNAPSHOTS.

    Each name is a folder under TEST_DATA_DIR, ``tangled-<seed>`` or ``empty``.
    """
    if "data_dir" in metafunc.fixturenames:
        snapshot_names = os.environ.get("TEST_SNAPSHOTS", DEFAULT_SNAPSHOTS).split(",")
        metafunc.parametrize("data_dir", snapshot_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            # One test simulates far more executor failures than a cluster would normally tolerate.
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the time zone, so use one with DST that is far from the data's.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, spark, tmp_path_factory):
    snapshot_type, _, seed = request.param.partition("-")
    if snapshot_type not in ("tangled", "empty"):
        return str(request.getfixturevalue("data_root") / request.param)
    snapshot_dir = tmp_path_factory.mktemp(snapshot_type)
    write_snapshot(snapshot_dir, int(seed) if seed else None)
    return str(snapshot_dir)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
