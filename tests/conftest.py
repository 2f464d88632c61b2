import os
from pathlib import Path

import pytest

from sendtally.plans.runs import Run
from sendtally.plans.warehouse import Warehouse
from sendtally.session import CHECKPOINT_DIR_KEY, build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone far from UTC exposes expressions that depend on the session time zone.
    options = {
        "spark.sql.session.timeZone": "America/Denver",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "10",
        "spark.ui.retainedStages": "10",
    }
    session = build_session(local_cores=4, options=options)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(root)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def folder(request, data_root, tmp_path_factory) -> str:
    """Return the input folder for the realistic sample data or the synthetic edge-case tables."""
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(warehouse) -> Run:
    return Run(warehouse)
