from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from spreadhouse.operators.series import MIN_SLICE_ROWS_SETTING
from spreadhouse.session import get_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import settings

# Force small inputs through the large-input code paths, in a non-UTC session time zone.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_SLICE_ROWS_SETTING: "5",
    "spark.sql.session.timeZone": "America/St_Johns",
}

# Spark config overrides for the sample, edge-case and empty datasets.
DATASET_CONFS = {"sample": {}, "odd": CLUSTER_LIKE_CONF, "empty": {}}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(params=["small-input plans", "large-input plans"])
def both_plan_sizes(request):
    if request.param == "large-input plans":
        request.getfixturevalue("cluster_like")


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=DATASET_CONFS)
def data_dir(request, spark):
    with settings(spark, DATASET_CONFS[request.param]):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module", params=DATASET_CONFS)
def plan_runs(request, spark):
    """Yield the dataset directory and a future for each ``plan`` used by the module's tests.

    Job start-up dominates the runtime on small tables, so plans run concurrently.
    """
    dataset_dir = request.getfixturevalue(f"{request.param}_dir")
    tests = (test for test in request.session.items if test.module is request.module)
    cases = (test.callspec.params for test in tests)
    plans = [case["plan"] for case in cases if case["plan_runs"] == request.param]
    with settings(spark, DATASET_CONFS[request.param]), ThreadPoolExecutor(4) as pool:
        yield dataset_dir, {
            plan: pool.submit(plan, spark, dataset_dir) for plan in plans
        }
        pool.shutdown(cancel_futures=True)
