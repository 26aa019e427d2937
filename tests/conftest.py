import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterflow.operators.skew import BROADCAST_BYTES_SETTING, HOT_ROWS_SETTING
from meterflow.session import SHARED_FOLDER_SETTING, build_session
from meterflow.sources import inputs
from tests.helpers import make_arrow_table, collect_rows, settings
from tests.odd_tables import write_edge_case_tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "2g",
    # Thousands of tiny jobs don't benefit from the optimizing JIT compiler or a concurrent garbage collector.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.ui.showConsoleProgress": "false",
}


def pytest_collection_modifyitems(items):
    for item in items:
        if {"data_root", "odd_dir"} & set(
            item.fixturenames
        ) or item.path.name == "test_queries.py":
            item.add_marker(pytest.mark.slow)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("meterflow-tests", "local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def cluster_like(spark):
    """Force large-scale code paths on small inputs by lowering the skew threshold and disabling broadcast joins."""
    thresholds = {
        HOT_ROWS_SETTING: 40,
        BROADCAST_BYTES_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, thresholds):
        yield


@pytest.fixture(params=["plain", "cluster_like"])
def either_plan(request):
    """Run a test with both the default and the skew-handling query plans."""
    if request.param == "cluster_like":
        request.getfixturevalue("cluster_like")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a folder of small input tables containing edge cases."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, inbox):
    """Provide a function that writes rows to `inbox`, runs a job on all available data, and returns its result."""

    def run_job(job, rows, schema=inputs.READINGS_SCHEMA):
        pq.write_table(
            make_arrow_table(schema, rows),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        job.watch(str(inbox)).awaitTermination()
        return collect_rows(job.result().drop("site_id"))

    return run_job


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "output"), str(tmp_path / "checkpoint")
