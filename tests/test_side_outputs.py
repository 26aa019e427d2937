"""Test that a job waits for its concurrent side-output writes and fails if any of them fail."""

from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from meterflow.session import alongside
from meterflow.streaming.daily import WaterTotals
from tests.helpers import WATER_EDGE_CASES, Crash, collect_rows


def _crash(*_):
    raise Crash


def test_background_task_runs_concurrently_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    block_entered = Event()
    observed = []
    sc.setLocalProperty("trial", "inherited")
    with alongside(
        spark,
        lambda: observed.extend([block_entered.wait(60), sc.getLocalProperty("trial")]),
    ):
        sc.setLocalProperty("trial", None)
        block_entered.set()
    assert observed == [True, "inherited"]


def test_waits_for_background_task_when_block_raises(spark):
    counts = []
    with pytest.raises(Crash), alongside(
        spark, lambda: counts.append(spark.range(3).count())
    ):
        _crash()
    assert counts == [3]


def test_failed_side_output_fails_batch_and_is_written_on_retry(
    spark, folders, inbox, deliver
):
    failing_job = WaterTotals(spark, *folders)
    retry_job = WaterTotals(spark, *folders)
    failing_job.rejected.append = _crash
    with pytest.raises(StreamingQueryException, match=Crash.__name__):
        deliver(failing_job, WATER_EDGE_CASES)
    retry_job.watch(str(inbox)).awaitTermination()
    assert collect_rows(retry_job.rejected.read(), "value") == [(128,), (256,)]
    assert [
        litres for _, litres in collect_rows(retry_job.result(), "day", "litres")
    ] == [43, 4, 512, 16]
