import time
from unittest.mock import Mock

import pytest

from tastegrid.runtime.limits import is_broadcast_by_spark
from tastegrid.runtime.scratch import (
    CHECKPOINT_DIR,
    materialize,
    materialize_result,
    scratch_scope,
    get_shared_folder,
)
from tastegrid.runtime.threads import run_concurrently


def session_stub(master, checkpoint_dir):
    stub = Mock()
    stub.conf = {CHECKPOINT_DIR: checkpoint_dir}
    stub.sparkContext.master = master
    stub.sparkContext.getCheckpointDir.return_value = None
    return stub


def test_scratch_space_uses_configured_checkpoint_dir():
    assert get_shared_folder(session_stub("yarn", "hdfs:///shared")) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(session_stub(master, None))


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark) as retain:
        (inner_df,) = run_concurrently(spark, [lambda: materialize(spark.range(5))])
        retained_df = retain(materialize, inner_df)
    assert (outer_df.count(), retained_df.count()) == (3, 5)
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        inner_df.count()


@pytest.mark.parametrize(
    ("rows", "fits"), [(1_000, True), (10**9, False), (2**62, False)]
)
def test_broadcast_check_handles_size_estimates_beyond_64_bits(spark, rows, fits):
    assert is_broadcast_by_spark(spark.range(rows)) == fits


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(
        spark, [spark.range(size).count for size in range(9)]
    ) == list(range(9))
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_materialize_result_cleans_up_shuffles(spark):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()

    def get_shuffle_ids():
        return set(tracker.shuffleStatuses().keys().mkString(" ").split())

    def build_result():
        return (
            materialize(spark.range(100).repartition(3)).selectExpr("id % 7").distinct()
        )

    initial_shuffle_ids = get_shuffle_ids()
    result = materialize_result(spark, build_result)
    deadline = time.monotonic() + 10
    while get_shuffle_ids() - initial_shuffle_ids and time.monotonic() < deadline:
        time.sleep(0.05)
    assert get_shuffle_ids() <= initial_shuffle_ids
    assert result.count() == 7
