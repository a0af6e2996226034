import pytest

from tastegrid.plans.training import implicit_retrain
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.sources.store import Store
from tests.support import dense
from tests.support.compare import assert_rows
from tests.support.crashes import Crash, crash_at_commit


@pytest.mark.unbroadcast
def test_retraining_evaluates_initial_model_and_each_iteration(spark, data, output):
    updates_path = f"{data.folder}/play_updates.parquet"
    history = implicit_retrain(
        spark, data.folder, output, validation=updates_path, iterations=1
    )
    expected, x, y = dense.retrain(data, data.x, data.y, data.feed, iterations=1)
    assert_rows(history, expected)
    store = Store(spark, output)
    assert_rows(store.read("users"), zip(data.users, x))
    assert_rows(store.read("songs"), zip(data.songs, y))
    assert store.read("history").count() == len(expected)


def test_custom_rank_model_resumes_after_crash_and_warm_starts_next_run(
    spark, quirky, output
):
    def to_df(ids, vectors):
        return create_small_dataframe(
            spark, zip(ids, vectors), "id bigint, factors array<double>"
        )

    def run(initial_model_path, output_path):
        return implicit_retrain(
            spark, quirky.folder, output_path, initial_model_path, iterations=1
        )

    x, y = quirky.x[:, :3], quirky.y[:, :3]
    initial = Store(spark, None).put(
        users=to_df(quirky.users, x), songs=to_df(quirky.songs, y)
    )
    initial.commit()
    with crash_at_commit(3), pytest.raises(Crash):
        run(initial.location, output)
    expected, x, y = dense.retrain(quirky, x, y, later={}, iterations=1)
    assert_rows(run(initial.location, output), expected)
    assert_rows(
        run(output, None), dense.retrain(quirky, x, y, later={}, iterations=1)[0]
    )
