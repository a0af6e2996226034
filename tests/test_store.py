import os

import pytest

from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.sources.store import Store
from tests.support.compare import assert_rows


@pytest.fixture
def table(spark):
    return lambda *rows: create_small_dataframe(
        spark, rows, "id bigint, value string"
    ).coalesce(1)


def test_readers_see_writes_only_after_commit(spark, output, table):
    store = (
        Store(spark, output)
        .put(a=table((1, "old")), b=table((1, "old")))
        .commit(note="first")
    )
    store.put(a=table((1, "new")))
    assert_rows(store.read("a"), [(1, "new")])
    assert_rows(Store(spark, output).read("a"), [(1, "old")])

    store.commit(extra=0.1)
    latest = Store(spark, output)
    assert (latest.version, latest.facts) == (2, {"note": "first", "extra": 0.1})
    assert_rows(latest.read("a").union(latest.read("b")), [(1, "new"), (1, "old")])
    assert_rows(Store(spark, output, version=1).read("a"), [(1, "old")])


def test_concurrent_writers_cannot_commit_same_version(spark, output):
    first = Store(spark, output)
    second = Store(spark, output)
    first.commit(writer=1)
    with pytest.raises(FileExistsError):
        second.commit(writer=2)
    assert Store(spark, output).facts == {"writer": 1}


def test_repeated_upserts_and_appends_are_compacted_without_data_loss(
    spark, output, table
):
    expected_by_id, expected_log = {}, []
    for version in range(1, 20):
        rows = [(version % 5, f"v{version}"), (100 + version, None)]
        store = Store(spark, output).upsert("keyed", table(*rows), ["id"])
        assert store.append("log", table(*rows)).commit().version == version
        expected_by_id.update(rows)
        expected_log += rows
    assert_rows(store.read("keyed"), expected_by_id.items())
    matched_df = store.read("keyed", matching=spark.range(1, 103, 50))
    assert_rows(matched_df, [(1, expected_by_id[1]), (101, None)])
    assert_rows(store.read("log"), expected_log)
    assert len({os.path.dirname(path) for path in store.read("log").inputFiles()}) == 5
    assert not any("/v000001-" in path for path in store.read("keyed").inputFiles())


def test_upserts_and_compaction_preserve_partitioning(spark, output, table):
    store = Store(spark, output).put_keyed("keyed", table(), ["id"], partitions=3)
    for i in range(9):
        store.upsert("keyed", table((i % 4, f"v{i}")), ["id"])
    assert_rows(store.read("keyed", matching=spark.range(2)), [(0, "v8"), (1, "v5")])
    assert_rows(store.read("keyed", matching=spark.range(0)), [])
    assert any("partition=" in path for path in store.read("keyed").inputFiles())
