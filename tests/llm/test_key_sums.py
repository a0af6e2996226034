import numpy as np
import pytest

from tastegrid.llm import key_sums, language_model
from tastegrid.llm.texts import hash_buckets, sort_hashes
from tastegrid.runtime import scratch
from tastegrid.runtime.limits import BROADCAST_BYTES
from tests.llm.corpus import documents
from tests.support.compare import assert_rows
from tests.support.settings import NO_BROADCAST_CONF
from tests.test_shuffle_volume import shuffled_columns

BOUNDARY_KEYS = [0, -1, 2**63 - 1, -(2**63)]


def make_packed_keys_df(spark, key_lists):
    rows = [
        (row_id, np.array(keys, np.int64).tobytes())
        for row_id, keys in enumerate(key_lists)
    ]
    return spark.createDataFrame(rows, "row bigint, keys binary")


def test_sums_values_across_shards_with_hot_key(spark, monkeypatch):
    monkeypatch.setattr(key_sums, "_KEYS_PER_SHARD", 100)
    values = {key: 0.5 + i for i, key in enumerate([*BOUNDARY_KEYS, *range(1, 60)])}
    key_lists = [
        [],
        [999],
        BOUNDARY_KEYS,
        *([7] * 30 + list(range(-n, n, 3)) for n in range(70)),
    ]
    lookup_df = spark.createDataFrame(list(values.items()), "key bigint, value double")
    expected = [
        (i, sum(values.get(key, 0.0) for key in keys))
        for i, keys in enumerate(key_lists)
    ]
    assert_rows(
        key_sums.sum_values(make_packed_keys_df(spark, key_lists), lookup_df),
        expected[1:],
    )


def test_hot_key_shard_gets_more_tasks(spark):
    keys_df = make_packed_keys_df(spark, [[2] * 9 + [row_id] for row_id in range(80)])
    assert key_sums._tasks_per_shard(keys_df, 8).tolist() == [1, 1, 5, 1, 1, 1, 1, 1]


def test_scoring_does_not_shuffle_one_row_per_rare_ngram(
    spark, configured, monkeypatch
):
    docs_df = documents(spark, [(1, "a b c " * 50)])
    shuffles = []
    materialize = scratch.materialize
    model = language_model.fit_language_model(
        docs_df, language_model.TreeConfig(depth=1)
    )

    def materialize_spy(df):
        shuffles.extend(shuffled_columns(df))
        return materialize(df)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    with configured(NO_BROADCAST_CONF):
        scores = language_model.score_documents(docs_df, model).first()
    assert scores.score > scores.base_score
    assert shuffles and not any({"row", "key"} <= columns for columns in shuffles)


def test_frequent_entries_nearly_fill_broadcast_budget(spark, configured):
    entries_df = spark.range(128, 256).toDF("count")
    with configured({BROADCAST_BYTES: str(100 * 128)}):
        assert (
            90
            <= entries_df.where(language_model._fits_broadcast(entries_df)).count()
            <= 100
        )


@pytest.mark.parametrize(
    "listed", [[], BOUNDARY_KEYS, [5, 3, 5, 4, -2, -3, *BOUNDARY_KEYS]]
)
def test_hash_sorting_and_bucketing_are_exact(listed):
    hashes = np.array(listed, np.int64)
    order, sorted_hashes = sort_hashes(hashes)
    assert hashes[order].tolist() == sorted_hashes.tolist() == sorted(listed)
    assert hash_buckets(hashes, 51).tolist() == [value % 51 for value in listed]
