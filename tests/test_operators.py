from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tastegrid.functions.numbers import floor_power_of_ten
from tastegrid.functions.vectors import dot
from tastegrid.operators.factors import directions
from tastegrid.operators.lookups import look_up
from tastegrid.operators.numbering import number_rows
from tastegrid.operators.plays import get_latest_updates, rebase_ids
from tastegrid.operators.splits import assign_folds
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.sources.store import Store
from tastegrid.sources.stored_matrix import StoredMatrix
from tastegrid.sources.tables import SCHEMAS
from tests.support.compare import assert_rows, collect_rows

NO_AQE_OR_AUTO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_matches_join_and_avoids_skew_on_hot_and_null_keys(
    spark, configured, how
):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = spark.range(30_000).selectExpr("id", key_expr)
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    with configured(NO_AQE_OR_AUTO_BROADCAST_CONF):
        joined_df = look_up(skewed_df, lookup_df, "key", how)
        assert_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))
        partition_sizes = Counter(
            collect_rows(joined_df.select(F.spark_partition_id()))
        )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_row_numbers_are_consecutive_across_partitions(spark, configured):
    df = spark.range(5_000).selectExpr("id * 7919 % 5003 AS value")
    with configured(NO_AQE_OR_AUTO_BROADCAST_CONF):
        numbered_df = number_rows(df, [F.desc("value")], "number", first=1)
        assert numbered_df.rdd.getNumPartitions() > 1
        actual = collect_rows(numbered_df)
    sorted_values = sorted((value for (value,) in collect_rows(df)), reverse=True)
    assert actual == list(zip(sorted_values, range(1, 5_001)))


@pytest.mark.parametrize("sizes", [[0, 50_000], [50_000, 0], [1, 0, 39_998, 10_000, 1]])
def test_assign_folds_produces_exact_sizes(spark, sizes):
    cells = spark.range(50_000).selectExpr(
        "id DIV 100 AS user_id", "id % 100 AS song_id"
    )
    counts = dict(assign_folds(cells, sizes).groupBy("fold").count().collect())
    assert counts == {fold: size for fold, size in enumerate(sizes, 1) if size}


@pytest.mark.parametrize("width", [1, 40, 128, 300])
def test_dot_product_supports_any_width(spark, width):
    vector = [float(i + 1) for i in range(width)]
    rows = [
        (1, vector, [2.0] * width),
        (2, None, vector),
        (3, vector, None),
        (4, [0.0] * width, vector),
    ]
    vectors = create_small_dataframe(
        spark, rows, "id int, x array<double>, y array<double>"
    )
    expected = [(1, 2 * sum(vector)), (2, 0.0), (3, 0.0), (4, 0.0)]
    assert_rows(vectors.select("id", dot("x", "y", width)), expected)


def test_vector_normalization_handles_extreme_magnitudes(spark):
    rows = [(1, [3e-200, 4e-200]), (2, [-3e200, 4e200]), (3, [0.0, -0.0])]
    vectors = create_small_dataframe(spark, rows, "id bigint, factors array<double>")
    assert_rows(directions(vectors, 2), [(1, [0.6, 0.8]), (2, [-0.6, 0.8])])


def test_bucket_boundaries_are_exact_powers_of_ten(spark):
    buckets = {
        None: 0,
        0: 0,
        1: 1,
        9: 1,
        10: 10,
        999: 100,
        1_000: 1_000,
        10**18 - 1: 10**17,
    }
    counts = create_small_dataframe(spark, zip(buckets), "n bigint")
    assert_rows(counts.select("n", floor_power_of_ten(counts.n)), buckets.items())


def test_rebase_ids_rejects_ids_below_first_id(spark):
    cells = create_small_dataframe(spark, [(1, 0)], "user_id bigint, song_id bigint")
    assert_rows(rebase_ids(cells, first_id=0), [(1, 0, 1, 0)])
    with pytest.raises(PySparkException, match="song_id 0 lies below 1"):
        rebase_ids(cells).collect()


def test_running_total_keeps_precision_when_large_count_is_replaced(spark):
    listeners = spark.range(2).toDF("user_id")
    songs = spark.range(2).toDF("song_id")
    matrix = StoredMatrix(Store(spark, None), listeners, songs)
    matrix.open(
        create_small_dataframe(
            spark, [(1, 0, 0, 1e30), (2, 0, 1, 2.0)], SCHEMAS["play_counts"]
        )
    )
    update = create_small_dataframe(
        spark, [(1, 0, 0, 3.0, None, None)], SCHEMAS["play_updates"]
    )
    matrix.merge(get_latest_updates(update))
    assert (matrix.stats.cells, matrix.stats.total_count) == (2, 5.0)
