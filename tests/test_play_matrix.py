import math
from collections import Counter
from operator import itemgetter
from pathlib import Path

import pytest

from tastegrid.plans import play_matrix, play_matrix_sql
from tastegrid.plans.inputs_sql import IS_VALID
from tastegrid.sources.store import Store
from tastegrid.sources.text import write_lines
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    cells_of,
    collect_rows,
)
from tests.support.crashes import Crash, crash_at_commit
from tests.support.odd_tables import odd_rows, write_tables


def test_stats(spark, data):
    stats = play_matrix.play_matrix_stats(spark, data.folder)
    assert_matches_sql(stats, data, play_matrix_sql.MATRIX_STATS)


def test_build_stores_cells_with_alpha_and_shape(spark, data, output):
    cells = play_matrix.play_matrix_build(spark, data.folder, output)
    assert_matches_sql(cells, data, play_matrix_sql.WEIGHTED_CELLS)
    (expected,) = data.sql(play_matrix_sql.MATRIX_STATS).to_pylist()
    metadata = Store(spark, output).facts
    assert metadata["alpha"] == pytest.approx(expected["alpha"])
    assert metadata["matrix"] == pytest.approx(
        {name: expected[name] for name in metadata["matrix"]}
    )


def test_matrix_from_lines(spark, data):
    cells = play_matrix.play_matrix_from_lines(spark, data.folder)
    assert_matches_sql(cells, data, play_matrix_sql.POSITIONAL_CELLS)


def test_matrix_from_text_file_with_explicit_shape(spark, tmp_path, output):
    input_path = tmp_path / "plays.tsv"
    lines = "1 1 9\n1 1 2\n1 1 0\n1 2 1\n2 2 3\n3 1 1\n3 3 7\n4 1 -2\n5 1 1\n0 1 1\n1 4 1\n1 x 1"
    input_path.write_text(lines.replace(" ", "\t"))
    cells = play_matrix.play_matrix_from_lines(
        spark, "", output, str(input_path), shape=(4, 3)
    )
    assert_rows(
        cells.select("user_index", "song_index", "weight"),
        [(0, 0, 1.0), (0, 1, 0.5), (1, 1, 1.5), (2, 0, 0.5), (2, 2, 3.5)],
    )
    out_of_range_rows = zip(
        [9, 10, 11], ["unknown_id"] * 3, ["5\t1\t1", "0\t1\t1", "1\t4\t1"]
    )
    quarantine = Store(spark, output).read("quarantine").drop("file_name")
    assert_rows(quarantine, [*out_of_range_rows, (12, "malformed", "1\tx\t1")])


@pytest.mark.unbroadcast
def test_upsert(spark, data):
    merged = play_matrix.play_matrix_upsert(spark, data.folder)
    assert_matches_sql(merged, data, play_matrix_sql.MERGED_CELLS)


def test_upsert_recovers_from_crash_and_is_idempotent(spark, quirky, output):
    with crash_at_commit(2), pytest.raises(Crash):
        play_matrix.play_matrix_upsert(spark, quirky.folder, output)
    assert cells_of(Store(spark, output).read("cells"), "play_count") == quirky.heard

    for _ in range(2):
        merged = play_matrix.play_matrix_upsert(spark, quirky.folder, output)
        assert_matches_sql(merged, quirky, play_matrix_sql.MERGED_CELLS)
        assert Store(spark, output).version == 2


def test_export_round_trip(spark, data, configured, output):
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exported = play_matrix.play_matrix_export(spark, data.folder, output)
    assert_matches_sql(exported, data, play_matrix_sql.NUMBERED_CELLS)

    export_dir = Store(spark, output).facts["export"]
    users, songs = (
        {
            index + 1: key
            for key, index in collect_rows(spark.read.parquet(f"{export_dir}/{name}"))
        }
        for name in ("listeners", "songs")
    )
    assert sorted(users.values()) == data.users and sorted(songs.values()) == data.songs
    text = "".join(
        path.read_text() for path in sorted(Path(export_dir, "lines").glob("part-*"))
    )
    fields = (line.split("\t") for line in text.splitlines())
    assert_rows(
        exported.select("line_number", "user_id", "song_id", "play_count"),
        [
            (n, users[int(u)], songs[int(s)], float(c))
            for n, (u, s, c) in enumerate(fields, 1)
        ],
    )


def test_second_export_does_not_overwrite_first(spark, quirky, output):
    for _ in range(2):
        play_matrix.play_matrix_export(spark, quirky.folder, output)
    first, second = (
        Store(spark, output, version).facts["export"] for version in (1, 2)
    )
    assert first < second
    assert_rows(
        spark.read.text(f"{first}/lines"),
        collect_rows(spark.read.text(f"{second}/lines")),
    )


def test_write_lines_preserves_order_with_preferred_locations(spark, output):
    lines = spark.range(0, 4_000, numPartitions=40).selectExpr("string(id)").cache()
    # Cached blocks give partitions a preferred location, as distributed file system blocks do.
    spark.sparkContext.runJob(
        lines.rdd, lambda rows: [len(list(rows))], range(0, 40, 3)
    )
    write_lines(lines, output)
    lines.unpersist()
    text = "".join(path.read_text() for path in sorted(Path(output).glob("part-*")))
    assert text.split() == [str(number) for number in range(4_000)]


def test_holdout_splits_all_cells_uniformly_with_exact_sizes(spark, data, output):
    result = play_matrix.holdout_split(spark, data.folder, output)
    cells_sql = (
        f"SELECT user_id, song_id, weight FROM ({play_matrix_sql.WEIGHTED_CELLS})"
    )
    assert_matches_sql(result.drop("split"), data, cells_sql)

    splits = cells_of(result, "split")
    assert Counter(splits.values())["train"] == len(splits) * 4 // 5
    for name in ("train", "validation"):
        written = cells_of(Store(spark, output).read(name), "weight")
        assert set(written) == {pair for pair, split in splits.items() if split == name}
    weights = cells_of(result, "weight")
    for key_func in (itemgetter(0), itemgetter(1), weights.get):
        held_out = Counter(
            key_func(pair) for pair in splits if splits[pair] == "validation"
        )
        for group, total in Counter(map(key_func, splits)).items():
            assert total < 100 or abs(held_out[group] - total / 5) <= 3 * math.sqrt(
                total
            )


def test_holdout_depends_on_seed_but_not_row_order(spark, quirky, tmp_path):
    def get_splits(folder, seed):
        return cells_of(play_matrix.holdout_split(spark, folder, seed=seed), "split")

    reversed_dir = write_tables(
        tmp_path, {name: rows[::-1] for name, rows in odd_rows().items()}
    )
    assert (
        get_splits(quirky.folder, 1)
        == get_splits(reversed_dir, 1)
        != get_splits(quirky.folder, 2)
    )


def test_approx_reach_is_close_to_distinct_listener_count(spark, data):
    expected = data.sql(f"""
        SELECT song_id, count(*) AS reports, count(DISTINCT user_id) AS reach
        FROM (FROM play_counts UNION ALL BY NAME FROM play_updates) WHERE {IS_VALID}
        GROUP BY song_id ORDER BY song_id
    """).to_pylist()
    actual = sorted(collect_rows(play_matrix.approx_song_reach(spark, data.folder)))
    assert [row[:2] for row in actual] == [
        (row["song_id"], row["reports"]) for row in expected
    ]
    errors = [
        (abs(row[2] - exact["reach"]), exact["reach"])
        for row, exact in zip(actual, expected)
    ]
    assert all(error <= max(0.15 * reach, 5) for error, reach in errors)
    assert (
        sum(error > max(0.05 * reach, 2) for error, reach in errors)
        <= len(errors) / 100
    )
