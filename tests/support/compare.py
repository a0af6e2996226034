"""Helpers for comparing DataFrames with expected rows and matrices."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support.dense import Cells, Dataset


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-8
) -> None:
    """Assert that rows match in any order. Floats use a tolerance and come last in the sort key."""

    def sort_key(row: Sequence) -> tuple:
        exact = [
            str(value)
            for value in row
            if not isinstance(value, float | list | np.ndarray)
        ]
        return exact, [value for value in row if isinstance(value, float)]

    actual = sorted(collect_rows(df), key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {tuple(expected_row)}"


def assert_matches_sql(df: DataFrame, data: Dataset, query: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    expected = data.sql(query)
    schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        df.schema.simpleString() == schema
    ), f"{df.schema.simpleString()} is not {schema}"
    assert_rows(df, zip(*(column.to_pylist() for column in expected.columns)))


def collect_factor_matrix(factors: DataFrame, ids: list[int], width: int) -> np.ndarray:
    """Collect a factor table into a matrix, asserting exactly one row for each of ``ids``."""
    rows = sorted(collect_rows(factors.select("id", "factors")))
    assert [identifier for identifier, _ in rows] == ids, "wrong ids"
    return np.array([vector for _, vector in rows]).reshape(len(ids), width)


def collect_user_song_factors(
    factors: DataFrame, users: list[int], songs: list[int], width: int
) -> tuple[np.ndarray, np.ndarray]:
    return (
        collect_factor_matrix(factors.where("side = 'user'"), users, width),
        collect_factor_matrix(factors.where("side = 'song'"), songs, width),
    )


def stack_factor_rows(
    users: list[int], x: np.ndarray, songs: list[int], y: np.ndarray
) -> list[tuple]:
    return [
        *(("user", *row) for row in zip(users, x)),
        *(("song", *row) for row in zip(songs, y)),
    ]


def cells_of(df: DataFrame, value_col: str) -> Cells:
    rows = collect_rows(df.select("user_id", "song_id", value_col))
    cells = {(user, song): value for user, song, value in rows}
    assert len(cells) == len(rows), "a pair occurs twice"
    return cells


def collect_ranked_lists(df: DataFrame) -> dict[int, list[tuple]]:
    """Group ``query_id, rank, ...`` rows by query id, listing the other columns in rank order."""
    ranked_lists = defaultdict(list)
    for query_id, rank, *values in sorted(collect_rows(df)):
        ranked_lists[query_id].append(tuple(values))
        assert rank == len(
            ranked_lists[query_id]
        ), f"the places of {query_id} have a gap"
    return dict(ranked_lists)


def assert_approx_top_k(
    df: DataFrame,
    query_ids: list[int],
    candidate_ids: list[int],
    scores: Iterable[np.ndarray],
) -> None:
    """Assert complete, sorted top-10 lists with correct scores and at least 90% overall recall.

    ``scores`` has one row per query id, with NaN for excluded pairs.
    """
    ranked_lists = collect_ranked_lists(df)
    candidate_ids = np.array(candidate_ids, dtype=np.int64)
    hits = []
    for query_id, row in zip(query_ids, scores, strict=True):
        entries = ranked_lists.pop(query_id, [])
        top_scores = np.sort(row[~np.isnan(row)])[-10:]
        assert (
            len(dict(entries)) == len(entries) == len(top_scores)
        ), f"the list of {query_id} is not full"
        assert entries == sorted(
            entries, key=lambda entry: (-entry[1], entry[0])
        ), "out of order"
        for candidate_id, score in entries:
            assert (
                abs(score - row[candidate_ids.searchsorted(candidate_id)]) < 1e-10
            ), "wrong score"
            hits.append(score >= top_scores[0] - 1e-9)
    assert not ranked_lists, "lists for unexpected owners"
    assert sum(hits) >= 0.9 * len(hits), f"only {np.mean(hits):.0%} are among the best"


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual is None or expected is None:
        return actual is expected
    if isinstance(actual, list):
        error = math.dist(actual, expected)
        return error <= tolerance * math.hypot(*expected) + 1e-13
    if isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-11)
    return actual == expected
