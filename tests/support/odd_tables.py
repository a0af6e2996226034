"""Small tables of edge-case rows. All data, including the malformed lines, is synthetic."""

import math
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tastegrid.sources.tables import FEATURES, PLAY_RANK, RATING_RANK, SCHEMAS

MAX_ID = 2**63 - 1

_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

_USERS = [-7, 0, *range(3, 290, 3), 2**40, MAX_ID]
_SONGS = [-1, *range(2, 122, 2), 2**33, MAX_ID]
_HIT = 10
_OMNIVORE = 9
_CLOSED_ACCOUNT = 1_000
_UNKNOWN_SONG = 1_001
_INVALID_COUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.0]

_EDGE_CASE_PLAY_LINES = [
    "",
    " \t \r",
    "user\tsong\tcount",
    " +003 \t 0004\t1.5E+1\r",
    "\t3\t6\t.5\t",
    "3\t8\t2.",
    "-7\t-1\t1",
    f"{MAX_ID}\t{MAX_ID}\t4",
    f"{MAX_ID + 1}\t2\t1",
    "0" * 40 + "6\t2\t1",
    "3\t2",
    "3\t\t2",
    "3\t2\t1\t1",
    "3 2 1",
    "3,2,1",
    '"3"\t2\t1',
    "3.0\t2\t1",
    "٣\t2\t1",
    "3\t2\t1\u0085",
    "3\t2\t\x0c1",
    "3\t2\t1d",
    "3\t2\t0x10",
    "3\t2\t1e",
    "3\t2\t.",
    "3\t2\t1e999",
    "3\t2\t1e-999",
    "3\t2\tinf",
    "3\t2\t-nan",
    "3\t2\tnAn",
    "3\t2\t-0",
    "1000\t2\tNaN",
    "3\t1001\t1",
    "3\t2\t1" * 2_000,
]


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table to ``folder``; tables missing from ``rows_by_table`` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def copy_tables(
    source: str, folder: Path, **transforms: Callable[[list[tuple]], list[tuple]]
) -> str:
    """Write transformed copies of the named ``source`` tables to ``folder`` and symlink the rest."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        source_path = Path(source, f"{name}.parquet")
        target_path = folder / f"{name}.parquet"
        if name in transforms:
            rows = list(zip(*pq.read_table(source_path).to_pydict().values()))
            pq.write_table(to_arrow(name, transforms[name](rows)), target_path)
        else:
            target_path.symlink_to(source_path)
    return str(folder)


def to_arrow(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema([(column, _TYPES[data_type]) for column, data_type in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def odd_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate extreme ids, skew (one song has a third of the rows), duplicates, ties, nulls, NaN and infinity."""
    rng = np.random.default_rng(seed)
    plays = [
        f"{user}\t{song}\t{count}"
        for user, song, count in _make_play_records(rng, 1_200)
    ]
    tables = {
        "listeners": [(user, None) for user in _USERS],
        "songs": [(song, [None, "", " Étude "][song % 3]) for song in _SONGS],
        "play_counts": _add_row_ids(
            _make_play_records(rng, 1_200) + _make_heavy_user_plays()
        ),
        "play_updates": _make_updates(rng),
        "play_lines": _make_line_rows(plays + _EDGE_CASE_PLAY_LINES, ".tsv"),
        "ratings": _make_ratings(rng),
        "user_vectors": _vectors(rng, [*_USERS, _CLOSED_ACCOUNT]),
        "song_vectors": _vectors(rng, [*_SONGS, _UNKNOWN_SONG]),
        "point_lines": _make_line_rows(_make_point_lines(rng), ".csv"),
        "labeled_points": _add_row_ids(_make_points(rng)),
        "linear_models": _make_models(rng),
    }
    return {
        name: [rows[i] for i in rng.permutation(len(rows))]
        for name, rows in tables.items()
    }


def unusable_rows() -> dict[str, list[tuple]]:
    """Return the listeners, songs and models of ``odd_rows`` with no valid plays, ratings or points."""
    now = datetime(2024, 3, 1)
    return odd_rows() | {
        "play_counts": _add_row_ids([(3, 2, count) for count in _INVALID_COUNTS]),
        "play_updates": [(1, 3, 2, math.nan, now, now), (2, None, 2, 1.0, None, now)],
        "play_lines": _make_line_rows(["", "3\t2\t0", "oops"], ".tsv"),
        "ratings": [(1, 3, 2, math.nan), (2, None, 2, 1.0)],
        "point_lines": _make_line_rows(["", "1,2"], ".csv"),
        "labeled_points": [(1, 2, 1.0, None), (2, 2, math.inf, [0.0] * FEATURES)],
    }


def _pick(rng: np.random.Generator, values: list):
    return values[rng.integers(len(values))]


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(7 * index - 50, *row) for index, row in enumerate(rows)]


def _make_line_rows(lines: list[str], suffix: str) -> list[tuple]:
    file_names = [f"a{suffix}", f"A{suffix}", f"a{suffix} "]
    return _add_row_ids(
        [(file_names[3 * i // len(lines)], line) for i, line in enumerate(lines)]
    )


def _make_play_records(
    rng: np.random.Generator, num_records: int, spare: int = 4
) -> list[tuple]:
    """Generate random play records, leaving ``spare`` users and songs without plays."""
    users = [*_USERS[:20], *_USERS[20 + spare :], _CLOSED_ACCOUNT, None]
    songs = [*_SONGS[:20], *_SONGS[20 + spare :], _UNKNOWN_SONG, None]
    counts = [1.0] * 40 + [2.0, 3.0, 7.0, 0.25] * 8 + [400.0, *_INVALID_COUNTS]
    return [
        (_pick(rng, users), _pick(rng, songs) if i % 3 else _HIT, _pick(rng, counts))
        for i in range(num_records)
    ]


def _make_heavy_user_plays() -> list[tuple]:
    return [(_OMNIVORE, song, 2.0) for song in [*_SONGS[:20], *_SONGS[24:]]]


def _make_updates(rng: np.random.Generator) -> list[tuple]:
    start = datetime(2024, 3, 9, 22)
    event_times = [
        None,
        *(start + timedelta(hours=hours) for hours in (0, 1.999, 2, 4.5, 60)),
    ]
    rows = _add_row_ids(
        [
            (*record, _pick(rng, event_times), start + timedelta(minutes=9 * i))
            for i, record in enumerate(_make_play_records(rng, 700, spare=1))
        ]
    )
    return rows + rows[::9] + rows[:1] * 20


def _make_ratings(rng: np.random.Generator) -> list[tuple]:
    users = [*_USERS[:30], _CLOSED_ACCOUNT, MAX_ID]
    songs = [*_SONGS[:24], _UNKNOWN_SONG]
    true_ratings = rng.random((len(users), 6)) @ rng.random((6, len(songs)))
    rows = [
        (user, song, round(true_ratings[i, j] + rng.normal(0, 0.2), 2))
        for _ in range(2)
        for i, user in enumerate(users)
        for j, song in enumerate(songs)
        if rng.random() < 0.75
    ]
    invalid_rows = [
        (None, 2, 1.0),
        (3, None, 1.0),
        (3, 2, None),
        (3, 4, math.nan),
        (3, 6, math.inf),
    ]
    return _add_row_ids(
        [
            *rows,
            *invalid_rows,
            (6, 2, 0.0),
            (6, 4, -1.0),
            (150, 2, 0.0),
            (153, 2, math.nan),
        ]
    )


def _vectors(rng: np.random.Generator, ids: list[int]) -> list[tuple]:
    """Generate factor rows with some missing ids, some zero vectors and a shared vector for every fourth id."""
    shared_factors = rng.normal(0, 0.15, PLAY_RANK).tolist()
    rows = []
    for index, identifier in enumerate(ids):
        play_factors = (
            shared_factors
            if index % 4 == 1
            else rng.normal(0, 0.15, PLAY_RANK).tolist()
        )
        rating_factors = rng.random(RATING_RANK).tolist() if index % 7 != 3 else None
        if index % 17 != 5:
            rows.append(
                (
                    identifier,
                    [0.0] * PLAY_RANK if index % 13 == 6 else play_factors,
                    rating_factors,
                )
            )
    return rows


def _make_valid_points(
    rng: np.random.Generator, num_points: int
) -> list[tuple[float, list]]:
    """Generate points with no unique best fit: feature 5 is always null and feature 7 duplicates feature 6."""
    features = rng.normal(0, 0.8, (num_points, FEATURES)).round(3)
    features[rng.random(features.shape) >= 0.5] = 0.0
    features[:, 5], features[:, 7] = 0.0, features[:, 6]
    labels = features @ rng.normal(0, 0.4, FEATURES) + rng.normal(0, 0.6, num_points)
    return [
        (y, [x or None for x in row])
        for y, row in zip(labels.tolist(), features.tolist())
    ]


def _make_points(rng: np.random.Generator) -> list[tuple]:
    rows = [
        (_pick(rng, [*_SONGS, None]) if i % 3 else _HIT, *point)
        for i, point in enumerate(_make_valid_points(rng, 1_200))
    ]
    ones = [1.0] * FEATURES
    return [
        *rows,
        *rows[:5],
        (777, 2.0, [0.1] * FEATURES),
        (778, None, [None] * FEATURES),
        (2, 1.0, None),
        (2, 1.0, []),
        (2, 1.0, ones[1:]),
        (2, 1.0, ones * 100),
        (2, math.nan, ones),
        (2, 1.0, [math.nan, *ones[1:]]),
        (779, 1.0, [None, -math.inf, *ones[2:]]),
    ]


def _make_point_lines(rng: np.random.Generator) -> list[str]:
    lines = [
        ",".join("" if value is None else str(value) for value in [*features, label])
        for label, features in _make_valid_points(rng, 300)
    ]
    value_cases = [
        " +1e-1\t",
        "1.\r",
        ".5",
        "NaN",
        "Infinity",
        "1e400",
        '"1"',
        "−1",
        "1f",
        "1 2",
    ]
    commas = "," * FEATURES
    field_count_cases = [
        "",
        " \r",
        "1",
        ",",
        commas,
        commas[1:],
        commas + ",",
        "1," * 3_000,
    ]
    return [
        *lines,
        lines[0],
        *(commas + field for field in value_cases),
        *field_count_cases,
    ]


def _make_models(rng: np.random.Generator) -> list[tuple]:
    weights_a, weights_b = rng.normal(0, 0.3, (2, FEATURES)).tolist()
    return [
        (9, weights_a),
        (-2, weights_b),
        (4, [0.0] * FEATURES),
        (1, weights_a),
        (MAX_ID, weights_a),
    ]
