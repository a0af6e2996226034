"""DuckDB reference queries for the play-matrix jobs."""

from tastegrid.plans.ingest_sql import PLAY_FIELDS
from tastegrid.plans.inputs_sql import HISTORY, MERGED, PAIR_COUNT

MATRIX_STATS = f"""
WITH {HISTORY}
SELECT (SELECT count(*) FROM listeners) AS listeners, (SELECT count(*) FROM songs) AS songs,
       {PAIR_COUNT} AS pairs, count(*) AS cells, {PAIR_COUNT} - count(*) AS empty_pairs,
       coalesce(sum(play_count), 0) AS total_count, (SELECT alpha FROM balance) AS alpha
FROM history
"""

WEIGHTED_CELLS = f"WITH {HISTORY} SELECT *, 1 + weight AS confidence FROM weighted"

POSITIONAL_CELLS = f"""
WITH {PLAY_FIELDS},
shape AS (
    SELECT (SELECT max(user_id) FROM listeners) AS height, (SELECT max(song_id) FROM songs) AS width
),
cells AS (
    SELECT u - 1 AS user_index, s - 1 AS song_index, arg_max(c, line_id) AS play_count
    FROM typed, shape
    WHERE len(fields) = 3 AND isfinite(c) AND c > 0
      AND u BETWEEN 1 AND height AND s BETWEEN 1 AND width
    GROUP BY u, s
),
balance AS (
    SELECT ((SELECT height::HUGEINT * width FROM shape) - count(*)) / sum(play_count) AS alpha
    FROM cells
)
SELECT cells.*, play_count * alpha AS weight, 1::DOUBLE AS preference, 1 + weight AS confidence
FROM cells, balance
"""

MERGED_CELLS = f"""
WITH {MERGED}
SELECT user_id, song_id, play_count,
       play_count * (SELECT ({PAIR_COUNT} - count(*)) / sum(play_count) FROM merged) AS weight,
       old_count,
       CASE WHEN old_count IS NULL THEN 'inserted'
            WHEN old_count = play_count THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM merged
"""

NUMBERED_CELLS = f"""
WITH {HISTORY},
user_map AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_index FROM listeners),
song_map AS (SELECT song_id, row_number() OVER (ORDER BY song_id) - 1 AS song_index FROM songs)
SELECT user_id, song_id, user_index, song_index, play_count,
       row_number() OVER (ORDER BY user_index, song_index) AS line_number
FROM history JOIN user_map USING (user_id) JOIN song_map USING (song_id)
"""
