"""DuckDB reference queries for the exact similarity jobs."""

from tastegrid.plans.inputs_sql import HISTORY, IS_NONZERO

NEAREST_SONGS_BY_VECTOR = f"""
WITH vectors AS (
    SELECT song_id, play_factors AS y, sqrt(list_dot_product(play_factors, play_factors)) AS length
    FROM song_vectors WHERE {IS_NONZERO}
),
cosines AS (
    SELECT a.song_id, b.song_id AS other_song_id,
           list_dot_product(a.y, b.y) / (a.length * b.length) AS cosine
    FROM vectors a JOIN vectors b ON a.song_id <> b.song_id
)
SELECT song_id,
       row_number() OVER (PARTITION BY song_id ORDER BY cosine DESC, other_song_id)::INT AS place,
       other_song_id, cosine
FROM cosines QUALIFY place <= 10
"""

NEAREST_SONGS_BY_LISTENERS = f"""
WITH {HISTORY},
columns AS (
    SELECT *, sqrt(sum(play_count * play_count) OVER (PARTITION BY song_id)) AS length FROM history
),
cosines AS (
    SELECT a.song_id, b.song_id AS other_song_id, count(*) AS shared_listeners,
           sum(a.play_count * b.play_count) / any_value(a.length * b.length) AS cosine
    FROM columns a JOIN columns b ON a.user_id = b.user_id AND a.song_id <> b.song_id
    GROUP BY a.song_id, b.song_id
)
SELECT song_id, row_number() OVER (
           PARTITION BY song_id ORDER BY round(cosine, 9) DESC, other_song_id
       )::INT AS place,
       other_song_id, shared_listeners, cosine
FROM cosines QUALIFY place <= 10
"""
