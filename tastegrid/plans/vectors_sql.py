"""DuckDB reference queries for the jobs that apply stored vectors."""

from tastegrid.plans.inputs_sql import HISTORY, SCORE, WITH_VECTORS

GRAM_MATRICES = """
WITH vectors AS (
    SELECT 'user' AS side, play_factors FROM user_vectors
    UNION ALL SELECT 'song', play_factors FROM song_vectors
),
entries AS (SELECT * FROM (VALUES ('user'), ('song')) s(side), range(40) a(i), range(40) b(j))
SELECT side, i::INT AS i, j::INT AS j,
       coalesce(sum(play_factors[i + 1] * play_factors[j + 1]), 0) AS product_sum
FROM entries LEFT JOIN vectors USING (side) GROUP BY side, i, j
"""

PROFILES = f"""
WITH {HISTORY},
terms AS (
    SELECT 'user' AS side, user_id AS id, play_count, s.play_factors FROM history {WITH_VECTORS}
    UNION ALL SELECT 'song', song_id, play_count, u.play_factors FROM history {WITH_VECTORS}
),
entries AS (
    SELECT side, id, i, sum(play_count) AS total_count,
           sum(play_count * coalesce(play_factors[i + 1], 0)) AS entry
    FROM terms, range(40) positions(i) GROUP BY side, id, i
)
SELECT side, id, any_value(total_count) AS total_count, list(entry ORDER BY i) AS profile
FROM entries GROUP BY side, id
"""

SCORED_UPDATES = f"""
SELECT update_id, user_id, song_id, {SCORE} AS score,
       u.play_factors IS NOT NULL AND s.play_factors IS NOT NULL AS has_vectors
FROM (SELECT DISTINCT update_id, user_id, song_id FROM play_updates) {WITH_VECTORS}
"""
