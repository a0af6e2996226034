"""DuckDB reference queries for the evaluation jobs."""

from tastegrid.plans.inputs_sql import (
    CANDIDATES,
    FEED,
    HISTORY,
    MODEL_RECOMMENDATIONS,
    SCORE,
    WITH_VECTORS,
)

_NEW_CELLS = f"""
{HISTORY}, {FEED},
later AS (
    SELECT user_id, song_id, play_count * (SELECT alpha FROM balance) AS weight
    FROM feed ANTI JOIN history USING (user_id, song_id)
)
"""

_ERROR = f"(1 + weight) * pow(1 - {SCORE}, 2)"

_ERROR_METRICS = f"""
    count(*) AS cells, coalesce(avg({_ERROR}), 0) AS weighted_error,
    coalesce(avg(1 + weight), 0) AS zero_model_error
"""

WEIGHTED_ERRORS = f"""
WITH {_NEW_CELLS}
SELECT * FROM (
    SELECT 'train' AS split, {_ERROR_METRICS} FROM weighted {WITH_VECTORS}
    UNION ALL SELECT 'validation', {_ERROR_METRICS} FROM later {WITH_VECTORS}
)
WHERE EXISTS (SELECT 1 FROM history)
"""

LOSS_PARTS = f"""
WITH {HISTORY},
u AS (SELECT * FROM user_vectors SEMI JOIN listeners USING (user_id)),
s AS (SELECT * FROM song_vectors SEMI JOIN songs USING (song_id)),
scores AS (SELECT user_id, song_id, {SCORE} AS score FROM u, s),
vectors AS (SELECT play_factors FROM u UNION ALL SELECT play_factors FROM s),
parts AS (
    SELECT
        (SELECT coalesce(sum({_ERROR}), 0) FROM weighted {WITH_VECTORS}) AS cell_loss,
        (SELECT coalesce(sum(score * score), 0)
         FROM scores ANTI JOIN history USING (user_id, song_id)) AS empty_loss,
        (SELECT 0.8 * coalesce(sum(list_dot_product(play_factors, play_factors)), 0)
         FROM vectors) AS penalty
)
SELECT *, cell_loss + empty_loss + penalty AS loss FROM parts
"""

ERRORS_BY_BAND = f"""
WITH {_NEW_CELLS},
user_bands AS (SELECT user_id, pow(10, floor(log10(count(*)))) AS band FROM history GROUP BY 1),
song_bands AS (SELECT song_id, pow(10, floor(log10(count(*)))) AS band FROM history GROUP BY 1)
SELECT coalesce(user_bands.band, 0)::BIGINT AS user_band,
       coalesce(song_bands.band, 0)::BIGINT AS song_band,
       count(*) AS cells, avg({SCORE}) AS mean_score, avg({_ERROR}) AS weighted_error
FROM later {WITH_VECTORS}
LEFT JOIN user_bands USING (user_id) LEFT JOIN song_bands USING (song_id)
WHERE EXISTS (SELECT 1 FROM history)
GROUP BY 1, 2
"""

RANKING_METRICS = f"""
WITH {MODEL_RECOMMENDATIONS}, {FEED},
audiences AS (SELECT song_id, count(*) AS audience FROM heard GROUP BY song_id),
lists AS (
    SELECT 'model' AS method, user_id, song_id, place FROM model_lists
    UNION ALL
    SELECT 'popularity', user_id, song_id, row_number() OVER (
        PARTITION BY user_id ORDER BY coalesce(audience, 0) DESC, song_id
    ) AS place
    FROM candidates LEFT JOIN audiences USING (song_id) QUALIFY place <= 10
),
methods(method) AS (VALUES ('model'), ('popularity')),
relevant AS (SELECT user_id, song_id FROM candidates SEMI JOIN latest USING (user_id, song_id)),
per_user AS (
    SELECT method, user_id, count(*) AS r, count(place) AS hits,
           coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM (SELECT * FROM methods, relevant) LEFT JOIN lists USING (method, user_id, song_id)
    GROUP BY method, user_id
)
SELECT method, count(user_id) AS users, avg(hits / 10) AS precision_at_10,
       avg(hits / r) AS recall_at_10,
       avg(gain / list_sum([1 / log2(p + 2) FOR p IN range(least(r, 10))])) AS ndcg_at_10
FROM methods LEFT JOIN per_user USING (method) GROUP BY method
"""

PERCENTILE_RANKS = f"""
WITH {CANDIDATES}, {FEED},
played AS (SELECT * FROM candidates JOIN latest USING (user_id, song_id)),
placed AS (
    SELECT user_id, played.play_count, if(count(*) = 1, 0, (
        count(*) FILTER (other.score - played.score > 1e-9)
        + (count(*) FILTER (abs(other.score - played.score) <= 1e-9) - 1) / 2
    ) / (count(*) - 1)) AS percentile
    FROM played JOIN candidates other USING (user_id)
    GROUP BY user_id, played.song_id, played.play_count
)
SELECT user_id, count(*) AS played, sum(play_count) AS total_count,
       sum(play_count * percentile) / sum(play_count) AS mean_percentile
FROM placed GROUP BY user_id
"""
