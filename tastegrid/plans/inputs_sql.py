"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

IS_VALID = """
    user_id IS NOT NULL AND song_id IS NOT NULL AND isfinite(play_count) AND play_count > 0
"""

HAS_KNOWN_IDS = "user_id IN (SELECT user_id FROM listeners) AND song_id IN (SELECT song_id FROM songs)"

PAIR_COUNT = "(SELECT count(*) FROM listeners) * (SELECT count(*) FROM songs)"

HISTORY = f"""
history AS (
    SELECT user_id, song_id, play_count FROM play_counts WHERE {IS_VALID} AND {HAS_KNOWN_IDS}
    QUALIFY row_number() OVER (PARTITION BY user_id, song_id ORDER BY line_id DESC) = 1
),
balance AS (SELECT ({PAIR_COUNT} - count(*)) / sum(play_count) AS alpha FROM history),
weighted AS (SELECT *, play_count * (SELECT alpha FROM balance) AS weight FROM history)
"""

FEED = f"""
latest AS (
    SELECT * FROM play_updates WHERE {IS_VALID}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, song_id ORDER BY played_at DESC NULLS LAST, update_id DESC
    ) = 1
),
feed AS (SELECT * FROM latest WHERE {HAS_KNOWN_IDS})
"""

MERGED = f"""
{HISTORY}, {FEED},
merged AS (
    SELECT user_id, song_id, coalesce(feed.play_count, history.play_count) AS play_count,
           history.play_count AS old_count
    FROM history FULL JOIN feed USING (user_id, song_id)
)
"""

# The stored model's score. Requires the joins in WITH_VECTORS.
SCORE = "coalesce(list_dot_product(u.play_factors, s.play_factors), 0)"

WITH_VECTORS = (
    "LEFT JOIN user_vectors u USING (user_id) LEFT JOIN song_vectors s USING (song_id)"
)

IS_NONZERO = "(list_min(play_factors) <> 0 OR list_max(play_factors) <> 0)"

# Brute-force cross join: score every unplayed song for each listener with nonzero factors.
CANDIDATES = f"""
heard AS (SELECT DISTINCT user_id, song_id FROM play_counts WHERE {IS_VALID}),
candidates AS (
    SELECT * FROM (
        SELECT user_id, song_id, {SCORE} AS score
        FROM (SELECT * FROM user_vectors WHERE {IS_NONZERO}) u, song_vectors s
    ) ANTI JOIN heard USING (user_id, song_id)
)
"""

MODEL_RECOMMENDATIONS = f"""
{CANDIDATES},
model_lists AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, song_id)::INT AS place,
           song_id, score
    FROM candidates QUALIFY place <= 10
)
"""
