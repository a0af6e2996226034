"""DuckDB reference queries for the jobs that use the stored rating model."""

from tastegrid.plans.inputs_sql import WITH_VECTORS

PREDICTED_RATINGS = """
SELECT user_id, song_id, list_dot_product(u.rating_factors, s.rating_factors) AS predicted_rating
FROM user_vectors u, song_vectors s
WHERE u.rating_factors IS NOT NULL AND s.rating_factors IS NOT NULL
"""

RATING_ERRORS = f"""
WITH rated AS (
    SELECT user_id, song_id, arg_max(rating, rating_id) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND isfinite(rating)
    GROUP BY user_id, song_id
),
entries AS (
    SELECT * FROM (SELECT DISTINCT user_id FROM rated), (SELECT DISTINCT song_id FROM rated)
),
residuals AS (
    SELECT user_id, song_id, rating, coalesce(rating, 0)
        - coalesce(list_dot_product(u.rating_factors, s.rating_factors), 0) AS residual
    FROM entries LEFT JOIN rated USING (user_id, song_id) {WITH_VECTORS}
)
SELECT count(DISTINCT user_id) AS users, count(DISTINCT song_id) AS songs, count(rating) AS rated,
       sqrt(avg(residual * residual)) AS rmse,
       sqrt(avg(residual * residual) FILTER (rating IS NOT NULL)) AS rated_rmse
FROM residuals
"""
