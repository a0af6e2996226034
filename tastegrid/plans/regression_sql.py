"""DuckDB reference queries for the jobs that apply stored linear models."""

PREDICTIONS = """
WITH filled AS (
    SELECT point_id, coalesce(label, 0) AS label, [coalesce(x, 0) FOR x IN features] AS features
    FROM labeled_points WHERE len(features) = 32
),
points AS (
    SELECT * FROM filled WHERE isfinite(label) AND len([x FOR x IN features IF isfinite(x)]) = 32
)
SELECT model_id, point_id, label, list_dot_product(weights, features) AS prediction,
       label - prediction AS residual
FROM points, linear_models
"""

MODEL_RANKING = f"""
WITH errors AS (
    SELECT model_id, count(*) AS points, avg(residual * residual ORDER BY point_id) AS mse,
           avg(residual) AS bias
    FROM ({PREDICTIONS}) GROUP BY model_id
)
SELECT *, row_number() OVER (ORDER BY mse, model_id)::INT AS place FROM errors
"""
