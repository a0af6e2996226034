"""DuckDB reference queries for the recommendation jobs."""

from tastegrid.plans.inputs_sql import (
    CANDIDATES,
    HISTORY,
    IS_NONZERO,
    MODEL_RECOMMENDATIONS,
)

TOP_SONGS = f"WITH {MODEL_RECOMMENDATIONS} SELECT * FROM model_lists"

TOP_AUDIENCES = f"""
WITH {CANDIDATES}
SELECT song_id,
       row_number() OVER (PARTITION BY song_id ORDER BY score DESC, user_id)::INT AS place,
       user_id, score
FROM candidates WHERE song_id IN (SELECT song_id FROM song_vectors WHERE {IS_NONZERO})
QUALIFY place <= 20
"""

SONG_EXPOSURE = f"""
WITH {MODEL_RECOMMENDATIONS}
SELECT song_id, title, count(place) AS lists, count(*) FILTER (place = 1) AS first_places,
       avg(place) AS mean_place
FROM songs LEFT JOIN model_lists USING (song_id) GROUP BY song_id, title
"""

POPULAR_UNHEARD_SONGS = f"""
WITH {HISTORY},
audiences AS (SELECT song_id, count(*) AS audience FROM history GROUP BY song_id),
unscorable AS (
    SELECT user_id FROM listeners EXCEPT SELECT user_id FROM user_vectors WHERE {IS_NONZERO}
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY audience DESC, song_id)::INT AS place,
       song_id, audience
FROM (SELECT * FROM unscorable, audiences) ANTI JOIN history USING (user_id, song_id)
QUALIFY place <= 10
"""
