"""DuckDB reference queries for the streaming play jobs' results once all input is processed."""

from tastegrid.plans.ingest_sql import TYPED_PLAY_LINES
from tastegrid.plans.inputs_sql import (
    FEED,
    HISTORY,
    HAS_KNOWN_IDS,
    MERGED,
    PAIR_COUNT,
    SCORE,
    IS_VALID,
    WITH_VECTORS,
)

FILE_QUALITY = f"""
SELECT file_name, count(*) FILTER (status = 'ok') AS accepted,
       count(*) FILTER (status = 'blank') AS blank,
       count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (status = 'unknown_id') AS unknown_id,
       count(*) FILTER (status = 'not_positive') AS not_positive,
       coalesce(sum(play_count), 0) AS total_count
FROM ({TYPED_PLAY_LINES}) GROUP BY file_name
"""

FEED_CELLS = (
    f"WITH {FEED} SELECT user_id, song_id, play_count, update_id, played_at FROM feed"
)

MERGED_STATS = f"""
WITH {MERGED}
SELECT count(*) AS cells, coalesce(sum(play_count), 0) AS total_count,
       {PAIR_COUNT} - count(*) AS empty_pairs, ({PAIR_COUNT} - count(*)) / sum(play_count) AS alpha
FROM merged
"""

DAILY_ERRORS = f"""
WITH {HISTORY},
updates AS (
    SELECT DISTINCT *, play_count * coalesce((SELECT alpha FROM balance), 0) AS weight
    FROM play_updates WHERE {IS_VALID} AND {HAS_KNOWN_IDS}
)
SELECT coalesce(played_at, received_at)::DATE AS play_date, count(*) AS updates,
       count(*) FILTER (u.play_factors IS NULL OR s.play_factors IS NULL) AS unscored,
       avg((1 + weight) * pow(1 - {SCORE}, 2)) AS weighted_error
FROM updates {WITH_VECTORS} GROUP BY play_date
"""
