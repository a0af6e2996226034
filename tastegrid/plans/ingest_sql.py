"""DuckDB reference queries for the ingest jobs."""

_PADDING = "' ' || chr(9) || chr(13)"
_INTEGER = "'[+-]?[0-9]+'"
_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

# Split each play line into ``fields`` and parse them as ``u`` (user), ``s`` (song), ``c`` (count).
PLAY_FIELDS = f"""
split AS (
    SELECT *, [trim(f, {_PADDING}) FOR f IN string_split(trim(line, {_PADDING}), chr(9))] AS fields
    FROM play_lines
),
typed AS (
    SELECT *,
        if(regexp_full_match(fields[1], {_INTEGER}), try_cast(fields[1] AS BIGINT), NULL) AS u,
        if(regexp_full_match(fields[2], {_INTEGER}), try_cast(fields[2] AS BIGINT), NULL) AS s,
        if(regexp_full_match(fields[3], {_DECIMAL}), try_cast(fields[3] AS DOUBLE), NULL) AS c
    FROM split
)
"""

TYPED_PLAY_LINES = f"""
WITH {PLAY_FIELDS},
judged AS (
    SELECT *, CASE
        WHEN fields = [''] THEN 'blank'
        WHEN len(fields) <> 3 OR u IS NULL OR s IS NULL
          OR NOT (coalesce(isfinite(c), false) OR lower(fields[3]) = 'nan') THEN 'malformed'
        WHEN u NOT IN (SELECT user_id FROM listeners)
          OR s NOT IN (SELECT song_id FROM songs) THEN 'unknown_id'
        WHEN c > 0 THEN 'ok'
        ELSE 'not_positive' END AS status
    FROM typed
)
SELECT line_id, file_name, status, if(status = 'ok', u, NULL) AS user_id,
       if(status = 'ok', s, NULL) AS song_id, if(status = 'ok', c, NULL) AS play_count
FROM judged
"""

TYPED_POINT_LINES = f"""
WITH split AS (
    SELECT *, [trim(f, {_PADDING}) FOR f IN string_split(line, ',')] AS fields FROM point_lines
),
typed AS (
    SELECT *, [
        CASE WHEN f = '' THEN 0 WHEN regexp_full_match(f, {_DECIMAL}) THEN try_cast(f AS DOUBLE) END
        FOR f IN fields
    ] AS numbers
    FROM split
),
judged AS (
    SELECT *, CASE
        WHEN fields = [''] THEN 'blank'
        WHEN len(fields) <> 33 THEN 'wrong_width'
        WHEN len([n FOR n IN numbers IF isfinite(n)]) <> 33 THEN 'not_numeric'
        ELSE 'ok' END AS status
    FROM typed
)
SELECT line_id, file_name, status, if(status = 'ok', numbers[33], NULL) AS label,
       if(status = 'ok', numbers[1:32], NULL) AS features
FROM judged
"""

PLAY_COUNT_OUTCOMES = """
WITH flawed AS (
    SELECT *, CASE
        WHEN user_id IS NULL OR song_id IS NULL OR play_count IS NULL THEN 'null_field'
        WHEN user_id NOT IN (SELECT user_id FROM listeners) THEN 'unknown_user'
        WHEN song_id NOT IN (SELECT song_id FROM songs) THEN 'unknown_song'
        WHEN NOT isfinite(play_count) THEN 'not_finite'
        WHEN play_count <= 0 THEN 'not_positive' END AS flaw
    FROM play_counts
),
judged AS (
    SELECT *, coalesce(flaw, if(
        line_id = max(line_id) OVER (PARTITION BY user_id, song_id, flaw), 'kept', 'replaced'
    )) AS outcome
    FROM flawed
)
SELECT outcome, count(*) AS row_count, count(DISTINCT user_id) AS users,
       count(DISTINCT song_id) AS songs, min(line_id) AS first_line_id
FROM judged GROUP BY outcome
"""
