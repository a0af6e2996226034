"""DuckDB reference queries for the parts of the ``queries`` jobs that can be expressed in SQL."""

# The model-independent columns of ``document_quality``. Assumes document ids are unique.
BASE_QUALITY_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS run
    FROM split
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) AS s(step)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counts
"""
