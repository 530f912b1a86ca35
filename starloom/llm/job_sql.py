"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

# Counts every 35-word sliding window, whereas `jobs.repeated_passages` builds suffix trees.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT text_no, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS passage
    FROM words
), openings AS (
    SELECT text_no, place, word,
           place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS opens_repeat
    FROM windows
), kept_words AS (
    SELECT text_no, place, word
    FROM openings
    QUALIFY NOT bool_or(opens_repeat) OVER (PARTITION BY text_no ORDER BY place ROWS 34 PRECEDING)
), kept AS (
    SELECT text_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM kept_words
    GROUP BY text_no
)
SELECT doc_id, len(texts.words) AS n_words, len(texts.words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (text_no)
"""
