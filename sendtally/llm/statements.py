"""DuckDB SQL over a ``documents`` view, for the query columns that can be expressed in SQL."""

# Word count of each document, and the total word count of its source.
SOURCE_SIZES_SQL = r"""
SELECT
    doc_id,
    len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
    sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM documents
"""

# Counts used by the base quality rules, and whether the document fails those rules.
QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word, lead(word) OVER along AS second, lead(word, 2) OVER along AS third
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    FROM windows QUALIFY count(third) OVER (PARTITION BY doc_id, word, second, third) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS places
    FROM repeated, range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(whole, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

# Number of secrets of each base type per document.
SECRET_COUNTS_SQL = r"""
WITH matches AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(
            whole,
            '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
            2
        ) AS assigned,
        regexp_extract_all(whole, 'AKIA[A-Z0-9]+') AS keys,
        regexp_extract_all(whole, '[0-9a-f]+') AS digits
    FROM documents
)
SELECT
    doc_id,
    len([found FOR found IN assigned IF length(found) >= 6]) AS n_assign,
    len([found FOR found IN keys IF length(found) >= 20]) AS n_access,
    len([found FOR found IN digits IF length(found) >= 24]) AS n_hex
FROM matches
"""
