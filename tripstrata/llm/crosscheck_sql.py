"""Naive DuckDB reference implementations of selected corpus queries, used to cross-check results in tests."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0
    ]) AS shingles
    FROM (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents)
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS here FROM documents UNION SELECT doc_id, there FROM reached JOIN links USING (here)
)
SELECT doc_id, len(shingles) AS n_shingles, min(here) AS component_id FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""

BENCHMARK_CONTAMINATION = f"""
WITH windows AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, least(len(words), 13) AS width,
        unnest([words[i : i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM (SELECT item_id, {_ALPHANUMERIC_TOKENS} AS words FROM benchmark) WHERE len(words) > 0
), texts AS (
    SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents
), places AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING)
        AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS word
    FROM places JOIN windows ON ahead[1] = phrase[1] AND ahead[:width] = phrase
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
