"""DuckDB reference SQL that tests compare with the corpus queries, for columns independent of models and sampling."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER precedence AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER precedence = 1 AS kept, sha256(bare) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS code_points,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare FROM documents)
WINDOW precedence AS (PARTITION BY bare ORDER BY code_points DESC, doc_id NULLS LAST)
"""

UNIGRAM_SCORES_SQL = f"""
WITH texts AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, translate(text, {_LOWERCASE_TRANSLATE_ARGS}) AS text FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, '')) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS types FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + types + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

LISTED_URL_VERDICTS_SQL = f"""
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, verdict FROM parts LEFT JOIN LATERAL (
    SELECT domain || prefix AS rule, verdict FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix) ORDER BY length(rule) DESC LIMIT 1
) ON true
"""
