"""The corpus queries that SQL can state, written a second time for DuckDB. The tests compare the two."""

URL_SITE_RULES = """
WITH rules(site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path,
       (SELECT arg_max(site || prefix, length(site || prefix)) FROM rules
        WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS rule
FROM urls
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT false AS is_item, row_number() OVER () AS place, doc_id AS id, text FROM documents
    UNION ALL SELECT true, row_number() OVER (), item_id, text FROM benchmark),
split AS (
    SELECT is_item, place, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, place, id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM split, sizes WHERE NOT is_item OR size = least(len(words), 10)),
hits AS (
    SELECT d.place, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM windows d JOIN windows i USING (passage) WHERE i.is_item AND NOT d.is_item)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (place) WHERE NOT is_item GROUP BY place, id, len(words)
"""
