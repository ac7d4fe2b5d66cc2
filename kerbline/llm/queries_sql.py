"""Independent DuckDB reference implementations of the queries, where expressible in SQL."""

import string


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_PLAIN_WORDS = rf"""
    regexp_extract_all({_ascii_lower_sql("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

_PASSAGES = """
    unnest(range(1, len(words) - size + 2)) AS start,
    unnest(
        [array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS passage
"""

URL_VERDICTS = f"""
    WITH rules (host, path, verdict) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
               ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
    ), located AS (
        SELECT page_id,
               {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM located p
    LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
    items AS (
        SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
    ),
    windows AS (
        SELECT item_id, size, len(words) - size + 1 AS n_windows, {_PASSAGES}
        FROM items WHERE size > 0
    ), stretches AS (
        SELECT doc_id, {_PASSAGES}
        FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    ), found AS (
        SELECT doc_id, s.start, size, item_id::VARCHAR AS item, count(*) OVER (
            PARTITION BY doc_id, item_id, s.start - w.start
        ) / n_windows AS containment
        FROM stretches s JOIN windows w USING (passage)
    ), hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS items,
               max(containment) AS containment
        FROM (SELECT *, unnest(range(start, start + size)) AS word FROM found)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
           hits.n_hit IS NOT NULL AS contaminated, coalesce(containment, 0) AS item_containment
    FROM docs LEFT JOIN hits USING (doc_id)
"""
