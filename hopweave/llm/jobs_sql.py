"""Brute-force DuckDB SQL reference implementations of some of the reports."""

HIGHEST_INNER_PRODUCTS = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           list_transform(list_zip(q.vector, v.vector), lambda p: p[1] * p[2]) AS products,
           coalesce(list_sum(products), 0) AS score
    FROM usable q JOIN usable v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 5
"""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

TEXTS_WITHOUT_REPEATS = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), windows AS (
    SELECT *,
           line || chr(10) || lead(line, 1) OVER doc || chr(10) || lead(line, 2) OVER doc AS three
    FROM lines
    WINDOW doc AS (PARTITION BY doc_id ORDER BY number)
), repeats AS (
    SELECT *, coalesce(regexp_matches(three, '[^ \\t\\r\\n]'), false)
              AND row_number() OVER (PARTITION BY three ORDER BY doc_id, number) > 1 AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY number ROWS 2 PRECEDING) AS gone
    FROM repeats
)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT gone), '') AS text,
       count(*)::INTEGER AS n_lines, (count(*) FILTER (gone))::INTEGER AS n_removed
FROM covered
GROUP BY doc_id
"""

SOURCE_DIVERGENCES = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), vocabulary AS (
    SELECT lang, term FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
), counts AS (
    SELECT lang, source, term, count(doc)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN vocabulary USING (lang)
    LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, source, term
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p
    FROM counts
), lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang) AS q
    FROM (SELECT lang, term, sum(n) AS n FROM counts GROUP BY lang, term)
), items AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term)
    WHERE a.source != b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, a.source, 'pair', b.source, 0
    FROM (SELECT DISTINCT lang, source FROM docs) a
    JOIN (SELECT DISTINCT lang, source FROM docs) b USING (lang)
    WHERE a.source != b.source AND lang NOT IN (SELECT lang FROM vocabulary)
    UNION ALL
    SELECT lang, source, 'term', term, p - q
    FROM shares JOIN lang_shares USING (lang, term)
    WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
"""
