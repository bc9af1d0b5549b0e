"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH quantised AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM quantised query JOIN quantised other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

URL_VERDICTS = r"""
WITH sites (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), patterns (pattern, regex) AS (
    VALUES ('^casino^', '(^|[^A-Za-z0-9])casino([^A-Za-z0-9]|$)'), ('^bets^', '(^|[^A-Za-z0-9])bets([^A-Za-z0-9]|$)'),
           ('||adult^', '^([^/?]*\.)?adult([^A-Za-z0-9]|$)'), ('^pills^', '(^|[^A-Za-z0-9])pills([^A-Za-z0-9]|$)'),
           ('||spam^', '^([^/?]*\.)?spam([^A-Za-z0-9]|$)'), ('||ads^', '^([^/?]*\.)?ads([^A-Za-z0-9]|$)'),
           ('/login^', '/login([^A-Za-z0-9]|$)'), ('/cart/*?', '(?s)/cart/.*\?'), ('.exe|', '\.exe$')
), parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']) AS url
    FROM pages
), urls AS (
    SELECT page_id, translate(url.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           url.path AS path, url.query AS query
    FROM parsed
), judged AS (
    SELECT page_id, host, path,
           (SELECT max({'length': length(s.host || s.path), 'rule': s.host || s.path, 'verdict': s.verdict})
            FROM sites s
            WHERE ends_with('.' || u.host, '.' || s.host) AND starts_with(u.path, s.path)) AS site,
           (SELECT max({'length': length(p.pattern), 'pattern': p.pattern})
            FROM patterns p
            WHERE regexp_matches(u.host || u.path || u.query, p.regex)) AS found
    FROM urls u
)
SELECT page_id, host, path, site.rule AS rule,
       coalesce(site.verdict, if(found IS NULL, 'allow', 'block')) AS verdict,
       if(site IS NULL, found.pattern, NULL) AS pattern
FROM judged
"""
