"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

URL_VERDICTS_SQL = r"""
WITH rules(verdict, domain, prefix) AS (
  VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
         ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
located AS (
  SELECT page_id, row_number() OVER () AS page_no,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
         regexp_matches(host, '\b(adult|bets|casino|pills|poker|porn|spam|xxx)\b')
           AS blocklisted
  FROM pages)
SELECT page_id, host, path, domain || prefix AS rule,
       coalesce(verdict, if(blocklisted, 'block', 'allow')) AS verdict, blocklisted
FROM located
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_no ORDER BY length(domain || prefix) DESC) = 1
"""
