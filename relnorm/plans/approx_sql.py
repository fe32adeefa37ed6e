"""Reference SQL (DuckDB) for the heavy-article report (whose counts are exact)."""

from __future__ import annotations

APPROX_HEAVY_ARTICLES_SQL = """
WITH lines AS (SELECT DISTINCT src_file, line_no, items FROM order_rows WHERE items IS NOT NULL),
toks AS (SELECT string_split(items, ',') AS t FROM lines),
pairs AS (SELECT trim(substr(t[2 * k - 1], 1, 100), ' ') AS article
          FROM (SELECT *, unnest(range(1, len(t) // 2 + 1)) AS k FROM toks)),
c AS (SELECT article, count(*) AS approx_pairs FROM pairs GROUP BY article)
SELECT article, approx_pairs FROM c
WHERE approx_pairs >= 0.01 * (SELECT count(*) FROM pairs)"""
