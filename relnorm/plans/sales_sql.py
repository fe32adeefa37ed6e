"""Reference SQL (DuckDB) for sales at past prices and articles bought together."""

from __future__ import annotations

from relnorm.plans.current_sql import CURRENT_ROWS_CTE
from relnorm.plans.shop_sql import PRODUCTS_CTE, date_text, int_text, price_text

CURRENT_LINES_CTE = f"""{PRODUCTS_CTE},
{CURRENT_ROWS_CTE},
toks AS (SELECT oid, {date_text('order_date')} AS order_date, trim(status, ' ') AS status,
                string_split(items, ',') AS t FROM cur WHERE items IS NOT NULL),
pairs AS (
  SELECT oid AS order_id, order_date, status, CAST(k AS INTEGER) AS pair_no, trim(substr(t[2 * k - 1], 1, 100), ' ') AS article,
         trim(substr(t[2 * k], 1, 100), ' ') AS qt
  FROM (SELECT *, unnest(range(1, len(t) // 2 + 1)) AS k FROM toks)),
lines AS (
  SELECT * FROM (SELECT *, CASE WHEN qt = '' THEN 0 ELSE {int_text('qt')} END AS quantity FROM pairs)
  WHERE quantity IS NOT NULL AND article IN (SELECT article FROM products WHERE article IS NOT NULL))"""

SALES_AT_ORDER_PRICE_SQL = f"""WITH {CURRENT_LINES_CTE},
versions AS (SELECT trim(article, ' ') AS article, CAST(exported_at AT TIME ZONE 'UTC' AS DATE) AS day, exported_at, src_file, line_no,
                    {price_text('price')} AS price, {int_text('discount')} AS discount FROM product_rows),
-- Each version holds until the day of the article's next one.
daily AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY article, day ORDER BY exported_at DESC, src_file DESC, line_no DESC) = 1),
spans AS (SELECT *, lead(day) OVER (PARTITION BY article ORDER BY day) AS until FROM daily),
priced AS (
  SELECT l.*, s.price, s.discount,
         CAST(quantity AS HUGEINT) * CAST(s.price * 100 AS HUGEINT) * (100 - coalesce(s.discount, 0)) AS net4
  FROM lines l LEFT JOIN spans s ON l.article = s.article AND l.order_date >= s.day AND (s.until IS NULL OR l.order_date < s.until))
SELECT order_id, pair_no, order_date, status, article, quantity, price, discount,
       CAST(CAST(sign(net4) * ((abs(net4) + 50) // 100) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2)) AS net_amount
FROM priced"""

ALSO_BOUGHT_ARTICLES_SQL = f"""WITH {CURRENT_LINES_CTE},
held AS (SELECT DISTINCT order_id, article FROM lines),
counts AS (SELECT a.article, b.article AS other_article, count(*) AS order_count
           FROM held a JOIN held b ON a.order_id = b.order_id AND a.article <> b.article GROUP BY ALL)
SELECT article, CAST(row_number() OVER (PARTITION BY article ORDER BY order_count DESC, other_article) AS INTEGER) AS rank,
       other_article, order_count
FROM counts QUALIFY rank <= 5"""
