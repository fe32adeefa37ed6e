"""Reference SQL (DuckDB) for the price and status histories."""

from __future__ import annotations

from relnorm.plans.quality_sql import once
from relnorm.plans.shop_sql import int_text, price_text

_ORDER = "ORDER BY exported_at, src_file, line_no"

PRICE_CHANGE_HISTORY_SQL = f"""
WITH r AS (SELECT trim(article, ' ') AS article, exported_at, src_file, line_no,
                  {price_text('price')} AS price
           FROM {once('product_rows')} WHERE article IS NOT NULL),
l AS (SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS rn FROM r
      WINDOW w AS (PARTITION BY article {_ORDER})),
s AS (SELECT * FROM l WHERE rn = 1 OR prev IS DISTINCT FROM price)
SELECT article, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY article {_ORDER}) AS valid_to, price
FROM s"""

ORDER_STATUS_HISTORY_SQL = f"""
WITH r AS (SELECT {int_text('order_id', 'BIGINT')} AS order_id, exported_at, src_file, line_no,
                  trim(status, ' ') AS status
           FROM {once('order_rows')} WHERE {int_text('order_id', 'BIGINT')} IS NOT NULL),
l AS (SELECT *, lag(status) OVER w AS prev, row_number() OVER w AS rn FROM r
      WINDOW w AS (PARTITION BY order_id {_ORDER})),
s AS (SELECT * FROM l WHERE rn = 1 OR prev IS DISTINCT FROM status)
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id {_ORDER}) AS INTEGER) AS seq,
       status, exported_at AS since
FROM s"""
