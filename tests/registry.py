"""Queries that have reference SQL, with the SQL stating their result."""

from __future__ import annotations

from relnorm import streaming
from relnorm.plans import (
    approx,
    approx_sql,
    current,
    current_sql,
    history,
    history_sql,
    ingest_sql,
    losses,
    losses_sql,
    publish,
    publish_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    sales,
    sales_sql,
    shop,
    shop_sql,
)

_MODULES = [(shop, shop_sql), (current, current_sql), (reports, reports_sql),
            (quality, quality_sql), (history, history_sql),
            (approx, approx_sql), (sales, sales_sql),
            (losses, losses_sql), (publish, publish_sql)]

STREAMS = {
    "stream_current_orders": (streaming.stream_current_orders,
                              current_sql.STREAM_CURRENT_ORDERS_SQL),
    "stream_order_lines": (streaming.stream_order_lines, shop_sql.STREAM_ORDER_LINES_SQL),
    "stream_daily_status_counts": (streaming.stream_daily_status_counts,
                                   current_sql.STREAM_DAILY_STATUS_COUNTS_SQL),
    "stream_order_validation": (streaming.stream_order_validation,
                                quality_sql.VALIDATE_ORDER_ROWS_SQL),
}


def with_sql() -> dict:
    """Name -> (job, SQL) for every job whose module pairs it with a ``NAME_SQL`` constant."""
    out = {}
    for mod, sql_mod in _MODULES:
        for const in dir(sql_mod):
            if not const.endswith("_SQL"):
                continue
            name = const[:-4].lower()
            job = getattr(mod, name, None)
            if callable(job):
                out[name] = (job, getattr(sql_mod, const))
    out.update(STREAMS)
    return out
