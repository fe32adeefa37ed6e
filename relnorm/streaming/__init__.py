"""Structured Streaming versions of the order jobs."""

from relnorm.streaming.orders import (
    order_stream,
    stream_current_orders,
    stream_daily_status_counts,
    stream_order_lines,
    stream_order_validation,
)

__all__ = ["order_stream", "stream_current_orders", "stream_daily_status_counts",
           "stream_order_lines", "stream_order_validation"]
