"""Structured Streaming jobs that keep staged tables and running counts current
as raw export lines arrive."""

from tillwise.streaming.staged import StagedStream, latest_table, stream_daily_orders, stream_stage

__all__ = ["StagedStream", "latest_table", "stream_daily_orders", "stream_stage"]
