"""Structured Streaming versions of the ledger reports and of the daily append."""

from ferry.streaming.closed_days import append_closed_days
from ferry.streaming.ledger_stream import failure_alerts_stream, watermarks_stream

__all__ = ["append_closed_days", "failure_alerts_stream", "watermarks_stream"]
