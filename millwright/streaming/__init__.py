"""Structured Streaming queries: lateness-bounded window metrics, the detail
stream and its preview, the bridge into the log, and running several sinks
off one source."""

from millwright.streaming.bridge import bridge_query
from millwright.streaming.detail import detail_stream, preview
from millwright.streaming.fanout import fan_out, run_queries
from millwright.streaming.metrics import bound_lateness, finalized_stream

__all__ = [
    "bound_lateness",
    "bridge_query",
    "detail_stream",
    "fan_out",
    "finalized_stream",
    "preview",
    "run_queries",
]
