"""Several queries fed by one source, started and stopped together."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger("millwright.streaming")


def fan_out(stream: DataFrame, sinks: Sequence[Callable[[DataFrame], StreamingQuery]]) -> list[StreamingQuery]:
    """Start one query per sink on the same stream, each with its own
    trigger and checkpoint (each query reads its source on its own)."""
    queries: list[StreamingQuery] = []
    try:
        for start in sinks:
            queries.append(start(stream))
    except Exception:
        for q in queries:
            q.stop()
        raise
    return queries


def run_queries(queries: Sequence[StreamingQuery], until: str = "any", timeout: float | None = None) -> None:
    """Block until the queries end.

    ``until="any"``: when one query stops or fails, stop all the others
    (the behaviour of a long-running job).  ``until="all"``: wait for every
    query to finish on its own (queries triggered with ``availableNow``).
    A failure is re-raised after every query is stopped.
    """
    error: BaseException | None = None
    try:
        if until == "all":
            deadline = None if timeout is None else time.monotonic() + timeout
            while (running := [q for q in queries if q.isActive]) and all(q.exception() is None for q in queries):
                if deadline is not None and time.monotonic() >= deadline:
                    break
                running[0].awaitTermination(1)
        else:
            # Wait on these queries only (not every query of the session).
            deadline = None if timeout is None else time.monotonic() + timeout
            while all(q.isActive for q in queries):
                if deadline is not None and time.monotonic() >= deadline:
                    break
                queries[0].awaitTermination(1)
    except BaseException as exc:
        error = exc
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if error is None and q.exception() is not None:
            error = q.exception()
    if error is not None:
        log.error("streaming query failed: %s", error)
        raise error
