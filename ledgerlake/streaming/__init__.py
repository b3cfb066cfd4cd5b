"""Structured Streaming jobs.

Every stream writes through ``foreachBatch`` into a stored table that applies
each micro-batch id at most once, and keeps its source progress (and any
aggregation state) in a checkpoint folder. Stopping a stream at any point and
starting it again with the same checkpoint and table folders resumes where it
stopped, with nothing lost or counted twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def batch_name(checkpoint: str, batch_id: int) -> str:
    """An id for a micro-batch that no stream with another checkpoint gives."""
    return f"stream-{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}-{batch_id}"


def start(writer: DataStreamWriter, checkpoint: str, until_caught_up: bool) -> StreamingQuery:
    """Start ``writer`` with its checkpoint; with ``until_caught_up`` run all available input
    (in as many micro-batches as the source limits allow) and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    return writer.start()
