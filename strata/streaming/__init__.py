"""Incremental loads with Structured Streaming: appends, per-batch upserts and monitors."""

from strata.streaming.ingest import (
    BatchHandler,
    append_to_table,
    fan_out,
    merge_batches,
    run_available,
    stream_upsert,
)

__all__ = ["BatchHandler", "append_to_table", "fan_out", "merge_batches", "run_available", "stream_upsert"]
