"""Batch and streaming readers for landing files and stored tables."""

from strata.sources.files import (
    csv_scan,
    csv_stream,
    csv_stream_by_name,
    json_scan,
    json_stream,
    landing_stream,
    raw_file_query,
    table_stream,
)

__all__ = [
    "csv_scan",
    "csv_stream",
    "csv_stream_by_name",
    "json_scan",
    "json_stream",
    "landing_stream",
    "raw_file_query",
    "table_stream",
]
