"""Incremental ingestion with Structured Streaming."""

from paddock.streaming.ingest import append_new_rows, ingest_stream, init_table

__all__ = ["append_new_rows", "ingest_stream", "init_table"]
