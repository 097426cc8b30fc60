"""Structured Streaming: feed ingest into the raw table and live running totals."""
