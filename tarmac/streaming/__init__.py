"""Incremental ingestion of drop files with Structured Streaming."""
