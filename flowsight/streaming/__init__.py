"""Structured Streaming ingest of landed files, with exactly-once bookkeeping."""
