"""Structured Streaming jobs: incremental ingest and a continuously current
silence-alert table."""
