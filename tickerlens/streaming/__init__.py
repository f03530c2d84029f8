"""Structured Streaming jobs: the latest-price table, its revised reports, and line ingest."""
