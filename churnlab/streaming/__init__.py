"""Structured Streaming jobs: feed ingest, incremental features, scoring."""
