"""Structured Streaming jobs: load-log upsert and request scoring."""
