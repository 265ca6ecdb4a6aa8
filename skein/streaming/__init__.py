"""Structured Streaming jobs (chat word counts, raw landing, stop-word filter, windowed counts, file ingest)."""
