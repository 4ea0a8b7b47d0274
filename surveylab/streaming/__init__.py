"""Structured Streaming jobs: incremental ingest, running counts and per-key current state."""
