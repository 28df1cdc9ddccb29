"""Structured Streaming jobs: file-stream ingest, streaming marts and windowed counts."""
