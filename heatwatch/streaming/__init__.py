"""Structured Streaming jobs: ingest, analysis, upserts and landing."""
