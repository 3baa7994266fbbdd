"""Structured Streaming jobs: recorder ingest and session features as data lands."""
