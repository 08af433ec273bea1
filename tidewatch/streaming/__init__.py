"""Continuous versions of the ingest and monitoring jobs (Structured Streaming)."""
