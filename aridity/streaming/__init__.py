"""Structured Streaming loads: exactly-once file ingestion and keyed upserts."""
