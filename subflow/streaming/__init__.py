"""Structured Streaming versions of the ingestion and the incrementally
maintained tables."""
