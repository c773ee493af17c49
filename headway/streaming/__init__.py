"""Structured Streaming forms of the feed and weather ingestion jobs."""
