"""Structured Streaming forms of the ingest, batching, draining and monitoring jobs."""
