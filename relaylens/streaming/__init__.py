"""Structured Streaming versions of the ingest and of the stateful marts."""
