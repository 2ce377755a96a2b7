"""Structured Streaming versions of the ingest, reply and backlog jobs."""
