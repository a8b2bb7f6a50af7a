"""Streaming and incremental versions of the ingest and trend jobs."""
