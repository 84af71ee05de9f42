"""Structured Streaming jobs that keep the catalog, counters and corpus current."""
