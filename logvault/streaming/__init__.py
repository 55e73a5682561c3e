"""Continuous ingestion of raw log files with Structured Streaming."""
