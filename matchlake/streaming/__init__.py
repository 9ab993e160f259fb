"""Incremental jobs over landing pages and archive lines with Structured Streaming."""
