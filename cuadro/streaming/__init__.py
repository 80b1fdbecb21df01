"""Incremental versions of the running reports, on Structured Streaming."""
