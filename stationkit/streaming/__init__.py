"""Incremental versions of the reports over Structured Streaming."""
