"""Incremental processing of arriving transaction files with Structured Streaming."""
