"""Structured Streaming jobs that process incoming files with exactly-once semantics."""
