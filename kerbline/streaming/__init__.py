"""Restartable Structured Streaming pipelines with exactly-once semantics."""
