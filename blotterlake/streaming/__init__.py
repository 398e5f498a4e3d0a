"""Incremental Structured Streaming versions of the jobs that are safe to restart and replay."""
