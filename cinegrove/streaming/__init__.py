"""Structured Streaming jobs with exactly-once processing across restarts."""
