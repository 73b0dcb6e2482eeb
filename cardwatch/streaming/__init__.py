"""Structured Streaming jobs: scoring, alerting, loading, correlation."""
