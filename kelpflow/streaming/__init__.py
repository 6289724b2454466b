"""Structured Streaming jobs: per-record running state, sequence alerts and exactly-once landing."""
