"""Structured Streaming loads and reports with exactly-once keyed tables."""
