"""Structured Streaming jobs that keep tables current as snapshots land."""
