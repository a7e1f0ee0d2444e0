"""Schemas, readers of raw records and landed lines, and table sinks."""
