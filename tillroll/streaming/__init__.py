"""Structured Streaming jobs over the order change feed."""
