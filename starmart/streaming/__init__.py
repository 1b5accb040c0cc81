"""Structured Streaming jobs over the order and snapshot feeds."""
