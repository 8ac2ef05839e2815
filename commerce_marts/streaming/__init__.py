"""Structured Streaming jobs over arriving order, item, review and feed rows."""
