"""Structured Streaming jobs over the comment change feed."""
