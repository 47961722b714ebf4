"""Structured Streaming jobs over arriving feed rows."""
