"""Structured Streaming jobs that incrementally update features, segments and request responses."""
