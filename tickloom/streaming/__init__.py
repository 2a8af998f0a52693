"""Structured Streaming jobs that update tables incrementally as ticks arrive."""
