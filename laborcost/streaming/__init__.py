"""Structured Streaming jobs that incrementally update tables as drops arrive."""
