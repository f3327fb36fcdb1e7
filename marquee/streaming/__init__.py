"""Structured Streaming jobs that keep catalog tables current as show records arrive."""
