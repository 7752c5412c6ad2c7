"""Structured Streaming jobs that keep running counts current as rows arrive."""
