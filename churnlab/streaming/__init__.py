"""Structured Streaming jobs over scoring requests."""
