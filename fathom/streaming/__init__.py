"""Structured Streaming jobs over incoming sale records."""
