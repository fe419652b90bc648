"""Structured Streaming jobs over the geocoding request log."""
