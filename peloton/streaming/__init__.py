"""Structured Streaming jobs over captured result rows."""
