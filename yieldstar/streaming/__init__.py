"""Structured Streaming jobs over the raw feeds read as file streams."""
