"""Structured Streaming jobs over message topics and arriving review files."""
