"""Structured Streaming jobs over the topic and arriving log files."""
