"""Structured Streaming jobs over the bid-log message topic."""
