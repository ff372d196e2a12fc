"""Structured Streaming jobs over chat requests and published evidence."""
