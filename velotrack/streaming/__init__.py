"""Structured Streaming jobs over arriving trip rows and export objects."""
