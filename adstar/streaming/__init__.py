"""Structured Streaming jobs over arriving impression files."""
