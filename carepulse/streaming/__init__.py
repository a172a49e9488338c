"""Structured Streaming jobs over delivered visit files landing in a folder."""
