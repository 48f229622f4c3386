"""Structured Streaming versions of the checks and the file load."""
