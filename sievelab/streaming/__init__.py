"""Structured Streaming jobs that keep a stored table up to date."""
